-- Correct or wrong prediction per labelled sample (exact repeats once, every class score finite)
-- with the probability of its true class.
WITH s AS (
  SELECT DISTINCT sample_id, site, label, p_ALL, p_AML, p_APL FROM scored_samples
  WHERE label IN ('ALL', 'AML', 'APL') AND isfinite(p_ALL) AND isfinite(p_AML) AND isfinite(p_APL)
), p AS (
  SELECT *, CASE WHEN p_ALL = greatest(p_ALL, p_AML, p_APL) THEN 'ALL'
    WHEN p_AML = greatest(p_ALL, p_AML, p_APL) THEN 'AML' ELSE 'APL' END AS predicted FROM s
)
SELECT sample_id, site, label, predicted,
  CASE WHEN predicted = label THEN 'true_positive' ELSE 'false_negative' END AS outcome,
  CASE label WHEN 'ALL' THEN p_ALL WHEN 'AML' THEN p_AML ELSE p_APL END AS own_score
FROM p
