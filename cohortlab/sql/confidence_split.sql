-- Training roles of the labelled samples (exact repeats once, every class score finite): train
-- when the top probability reaches 0.9 and the prediction is right, else test; the strict variant
-- needs more than 0.9, the low variant marks only low-confidence rows as test.
WITH s AS (
  SELECT DISTINCT sample_id, label, p_ALL, p_AML, p_APL FROM scored_samples
  WHERE label IN ('ALL', 'AML', 'APL') AND isfinite(p_ALL) AND isfinite(p_AML) AND isfinite(p_APL)
), t AS (
  SELECT *, greatest(p_ALL, p_AML, p_APL) AS top_p FROM s
), p AS (
  SELECT *, CASE WHEN p_ALL = top_p THEN 'ALL' WHEN p_AML = top_p THEN 'AML' ELSE 'APL' END AS predicted FROM t
)
SELECT sample_id, label, predicted, top_p,
  CASE WHEN top_p >= 0.9 AND predicted = label THEN 'train' ELSE 'test' END AS role,
  CASE WHEN top_p > 0.9 AND predicted = label THEN 'train' ELSE 'test' END AS role_strict,
  CASE WHEN top_p >= 0.9 AND predicted = label THEN 'train' WHEN top_p < 0.9 THEN 'test' END AS role_low
FROM p
