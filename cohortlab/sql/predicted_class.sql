-- Most probable class and its probability per scored row (repeats kept); ties go to the earlier
-- class in ALL, AML, APL order; values that are not finite count as missing.
WITH s AS (
  SELECT sample_id,
    CASE WHEN isfinite(p_ALL) THEN p_ALL END AS a,
    CASE WHEN isfinite(p_AML) THEN p_AML END AS b,
    CASE WHEN isfinite(p_APL) THEN p_APL END AS c
  FROM scored_samples
), t AS (SELECT *, greatest(a, b, c) AS top_p FROM s)
SELECT sample_id,
  CASE WHEN a = top_p THEN 'ALL' WHEN b = top_p THEN 'AML' WHEN c = top_p THEN 'APL' END AS predicted, top_p
FROM t
