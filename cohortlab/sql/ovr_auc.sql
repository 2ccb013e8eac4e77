-- One-vs-rest AUC per site (and 'all') and class from midranks of the class score.
WITH d AS (
  SELECT DISTINCT sample_id, site, label, p_ALL, p_AML, p_APL FROM scored_samples
  WHERE label IN ('ALL', 'AML', 'APL') AND isfinite(p_ALL) AND isfinite(p_AML) AND isfinite(p_APL)
), g AS (
  SELECT site, label, p_ALL, p_AML, p_APL FROM d
  UNION ALL
  SELECT 'all', label, p_ALL, p_AML, p_APL FROM d
), long AS (
  SELECT site, 'ALL' AS class, label = 'ALL' AS pos, p_ALL AS score FROM g
  UNION ALL SELECT site, 'AML', label = 'AML', p_AML FROM g
  UNION ALL SELECT site, 'APL', label = 'APL', p_APL FROM g
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY site, class ORDER BY score)
      + (count(*) OVER (PARTITION BY site, class, score) - 1) / 2.0 AS midrank
  FROM long
), agg AS (
  SELECT site, class, sum(CAST(pos AS BIGINT)) AS p, sum(CAST(NOT pos AS BIGINT)) AS n,
    sum(CASE WHEN pos THEN midrank ELSE 0 END) AS rank_sum
  FROM ranked GROUP BY ALL
)
SELECT site, class, CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives,
  CASE WHEN p > 0 AND n > 0 THEN (rank_sum - p * (p + 1) / 2.0) / (p * n) END AS auc
FROM agg
