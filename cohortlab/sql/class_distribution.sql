-- Count and percentage of each true class per site and pooled.
WITH d AS (SELECT DISTINCT sample_id, site, label FROM scored_samples WHERE label IS NOT NULL),
g AS (SELECT site, label FROM d UNION ALL SELECT 'all', label FROM d),
c AS (SELECT site, label, count(*) AS n FROM g GROUP BY ALL)
SELECT site, label, CAST(n AS BIGINT) AS n, 100.0 * n / sum(n) OVER (PARTITION BY site) AS pct FROM c
