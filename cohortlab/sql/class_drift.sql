-- Per (class, feature) of the reference table: statistics of finite values and percent
-- differences from the reference.
WITH d AS (
  SELECT DISTINCT sample_id, label, age, MCV_fL, PT_percent, LDH_UI_L, MCHC_g_L, WBC_G_L, Fibrinogen_g_L,
         Monocytes_G_L, Platelets_G_L, Lymphocytes_G_L
  FROM scored_samples WHERE label IS NOT NULL
), f AS (
  SELECT label AS class,
    CASE WHEN isfinite(age) THEN age END AS age,
    CASE WHEN isfinite(MCV_fL) THEN MCV_fL END AS MCV_fL,
    CASE WHEN isfinite(PT_percent) THEN PT_percent END AS PT_percent,
    CASE WHEN isfinite(LDH_UI_L) THEN LDH_UI_L END AS LDH_UI_L,
    CASE WHEN isfinite(MCHC_g_L) THEN MCHC_g_L END AS MCHC_g_L,
    CASE WHEN isfinite(WBC_G_L) THEN WBC_G_L END AS WBC_G_L,
    CASE WHEN isfinite(Fibrinogen_g_L) THEN Fibrinogen_g_L END AS Fibrinogen_g_L,
    CASE WHEN isfinite(Monocytes_G_L) THEN Monocytes_G_L END AS Monocytes_G_L,
    CASE WHEN isfinite(Platelets_G_L) THEN Platelets_G_L END AS Platelets_G_L,
    CASE WHEN isfinite(Lymphocytes_G_L) THEN Lymphocytes_G_L END AS Lymphocytes_G_L,
    CASE WHEN isfinite(Monocytes_G_L) AND isfinite(WBC_G_L) AND WBC_G_L > 0 THEN Monocytes_G_L * 100 / WBC_G_L END AS Monocytes_percent
  FROM d
), long AS (
  SELECT * FROM f UNPIVOT (value FOR feature IN (age, MCV_fL, PT_percent, LDH_UI_L, MCHC_g_L, WBC_G_L, Fibrinogen_g_L, Monocytes_G_L, Platelets_G_L, Lymphocytes_G_L, Monocytes_percent))
), s AS (
  SELECT class, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY ALL
)
SELECT r.class, r.feature, CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.mean, s.sd, s.median, s.q1, s.q3, s.q3 - s.q1 AS iqr,
  CASE WHEN s.mean IS NULL THEN NULL WHEN r.mean <> 0 THEN (s.mean - r.mean) * 100 / r.mean WHEN s.mean = 0 THEN 0.0
       WHEN s.mean > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS mean_diff_pct,
  CASE WHEN s.sd IS NULL THEN NULL WHEN r.sd <> 0 THEN (s.sd - r.sd) * 100 / r.sd WHEN s.sd = 0 THEN 0.0
       WHEN s.sd > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS sd_diff_pct,
  CASE WHEN s.median IS NULL THEN NULL WHEN r.median <> 0 THEN (s.median - r.median) * 100 / r.median WHEN s.median = 0 THEN 0.0
       WHEN s.median > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS median_diff_pct
FROM reference_stats r LEFT JOIN s ON s.class = r.class AND s.feature = r.feature
