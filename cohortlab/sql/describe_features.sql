-- Count, mean, sample SD, min, exact quartiles and max of age and the nine labs, per label
-- and for all rows.
WITH d AS (
  SELECT DISTINCT sample_id, label, age, MCV_fL, PT_percent, LDH_UI_L, MCHC_g_L, WBC_G_L, Fibrinogen_g_L,
         Monocytes_G_L, Platelets_G_L, Lymphocytes_G_L
  FROM scored_samples
), f AS (
  SELECT label,
    CASE WHEN isfinite(age) THEN age END AS age,
    CASE WHEN isfinite(MCV_fL) THEN MCV_fL END AS MCV_fL,
    CASE WHEN isfinite(PT_percent) THEN PT_percent END AS PT_percent,
    CASE WHEN isfinite(LDH_UI_L) THEN LDH_UI_L END AS LDH_UI_L,
    CASE WHEN isfinite(MCHC_g_L) THEN MCHC_g_L END AS MCHC_g_L,
    CASE WHEN isfinite(WBC_G_L) THEN WBC_G_L END AS WBC_G_L,
    CASE WHEN isfinite(Fibrinogen_g_L) THEN Fibrinogen_g_L END AS Fibrinogen_g_L,
    CASE WHEN isfinite(Monocytes_G_L) THEN Monocytes_G_L END AS Monocytes_G_L,
    CASE WHEN isfinite(Platelets_G_L) THEN Platelets_G_L END AS Platelets_G_L,
    CASE WHEN isfinite(Lymphocytes_G_L) THEN Lymphocytes_G_L END AS Lymphocytes_G_L
  FROM d
), g AS (
  SELECT label AS "group", * EXCLUDE (label) FROM f WHERE label IS NOT NULL
  UNION ALL
  SELECT 'all' AS "group", * EXCLUDE (label) FROM f
), long AS (
  SELECT * FROM g UNPIVOT INCLUDE NULLS (value FOR feature IN (age, MCV_fL, PT_percent, LDH_UI_L, MCHC_g_L, WBC_G_L, Fibrinogen_g_L, Monocytes_G_L, Platelets_G_L, Lymphocytes_G_L))
)
SELECT "group", feature, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY ALL
