-- In-sample local outlier factor of every complete sample (age, nine labs, monocyte percentage;
-- exact repeats once, unscaled) by brute force over all pairs: each row's k = min(20, n - 1)
-- nearest other rows by Euclidean distance, ties by sample_id.
WITH s AS (
  SELECT DISTINCT sample_id, age, MCV_fL, PT_percent, LDH_UI_L, MCHC_g_L, WBC_G_L, Fibrinogen_g_L, Monocytes_G_L, Platelets_G_L, Lymphocytes_G_L FROM scored_samples
), c AS (
  SELECT *, CASE WHEN isfinite(Monocytes_G_L) AND isfinite(WBC_G_L) AND WBC_G_L > 0
      THEN Monocytes_G_L * 100.0 / WBC_G_L END AS mp
  FROM s
), x AS (
  SELECT * FROM c WHERE age IS NOT NULL AND isfinite(age) AND MCV_fL IS NOT NULL AND isfinite(MCV_fL) AND PT_percent IS NOT NULL AND isfinite(PT_percent) AND LDH_UI_L IS NOT NULL AND isfinite(LDH_UI_L) AND MCHC_g_L IS NOT NULL AND isfinite(MCHC_g_L) AND WBC_G_L IS NOT NULL AND isfinite(WBC_G_L) AND Fibrinogen_g_L IS NOT NULL AND isfinite(Fibrinogen_g_L) AND Monocytes_G_L IS NOT NULL AND isfinite(Monocytes_G_L) AND Platelets_G_L IS NOT NULL AND isfinite(Platelets_G_L) AND Lymphocytes_G_L IS NOT NULL AND isfinite(Lymphocytes_G_L) AND mp IS NOT NULL AND isfinite(mp)
), kk AS (
  SELECT least(20, count(*) - 1) AS k FROM x
), d AS (
  SELECT a.sample_id AS a, b.sample_id AS b, sqrt((a.age - b.age) * (a.age - b.age) + (a.MCV_fL - b.MCV_fL) * (a.MCV_fL - b.MCV_fL) + (a.PT_percent - b.PT_percent) * (a.PT_percent - b.PT_percent) + (a.LDH_UI_L - b.LDH_UI_L) * (a.LDH_UI_L - b.LDH_UI_L) + (a.MCHC_g_L - b.MCHC_g_L) * (a.MCHC_g_L - b.MCHC_g_L) + (a.WBC_G_L - b.WBC_G_L) * (a.WBC_G_L - b.WBC_G_L) + (a.Fibrinogen_g_L - b.Fibrinogen_g_L) * (a.Fibrinogen_g_L - b.Fibrinogen_g_L) + (a.Monocytes_G_L - b.Monocytes_G_L) * (a.Monocytes_G_L - b.Monocytes_G_L) + (a.Platelets_G_L - b.Platelets_G_L) * (a.Platelets_G_L - b.Platelets_G_L) + (a.Lymphocytes_G_L - b.Lymphocytes_G_L) * (a.Lymphocytes_G_L - b.Lymphocytes_G_L) + (a.mp - b.mp) * (a.mp - b.mp)) AS d
  FROM x a JOIN x b ON a.sample_id <> b.sample_id
), nb AS (
  SELECT a, b, d FROM (
    SELECT *, row_number() OVER (PARTITION BY a ORDER BY d, b) AS rk FROM d
  ), kk WHERE rk <= kk.k
), kd AS (
  SELECT a, max(d) AS kdist FROM nb GROUP BY a
), lrd AS (
  SELECT nb.a, 1.0 / (avg(greatest(kd.kdist, nb.d)) + 1e-10) AS lrd
  FROM nb JOIN kd ON kd.a = nb.b GROUP BY nb.a
)
SELECT nb.a AS sample_id, -avg(l2.lrd) / l1.lrd AS score, -avg(l2.lrd) / l1.lrd < -1.5 AS outlier
FROM nb JOIN lrd l2 ON l2.a = nb.b JOIN lrd l1 ON l1.a = nb.a
GROUP BY nb.a, l1.lrd
