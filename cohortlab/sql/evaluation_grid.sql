-- Per age cohort, cutoff and class: one-vs-rest counts, rank-based AUC and rates.
WITH d AS (
  SELECT DISTINCT sample_id, age, label, MCV_fL, PT_percent, LDH_UI_L, MCHC_g_L, WBC_G_L, Fibrinogen_g_L,
         Monocytes_G_L, Platelets_G_L, Lymphocytes_G_L, p_ALL, p_AML, p_APL
  FROM scored_samples
), f AS (
  SELECT sample_id, label,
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
    CASE WHEN isfinite(p_ALL) THEN p_ALL END AS p_ALL,
    CASE WHEN isfinite(p_AML) THEN p_AML END AS p_AML,
    CASE WHEN isfinite(p_APL) THEN p_APL END AS p_APL
  FROM d
), b AS (
  SELECT *, CASE WHEN age < 18 THEN 'child' ELSE 'adult' END AS cohort
  FROM f WHERE age IS NOT NULL AND label IN ('ALL', 'AML', 'APL') AND p_ALL IS NOT NULL
), sized AS (
  SELECT b.* FROM b JOIN (SELECT cohort, count(*) AS cn FROM b GROUP BY cohort) c USING (cohort)
  WHERE (cohort = 'child' AND cn > 30) OR (cohort = 'adult' AND cn >= 30)
), pr AS (
  SELECT * FROM sized
  WHERE (CAST(MCV_fL IS NULL AS INT) + CAST(PT_percent IS NULL AS INT) + CAST(LDH_UI_L IS NULL AS INT)
       + CAST(MCHC_g_L IS NULL AS INT) + CAST(WBC_G_L IS NULL AS INT) + CAST(Fibrinogen_g_L IS NULL AS INT)
       + CAST(Monocytes_G_L IS NULL AS INT) + CAST(Platelets_G_L IS NULL AS INT) + CAST(Lymphocytes_G_L IS NULL AS INT)
       + CAST((CASE WHEN Monocytes_G_L IS NOT NULL AND WBC_G_L > 0 THEN Monocytes_G_L * 100 / WBC_G_L END) IS NULL AS INT)) <= 2
), pred AS (
  SELECT *,
    CASE WHEN coalesce(p_ALL, -1) >= coalesce(p_AML, -1) AND coalesce(p_ALL, -1) >= coalesce(p_APL, -1) THEN 'ALL'
         WHEN coalesce(p_AML, -1) >= coalesce(p_APL, -1) THEN 'AML' ELSE 'APL' END AS predicted,
    greatest(p_ALL, p_AML, p_APL) AS top_p
  FROM pr
), cut AS (
  SELECT *, 'none' AS cutoff FROM pred
  UNION ALL
  SELECT *, 'overall' AS cutoff FROM pred
  WHERE top_p >= CASE predicted WHEN 'ALL' THEN 0.4528432 WHEN 'AML' THEN 0.5001304 ELSE 0.3770665 END
  UNION ALL
  SELECT *, 'confident' AS cutoff FROM pred
  WHERE top_p >= CASE predicted WHEN 'ALL' THEN 0.9593636 WHEN 'AML' THEN 0.9448341 ELSE 0.7487954 END
), kept AS (
  SELECT cut.* FROM cut JOIN (SELECT cohort, cutoff, label, count(*) AS ln FROM cut GROUP BY ALL) k
    USING (cohort, cutoff, label)
  WHERE ln >= 10
), long AS (
  SELECT cohort, cutoff, 'ALL' AS class, label = 'ALL' AS pos, predicted = 'ALL' AS hit, p_ALL AS score FROM kept
  UNION ALL
  SELECT cohort, cutoff, 'AML', label = 'AML', predicted = 'AML', p_AML FROM kept
  UNION ALL
  SELECT cohort, cutoff, 'APL', label = 'APL', predicted = 'APL', p_APL FROM kept
), ranked AS (
  SELECT *,
    CASE WHEN score IS NOT NULL THEN
      rank() OVER (PARTITION BY cohort, cutoff, class, score IS NULL ORDER BY score)
      + (count(*) OVER (PARTITION BY cohort, cutoff, class, score) - 1) / 2.0 END AS midrank
  FROM long
), agg AS (
  SELECT cohort, cutoff, class, count(*) AS n,
    sum(CAST(pos AS BIGINT)) AS p,
    sum(CAST(pos AND hit AS BIGINT)) AS tp,
    sum(CAST(NOT pos AND hit AS BIGINT)) AS fp,
    sum(CAST(pos AND NOT hit AS BIGINT)) AS fn,
    sum(CASE WHEN pos AND score IS NOT NULL THEN midrank ELSE 0 END) AS rank_sum,
    sum(CASE WHEN pos AND score IS NOT NULL THEN 1 ELSE 0 END) AS pa,
    sum(CASE WHEN NOT pos AND score IS NOT NULL THEN 1 ELSE 0 END) AS na
  FROM ranked GROUP BY ALL
)
SELECT cohort, cutoff, class, CAST(n AS BIGINT) AS n, CAST(p AS BIGINT) AS positives,
  CASE WHEN pa > 0 AND na > 0 THEN (rank_sum - pa * (pa + 1) / 2.0) / (pa * na) END AS auc,
  (tp + (n - p - fp)) / n AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM agg
WHERE p > 0
