-- Samples (exact repeats once) with a sample id, a class label and a finite age in [0, 100), and
-- an MCV that is missing or below 130 (a non-finite MCV drops the row); all columns unchanged.
SELECT sample_id, site, age, sex, label, MCV_fL, PT_percent, LDH_UI_L, MCHC_g_L, WBC_G_L, Fibrinogen_g_L,
  Monocytes_G_L, Platelets_G_L, Lymphocytes_G_L, neutrophils_per_ul, neutrophil_ratio,
  p_ALL, p_AML, p_APL, p_base_ALL, p_base_AML, p_base_APL, CAST(scored_at AS TIMESTAMP) AS scored_at
FROM (SELECT DISTINCT * FROM scored_samples)
WHERE sample_id IS NOT NULL AND label IN ('ALL', 'AML', 'APL')
  AND age IS NOT NULL AND isfinite(age) AND age >= 0 AND age < 100
  AND (MCV_fL IS NULL OR (isfinite(MCV_fL) AND MCV_fL < 130))
