-- Samples (exact repeats once) with at most two of the nine labs and the monocyte percentage
-- missing or not finite, with that count.
WITH s AS (
  SELECT DISTINCT sample_id, site, MCV_fL,PT_percent,LDH_UI_L,MCHC_g_L,WBC_G_L,Fibrinogen_g_L,Monocytes_G_L,Platelets_G_L,Lymphocytes_G_L FROM scored_samples
), m AS (
  SELECT sample_id, site,
    CAST(MCV_fL IS NULL OR NOT isfinite(MCV_fL) AS INTEGER) + CAST(PT_percent IS NULL OR NOT isfinite(PT_percent) AS INTEGER) + CAST(LDH_UI_L IS NULL OR NOT isfinite(LDH_UI_L) AS INTEGER) + CAST(MCHC_g_L IS NULL OR NOT isfinite(MCHC_g_L) AS INTEGER) + CAST(WBC_G_L IS NULL OR NOT isfinite(WBC_G_L) AS INTEGER) + CAST(Fibrinogen_g_L IS NULL OR NOT isfinite(Fibrinogen_g_L) AS INTEGER) + CAST(Monocytes_G_L IS NULL OR NOT isfinite(Monocytes_G_L) AS INTEGER) + CAST(Platelets_G_L IS NULL OR NOT isfinite(Platelets_G_L) AS INTEGER) + CAST(Lymphocytes_G_L IS NULL OR NOT isfinite(Lymphocytes_G_L) AS INTEGER) + CAST(NOT (isfinite(Monocytes_G_L) AND isfinite(WBC_G_L) AND WBC_G_L > 0) OR Monocytes_G_L IS NULL
      OR WBC_G_L IS NULL AS INTEGER) AS missing
  FROM s
)
SELECT sample_id, site, CAST(missing AS INTEGER) AS missing FROM m WHERE missing <= 2
