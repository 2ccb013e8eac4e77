-- Monocytes as a percentage of white cells per scored row (repeats kept); null unless both
-- counts are finite and the white-cell count is positive.
SELECT sample_id, Monocytes_G_L, WBC_G_L,
  CASE WHEN isfinite(Monocytes_G_L) AND isfinite(WBC_G_L) AND WBC_G_L > 0 THEN Monocytes_G_L * 100.0 / WBC_G_L END
    AS Monocytes_percent
FROM scored_samples
