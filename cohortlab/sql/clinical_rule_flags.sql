-- The six clinical plausibility rules per scored row (repeats kept): fired labels joined by '; '
-- in rule order ('' if none) and a 0/1 flag; a rule with a missing or non-finite input does not fire.
WITH s AS (
  SELECT sample_id,
    CASE WHEN isfinite(WBC_G_L) THEN WBC_G_L END AS wbc,
    CASE WHEN isfinite(Platelets_G_L) THEN Platelets_G_L END AS plt,
    CASE WHEN isfinite(neutrophil_ratio) THEN neutrophil_ratio END AS ratio,
    CASE WHEN isfinite(neutrophils_per_ul) THEN neutrophils_per_ul END AS per_ul
  FROM scored_samples
), v AS (
  SELECT sample_id, wbc, plt,
    CASE WHEN ratio IS NOT NULL THEN CASE WHEN ratio <= 1 THEN ratio * 100 ELSE ratio END
         WHEN wbc > 0 THEN per_ul / (wbc * 1000) * 100 END AS pct,
    per_ul / 1000 AS anc
  FROM s
), r AS (
  SELECT sample_id, list_filter([
      CASE WHEN wbc > 20 AND pct > 20 THEN 'WBC>20_Neut>20%:less_likely_leukemia' END,
      CASE WHEN pct > 80 THEN 'Neut>80%:not_acute_leukemia_Sepsis' END,
      CASE WHEN anc > 20.5 THEN 'NeutAbs>20.5:unlikely_leukemia' END,
      CASE WHEN wbc >= 12 AND wbc <= 18 AND plt > 150 THEN 'WBC_12-18_Plt>150:likely_infection_not_AL' END,
      CASE WHEN wbc < 3 AND pct > 50 THEN 'WBC<4_Neut>40%:less_likely_leukemia' END,
      CASE WHEN anc < 1 AND plt > 150 THEN 'NeutAbs<1.0_Plt>150:unlikely_AL' END
    ], lambda x: x IS NOT NULL) AS fired
  FROM v
)
SELECT sample_id, array_to_string(fired, '; ') AS rule_labels, CAST(len(fired) > 0 AS INTEGER) AS flagged FROM r
