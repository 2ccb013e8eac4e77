-- One row per encounter: earliest valid SI value of each of the nine labs, with fallback codes.
WITH v AS (
  SELECT DISTINCT observation_id, encounter_id, code, effective_date, value FROM lab_observations
  WHERE effective_date IS NOT NULL AND isfinite(value)
    AND code IN ('zMCV', 'zTPZCS', 'zLDH', 'zMCHC', 'zLEUA', 'zFIBRCS', 'zMON#', 'zTHRA', 'zLYM#', 'zMONOMA', 'zLYMPMA')
), e AS (
  SELECT *, row_number() OVER (PARTITION BY encounter_id, code ORDER BY effective_date, observation_id) AS rn FROM v
), f AS (
  SELECT encounter_id, code,
    value * CASE code WHEN 'zMCHC' THEN 10.0 WHEN 'zFIBRCS' THEN 0.01 ELSE 1.0 END AS si
  FROM e WHERE rn = 1
)
SELECT encounter_id,
  max(si) FILTER (WHERE code = 'zMCV') AS MCV_fL,
  max(si) FILTER (WHERE code = 'zTPZCS') AS PT_percent,
  max(si) FILTER (WHERE code = 'zLDH') AS LDH_UI_L,
  max(si) FILTER (WHERE code = 'zMCHC') AS MCHC_g_L,
  max(si) FILTER (WHERE code = 'zLEUA') AS WBC_G_L,
  max(si) FILTER (WHERE code = 'zFIBRCS') AS Fibrinogen_g_L,
  coalesce(max(si) FILTER (WHERE code = 'zMON#'), max(si) FILTER (WHERE code = 'zMONOMA')) AS Monocytes_G_L,
  max(si) FILTER (WHERE code = 'zTHRA') AS Platelets_G_L,
  coalesce(max(si) FILTER (WHERE code = 'zLYM#'), max(si) FILTER (WHERE code = 'zLYMPMA')) AS Lymphocytes_G_L
FROM f GROUP BY encounter_id
