-- One labelled sample per patient from parsable FHIR lines (newest version) and lab results.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY resource_type, resource_id
      ORDER BY version_id DESC, last_updated DESC, exported_at DESC, body) AS rn
  FROM fhir_resources WHERE json_valid(body)
), latest AS (SELECT * FROM r WHERE rn = 1),
cond AS (
  SELECT resource_id AS condition_id,
    regexp_replace(json_extract_string(body, '$.subject.reference'), '^Patient/', '') AS patient_id,
    regexp_replace(json_extract_string(body, '$.encounter.reference'), '^Encounter/', '') AS encounter_id,
    TRY_CAST(json_extract_string(body, '$.recordedDate') AS TIMESTAMPTZ) AS recorded_date,
    coalesce(json_extract_string(body, '$.code.coding[*].code'), []) AS codes
  FROM latest WHERE resource_type = 'Condition'
), firstc AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY recorded_date ASC NULLS LAST, condition_id) AS rn
  FROM cond WHERE patient_id IS NOT NULL
), labelled AS (
  SELECT *, CASE WHEN len(codes) = 0 THEN NULL WHEN len(codes) = 1 THEN codes[1] ELSE list_min(codes) END AS code
  FROM firstc WHERE rn = 1 AND encounter_id IS NOT NULL
), classed AS (
  SELECT *, CASE
      WHEN code IN ('C91.00', 'C91.30', 'C91.50', 'C91.60', 'C91.80', 'C91.90') THEN 'ALL'
      WHEN code IN ('C92.00', 'C92.50', 'C92.60', 'C92.70', 'C92.80', 'C92.90') THEN 'AML'
      WHEN code = 'C92.40' THEN 'APL' END AS label
  FROM labelled
), excluded AS (
  SELECT DISTINCT regexp_replace(json_extract_string(body, '$.encounter.reference'), '^Encounter/', '') AS encounter_id
  FROM fhir_resources
  WHERE resource_type = 'Procedure' AND json_valid(body)
    AND (list_contains(json_extract_string(body, '$.code.coding[*].code'), '8-860')
      OR list_contains(json_extract_string(body, '$.code.coding[*].code'), '8-863'))
), pat AS (
  SELECT resource_id AS patient_id, json_extract_string(body, '$.gender') AS sex,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.birthDate'), '\d{4}-\d{2}-\d{2}')
      THEN TRY_CAST(json_extract_string(body, '$.birthDate') AS DATE) END AS birth_date
  FROM latest WHERE resource_type = 'Patient'
), enc AS (
  SELECT resource_id AS encounter_id, json_extract_string(body, '$.serviceProvider.display') AS site
  FROM latest WHERE resource_type = 'Encounter'
), v AS (
  SELECT DISTINCT observation_id, encounter_id, code, effective_date, value FROM lab_observations
  WHERE effective_date IS NOT NULL AND isfinite(value)
    AND code IN ('zMCV', 'zTPZCS', 'zLDH', 'zMCHC', 'zLEUA', 'zFIBRCS', 'zMON#', 'zTHRA', 'zLYM#', 'zMONOMA', 'zLYMPMA')
), e AS (
  SELECT *, row_number() OVER (PARTITION BY encounter_id, code ORDER BY effective_date, observation_id) AS rn FROM v
), f AS (
  SELECT encounter_id, code, value * CASE code WHEN 'zMCHC' THEN 10.0 WHEN 'zFIBRCS' THEN 0.01 ELSE 1.0 END AS si
  FROM e WHERE rn = 1
), wide AS (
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
)
SELECT c.patient_id, c.encounter_id, enc.site,
  CAST(year(CAST(c.recorded_date AS DATE)) - year(p.birth_date)
    - CASE WHEN month(CAST(c.recorded_date AS DATE)) < month(p.birth_date)
             OR (month(CAST(c.recorded_date AS DATE)) = month(p.birth_date) AND day(CAST(c.recorded_date AS DATE)) < day(p.birth_date))
           THEN 1 ELSE 0 END AS INTEGER) AS age,
  p.sex, c.label, w.MCV_fL, w.PT_percent, w.LDH_UI_L, w.MCHC_g_L, w.WBC_G_L, w.Fibrinogen_g_L, w.Monocytes_G_L,
  w.Platelets_G_L, w.Lymphocytes_G_L
FROM classed c
JOIN wide w ON w.encounter_id = c.encounter_id
LEFT JOIN pat p ON p.patient_id = c.patient_id
LEFT JOIN enc ON enc.encounter_id = c.encounter_id
WHERE c.label IS NOT NULL AND c.encounter_id NOT IN (SELECT encounter_id FROM excluded WHERE encounter_id IS NOT NULL)
