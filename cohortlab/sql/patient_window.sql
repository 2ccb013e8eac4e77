-- Each patient's conditions, encounters and dated lab results in [first condition, +30 days),
-- from the newest version of every parsable resource; lab rows reach the patient through their
-- encounter.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY resource_type, resource_id
      ORDER BY version_id DESC, last_updated DESC, exported_at DESC, body) AS rn
  FROM fhir_resources WHERE json_valid(body)
), latest AS (SELECT * FROM r WHERE rn = 1),
cond AS (
  SELECT regexp_replace(json_extract_string(body, '$.subject.reference'), '^Patient/', '') AS patient_id,
    'Condition' AS resource, resource_id,
    TRY_CAST(json_extract_string(body, '$.recordedDate') AS TIMESTAMPTZ) AS ts
  FROM latest WHERE resource_type = 'Condition'
), enc AS (
  SELECT resource_id AS encounter_id,
    regexp_replace(json_extract_string(body, '$.subject.reference'), '^Patient/', '') AS patient_id,
    TRY_CAST(json_extract_string(body, '$.period.start') AS TIMESTAMPTZ) AS ts
  FROM latest WHERE resource_type = 'Encounter'
), labs AS (
  SELECT DISTINCT observation_id, encounter_id, effective_date FROM lab_observations WHERE effective_date IS NOT NULL
), timeline AS (
  SELECT patient_id, resource, resource_id, ts FROM cond
  UNION ALL SELECT patient_id, 'Encounter', encounter_id, ts FROM enc
  UNION ALL SELECT e.patient_id, 'Observation', l.observation_id, CAST(l.effective_date AS TIMESTAMPTZ)
  FROM labs l JOIN enc e USING (encounter_id)
), windows AS (
  SELECT patient_id, min(ts) AS w_start FROM cond
  WHERE patient_id IS NOT NULL AND ts IS NOT NULL GROUP BY patient_id
)
SELECT t.patient_id, t.resource, t.resource_id, CAST(t.ts AS TIMESTAMP) AS "at",
  CAST(w.w_start AS TIMESTAMP) AS "start", CAST(w.w_start + INTERVAL 30 DAY AS TIMESTAMP) AS "end"
FROM timeline t JOIN windows w USING (patient_id)
WHERE t.patient_id IS NOT NULL AND t.ts IS NOT NULL AND t.ts >= w.w_start AND t.ts < w.w_start + INTERVAL 30 DAY
