-- Conditions (newest version of each parsable line) with their patient's and encounter's
-- attributes, restricted to those with a recorded date (no bounds given: the whole span).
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
    coalesce(json_extract_string(body, '$.code.coding[*].code'), []) AS condition_codes
  FROM latest WHERE resource_type = 'Condition'
), pat AS (
  SELECT resource_id AS patient_id, json_extract_string(body, '$.gender') AS sex,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.birthDate'), '\d{4}-\d{2}-\d{2}')
      THEN TRY_CAST(json_extract_string(body, '$.birthDate') AS DATE) END AS birth_date,
    TRY_CAST(json_extract(body, '$.deceasedBoolean') AS BOOLEAN) AS patient_deceased,
    coalesce(list_transform(json_extract(body, '$.name[*]'), lambda x: json_extract_string(x, '$.family')), [])
      AS patient_name_family,
    coalesce(flatten(list_transform(json_extract(body, '$.name[*]'),
      lambda x: coalesce(json_extract_string(x, '$.given[*]'), []))), []) AS patient_name_given
  FROM latest WHERE resource_type = 'Patient'
), enc AS (
  SELECT resource_id AS encounter_id,
    TRY_CAST(json_extract_string(body, '$.period.start') AS TIMESTAMPTZ) AS encounter_start,
    TRY_CAST(json_extract_string(body, '$.period.end') AS TIMESTAMPTZ) AS encounter_end,
    json_extract_string(body, '$.serviceProvider.display') AS site
  FROM latest WHERE resource_type = 'Encounter'
)
SELECT c.condition_id, c.patient_id, c.encounter_id, CAST(c.recorded_date AS TIMESTAMP) AS recorded_date,
  c.condition_codes, p.sex, p.birth_date, p.patient_deceased, p.patient_name_family, p.patient_name_given,
  CAST(e.encounter_start AS TIMESTAMP) AS encounter_start, CAST(e.encounter_end AS TIMESTAMP) AS encounter_end, e.site
FROM cond c LEFT JOIN pat p USING (patient_id) LEFT JOIN enc e USING (encounter_id)
WHERE c.recorded_date IS NOT NULL
