-- Linked Patient records (newest version of each parsable line; links in both directions, chains
-- followed) merged into one agreed row per member; groups with several or no birth dates, death
-- dates more than three days apart, or a death before birth are left out.
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER (PARTITION BY resource_id
      ORDER BY version_id DESC, last_updated DESC, exported_at DESC, body) AS rn
  FROM fhir_resources WHERE json_valid(body) AND resource_type = 'Patient'
), rec AS (
  SELECT resource_id AS patient_id,
    CASE
      WHEN regexp_full_match(json_extract_string(body, '$.birthDate'), '\d{4}-\d{2}-\d{2}')
        THEN TRY_CAST(json_extract_string(body, '$.birthDate') AS DATE)
      WHEN regexp_full_match(json_extract_string(body, '$.birthDate'), '\d{4}-\d{2}')
        THEN TRY_CAST(json_extract_string(body, '$.birthDate') || '-01' AS DATE)
      WHEN regexp_full_match(json_extract_string(body, '$.birthDate'), '\d{4}')
        THEN TRY_CAST(json_extract_string(body, '$.birthDate') || '-01-01' AS DATE)
    END AS birth_date,
    lower(json_extract_string(body, '$.gender')) AS sex,
    CAST(TRY_CAST(json_extract_string(body, '$.deceasedDateTime') AS TIMESTAMPTZ) AS DATE) AS deceased_date,
    coalesce(json_extract_string(body, '$.identifier[*].system'), []) AS systems,
    coalesce(json_extract_string(body, '$.link[*].other.reference'), []) AS links
  FROM r WHERE rn = 1
), e1 AS (
  SELECT patient_id AS a, regexp_replace(l, '^Patient/', '') AS b
  FROM (SELECT patient_id, unnest(links) AS l FROM rec) WHERE l IS NOT NULL
), e AS (
  SELECT DISTINCT a, b FROM (SELECT a, b FROM e1 UNION ALL SELECT b, a FROM e1) WHERE a <> b
), reach(v, u) AS (
  SELECT a, a FROM e
  UNION
  SELECT reach.v, e.b FROM reach JOIN e ON reach.u = e.a
), comp AS (
  SELECT v AS patient_id, min(u) AS group_id FROM reach GROUP BY v
), groups AS (
  SELECT * FROM comp
  UNION ALL SELECT patient_id, patient_id FROM rec WHERE patient_id NOT IN (SELECT patient_id FROM comp)
), joined AS (
  SELECT g.group_id, g.patient_id, rec.birth_date, rec.sex, rec.deceased_date, rec.systems
  FROM groups g LEFT JOIN rec USING (patient_id)
), sys AS (
  SELECT group_id, string_agg(DISTINCT s, ',' ORDER BY s) AS identifier_systems
  FROM (SELECT group_id, unnest(systems) AS s FROM joined) WHERE s IS NOT NULL GROUP BY group_id
), per AS (
  SELECT group_id, count(*) AS group_size, count(DISTINCT birth_date) AS births, min(birth_date) AS birth_date,
    min(deceased_date) AS d_min, max(deceased_date) AS d_max,
    bool_or(sex = 'male') AS male, bool_or(sex = 'female') AS female
  FROM joined GROUP BY group_id
), good AS (
  SELECT * FROM per
  WHERE births = 1 AND (d_max IS NULL OR date_diff('day', d_min, d_max) <= 3) AND (d_min IS NULL OR d_min >= birth_date)
)
SELECT g.patient_id, g.group_id, good.group_size, good.birth_date,
  CASE WHEN male AND female THEN 'unknown' WHEN male THEN 'male' WHEN female THEN 'female' ELSE 'other' END AS sex,
  good.d_min AS deceased_date, coalesce(sys.identifier_systems, '') AS identifier_systems
FROM groups g JOIN good USING (group_id) LEFT JOIN sys USING (group_id)
