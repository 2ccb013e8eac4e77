-- The 20 most frequent diagnosis codes over the newest version of every parsable Condition
-- (every code of a list counts), ties by code, with shares and the mean codes per condition.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY resource_type, resource_id
      ORDER BY version_id DESC, last_updated DESC, exported_at DESC, body) AS rn
  FROM fhir_resources WHERE json_valid(body) AND resource_type = 'Condition'
), cond AS (
  SELECT resource_id, coalesce(json_extract_string(body, '$.code.coding[*].code'), []) AS codes
  FROM r WHERE rn = 1
), totals AS (
  SELECT sum(len(codes)) AS n_codes, avg(len(codes)) AS mean_codes FROM cond
), counts AS (
  SELECT code, count(*) AS n FROM (SELECT unnest(codes) AS code FROM cond) GROUP BY code
), ranked AS (
  SELECT code, n, row_number() OVER (ORDER BY n DESC, code) AS rank FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, code, n, n / t.n_codes AS share, t.mean_codes AS mean_codes
FROM ranked, totals t WHERE rank <= 20
