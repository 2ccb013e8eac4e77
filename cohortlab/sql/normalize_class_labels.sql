-- Class cells of the site sheets (header class, diagnose or diagnosis after trimming, any case)
-- mapped to ALL, AML or APL when the trimmed upper-cased text ends with one; other rows dropped.
WITH c AS (
  SELECT DISTINCT sheet_row, col_no, site, header, cell FROM sheet_cells
), s AS (
  SELECT sheet_row, site, upper(regexp_replace(cell, '^\s+|\s+$', '', 'g')) AS t
  FROM c WHERE lower(regexp_replace(header, '^\s+|\s+$', '', 'g')) IN ('class', 'diagnose', 'diagnosis')
), l AS (
  SELECT sheet_row, site,
    CASE WHEN suffix(t, 'ALL') THEN 'ALL' WHEN suffix(t, 'AML') THEN 'AML' WHEN suffix(t, 'APL') THEN 'APL' END AS label
  FROM s
)
SELECT sheet_row, site, label, CASE label WHEN 'ALL' THEN 0 WHEN 'AML' THEN 1 ELSE 2 END AS code
FROM l WHERE label IS NOT NULL
