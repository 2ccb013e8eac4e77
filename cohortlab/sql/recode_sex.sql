-- Sex cells of the site sheets (header 'sex' after trimming, any case) recoded to Male, Female
-- or null; at sites that write 0/1, 0 is Male and 1 is Female.
WITH c AS (
  SELECT DISTINCT sheet_row, col_no, site, header, cell FROM sheet_cells
), s AS (
  SELECT sheet_row, site, lower(regexp_replace(cell, '^\s+|\s+$', '', 'g')) AS t
  FROM c WHERE lower(regexp_replace(header, '^\s+|\s+$', '', 'g')) = 'sex'
)
SELECT sheet_row, site,
  CASE
    WHEN t IN ('male', 'm') THEN 'Male'
    WHEN t IN ('female', 'f') THEN 'Female'
    WHEN site IN ('belmaro') AND t = '0' THEN 'Male'
    WHEN site IN ('belmaro') AND t = '1' THEN 'Female'
  END AS sex
FROM s
