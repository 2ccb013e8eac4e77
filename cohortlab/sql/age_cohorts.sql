-- Child and adult cohorts per sample (exact repeats once, rows without a finite age dropped): the
-- evaluation rule makes 18 an adult, the analysis rule a child and leaves out the adults of three
-- sites.
SELECT sample_id, site, age,
  CASE WHEN age < 18 THEN 'child' ELSE 'adult' END AS cohort_eval,
  CASE WHEN age <= 18 THEN 'child' WHEN site NOT IN ('valmora', 'kavadi', 'vintera') THEN 'adult' END AS cohort_analysis
FROM (SELECT DISTINCT sample_id, site, age FROM scored_samples)
WHERE age IS NOT NULL AND isfinite(age)
