-- Yes/no values that match no recognised token.
SELECT source_column, raw_value, count(*) AS n_rows FROM (
  SELECT 'obtained_prior_care' AS source_column, obtained_prior_care AS raw_value FROM pcr_vitals
  UNION ALL SELECT 'successful', successful FROM pcr_procedures
  UNION ALL SELECT 'prior_to_ems', prior_to_ems FROM pcr_procedures)
WHERE raw_value IS NOT NULL
  AND lower(trim(raw_value)) NOT IN ('true', 't', '1', 'y', 'yes', 'false', 'f', '0', 'n', 'no')
GROUP BY ALL
