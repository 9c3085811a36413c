-- Raw unit and destination codes that differ from their normalized form.
SELECT code_type, raw_code, upper(trim(raw_code)) AS normalized_code, count(*) AS n_rows FROM (
  SELECT 'unit' AS code_type, unit_code AS raw_code FROM pcr_incidents
  UNION ALL SELECT 'destination', destination_code FROM pcr_incidents)
WHERE raw_code IS NOT NULL AND raw_code <> upper(trim(raw_code)) GROUP BY ALL
