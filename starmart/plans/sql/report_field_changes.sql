-- Fields of a report that held several values, with the first and last exported one.
WITH texts AS (
  SELECT pcr_number, exported_at, CAST(COLUMNS(* EXCLUDE (pcr_number, exported_at, export_file, last_modified)) AS VARCHAR)
  FROM pcr_incidents),
fields AS (
  FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (pcr_number, exported_at))))),
changed AS (
  SELECT pcr_number, column_name, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_values,
    min(exported_at) AS first_at, max(exported_at) AS last_at
  FROM fields GROUP BY ALL)
SELECT c.pcr_number, c.column_name, CAST(n_values AS BIGINT) AS n_values,
  max(CASE WHEN exported_at = first_at THEN CASE WHEN column_name LIKE '%\_time' ESCAPE '\' THEN v[:19] ELSE v END END) AS first_value,
  max(CASE WHEN exported_at = last_at THEN CASE WHEN column_name LIKE '%\_time' ESCAPE '\' THEN v[:19] ELSE v END END) AS last_value
FROM changed c JOIN fields f USING (pcr_number, column_name)
WHERE n_values > 1 GROUP BY ALL
