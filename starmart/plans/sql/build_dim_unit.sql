-- Unit dimension: '_UNK' is key 1; new members follow first export, then code.
WITH m AS (SELECT upper(trim(unit_code)) AS unit_code, min(exported_at) AS f
           FROM pcr_incidents WHERE unit_code IS NOT NULL GROUP BY 1),
n AS (SELECT unit_code, 1 + row_number() OVER (ORDER BY f NULLS FIRST, unit_code) AS unit_key
      FROM m WHERE unit_code <> '_UNK')
SELECT CAST(unit_key AS BIGINT) AS unit_key, unit_code,
  CASE WHEN unit_code IN ('EMS1', 'EMS10') THEN 'ALS' WHEN unit_code LIKE 'P%' THEN 'ALS'
       WHEN unit_code LIKE 'A%' THEN 'BLS' ELSE 'UNKNOWN' END AS service_level,
  CAST(NULL AS VARCHAR) AS notes
FROM n
UNION ALL SELECT 1, '_UNK', 'UNKNOWN', NULL
