-- Days without an export per staging table.
WITH d AS (
  SELECT 'pcr_incidents' AS table_name, CAST(exported_at AS DATE) AS day FROM pcr_incidents
  UNION SELECT 'pcr_vitals', CAST(exported_at AS DATE) FROM pcr_vitals
  UNION SELECT 'pcr_procedures', CAST(exported_at AS DATE) FROM pcr_procedures),
s AS (SELECT table_name, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
allday AS (SELECT table_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT a.table_name, a.day AS missing_date FROM allday a JOIN s USING (table_name)
WHERE a.day > s.lo AND a.day < s.hi
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.table_name = a.table_name AND d.day = a.day)
