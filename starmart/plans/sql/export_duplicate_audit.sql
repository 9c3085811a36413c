-- Exact repeated rows per staging table and export file.
SELECT 'pcr_incidents' AS table_name, export_file, count(*) AS n_rows,
  count(DISTINCT i) AS n_distinct, count(*) - count(DISTINCT i) AS n_repeated
FROM (SELECT export_file, pcr_incidents AS i FROM pcr_incidents) GROUP BY ALL
UNION ALL
SELECT 'pcr_vitals', export_file, count(*), count(DISTINCT v), count(*) - count(DISTINCT v)
FROM (SELECT export_file, pcr_vitals AS v FROM pcr_vitals) GROUP BY ALL
UNION ALL
SELECT 'pcr_procedures', export_file, count(*), count(DISTINCT p), count(*) - count(DISTINCT p)
FROM (SELECT export_file, pcr_procedures AS p FROM pcr_procedures) GROUP BY ALL
