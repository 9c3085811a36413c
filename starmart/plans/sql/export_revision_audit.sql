-- Revision history per report.
WITH e AS (
  SELECT pcr_number, exported_at, min(last_modified) AS lo, max(last_modified) AS hi
  FROM pcr_incidents GROUP BY ALL),
late AS (
  SELECT DISTINCT a.pcr_number FROM e a JOIN e b
    ON a.pcr_number = b.pcr_number AND a.exported_at > b.exported_at AND a.lo < b.hi)
SELECT pcr_number, count(*) AS n_rows, count(DISTINCT last_modified) AS n_versions,
  count(DISTINCT exported_at) AS n_exports, min(exported_at) AS first_exported_at,
  max(exported_at) AS last_exported_at,
  CAST(trunc((epoch_us(max(last_modified)) - epoch_us(min(last_modified))) / 1000000.0) AS BIGINT) AS revision_span_seconds,
  pcr_number IN (SELECT pcr_number FROM late) AS late_version
FROM pcr_incidents GROUP BY pcr_number
