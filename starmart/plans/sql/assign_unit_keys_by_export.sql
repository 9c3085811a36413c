-- Unit members with their first export and key, keys growing with first appearance.
WITH m AS (SELECT upper(trim(unit_code)) AS unit_code, min(exported_at) AS f
           FROM pcr_incidents WHERE unit_code IS NOT NULL GROUP BY 1)
SELECT unit_code, f AS first_exported_at,
  CAST(1 + row_number() OVER (ORDER BY f NULLS FIRST, unit_code) AS BIGINT) AS unit_key
FROM m WHERE unit_code <> '_UNK'
UNION ALL SELECT '_UNK', NULL, 1
