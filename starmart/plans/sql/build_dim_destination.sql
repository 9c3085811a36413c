-- Destination dimension with the greatest trimmed non-blank name per code.
WITH m AS (SELECT upper(trim(destination_code)) AS destination_code,
             max(nullif(trim(destination_name), '')) AS name, min(exported_at) AS f
           FROM pcr_incidents WHERE destination_code IS NOT NULL GROUP BY 1),
n AS (SELECT destination_code, name,
        1 + row_number() OVER (ORDER BY f NULLS FIRST, destination_code) AS destination_key
      FROM m WHERE destination_code <> '_UNK')
SELECT CAST(destination_key AS BIGINT) AS destination_key, destination_code, name AS destination_name,
  CAST(NULL AS VARCHAR) AS notes FROM n
UNION ALL
SELECT 1, '_UNK', coalesce((SELECT name FROM m WHERE destination_code = '_UNK'), 'UNKNOWN'), NULL
