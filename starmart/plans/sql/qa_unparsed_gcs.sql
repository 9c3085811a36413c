-- GCS component texts with no digits at either end and none of the component's keywords.
WITH t AS (
  SELECT 'gcs_eye' AS component, gcs_eye AS raw_text FROM pcr_vitals
  WHERE pcr_number IS NOT NULL AND vital_taken_time IS NOT NULL
  UNION ALL SELECT 'gcs_verbal', gcs_verbal FROM pcr_vitals
  WHERE pcr_number IS NOT NULL AND vital_taken_time IS NOT NULL
  UNION ALL SELECT 'gcs_motor', gcs_motor FROM pcr_vitals
  WHERE pcr_number IS NOT NULL AND vital_taken_time IS NOT NULL)
SELECT component, raw_text, count(*) AS n_rows FROM t
WHERE raw_text IS NOT NULL
  AND NOT regexp_matches(raw_text, '[0-9]+\s*$') AND NOT regexp_matches(raw_text, '^\s*[0-9]+')
  AND NOT (component = 'gcs_eye' AND (lower(raw_text) LIKE '%spontan%' OR lower(raw_text) LIKE '%speech%'
           OR lower(raw_text) LIKE '%verbal%' OR lower(raw_text) LIKE '%pain%' OR lower(raw_text) LIKE '%none%'))
  AND NOT (component = 'gcs_verbal' AND (lower(raw_text) LIKE '%oriented%' OR lower(raw_text) LIKE '%confused%'
           OR lower(raw_text) LIKE '%inappropriate%' OR lower(raw_text) LIKE '%incompreh%'
           OR lower(raw_text) LIKE '%none%'))
  AND NOT (component = 'gcs_motor' AND (lower(raw_text) LIKE '%obeys%' OR lower(raw_text) LIKE '%localiz%'
           OR lower(raw_text) LIKE '%withdraw%' OR lower(raw_text) LIKE '%flex%'
           OR lower(raw_text) LIKE '%extend%' OR lower(raw_text) LIKE '%none%'))
GROUP BY ALL
