-- Procedure fact: newest version per (report, procedure, time); yes/no flags parsed.
WITH dim AS (
  SELECT row_number() OVER (ORDER BY f NULLS FIRST, procedure_code) AS procedure_key, procedure_code
  FROM (SELECT trim(procedure_code) AS procedure_code, min(exported_at) AS f FROM pcr_procedures
        WHERE nullif(trim(procedure_code), '') IS NOT NULL GROUP BY 1)),
ranked AS (
  SELECT p.*, d.procedure_key, coalesce(p.last_modified, p.procedure_time) AS lm,
    row_number() OVER (PARTITION BY p.pcr_number, d.procedure_key, p.procedure_time
      ORDER BY coalesce(p.last_modified, p.procedure_time) DESC, p.exported_at DESC, p.export_file DESC,
        md5(concat_ws('|', CAST(p.pcr_number AS VARCHAR), CAST(p.procedure_time AS VARCHAR), CAST(p.last_modified AS VARCHAR), CAST(p.procedure_description AS VARCHAR), CAST(p.procedure_code AS VARCHAR), CAST(p.equipment_size AS VARCHAR), CAST(p.attempts AS VARCHAR), CAST(p.successful AS VARCHAR), CAST(p.complication_list AS VARCHAR), CAST(p.patient_response AS VARCHAR), CAST(p."authorization" AS VARCHAR), CAST(p.authorizing_physician AS VARCHAR), CAST(p.vascular_access_location AS VARCHAR), CAST(p.prior_to_ems AS VARCHAR), CAST(p.crew_member_id AS VARCHAR), CAST(p.performer_role AS VARCHAR))) DESC) AS rn
  FROM pcr_procedures p JOIN dim d ON d.procedure_code = trim(p.procedure_code)
  WHERE p.pcr_number IS NOT NULL AND p.procedure_time IS NOT NULL)
SELECT pcr_number, CAST(procedure_key AS BIGINT) AS procedure_key, procedure_time, procedure_description,
  equipment_size, attempts, CASE WHEN lower(trim(successful)) IN ('true', 't', '1', 'y', 'yes') THEN true WHEN lower(trim(successful)) IN ('false', 'f', '0', 'n', 'no') THEN false END AS successful, complication_list, patient_response,
  "authorization", authorizing_physician, vascular_access_location, CASE WHEN lower(trim(prior_to_ems)) IN ('true', 't', '1', 'y', 'yes') THEN true WHEN lower(trim(prior_to_ems)) IN ('false', 'f', '0', 'n', 'no') THEN false END AS prior_to_ems,
  crew_member_id, performer_role, lm AS last_modified
FROM ranked WHERE rn = 1
