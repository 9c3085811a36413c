-- Procedure dimension: one description per trimmed code, keys in first-export order.
WITH m AS (SELECT trim(procedure_code) AS procedure_code,
             max(nullif(trim(procedure_description), '')) AS d, min(exported_at) AS f
           FROM pcr_procedures WHERE nullif(trim(procedure_code), '') IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY f NULLS FIRST, procedure_code) AS BIGINT) AS procedure_key,
  procedure_code, d AS procedure_description
FROM m
