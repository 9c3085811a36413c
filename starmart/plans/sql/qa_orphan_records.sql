-- Vital-sign and procedure rows whose report number matches no staged incident.
SELECT 'vitals' AS source, pcr_number, count(*) AS n_rows FROM pcr_vitals
WHERE pcr_number IS NOT NULL AND pcr_number NOT IN (SELECT pcr_number FROM pcr_incidents) GROUP BY ALL
UNION ALL
SELECT 'procedures' AS source, pcr_number, count(*) AS n_rows FROM pcr_procedures
WHERE pcr_number IS NOT NULL AND pcr_number NOT IN (SELECT pcr_number FROM pcr_incidents) GROUP BY ALL
