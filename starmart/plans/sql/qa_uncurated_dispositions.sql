-- Automatically added disposition labels awaiting curation, with their use by latest versions.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pcr_number
      ORDER BY last_modified DESC NULLS FIRST, exported_at DESC, export_file DESC,
        md5(concat_ws('|', CAST(pcr_number AS VARCHAR), CAST(incident_number AS VARCHAR), CAST(unit_code AS VARCHAR), CAST(shift AS VARCHAR), CAST(crew_member_id_list AS VARCHAR), CAST(psap_call_time AS VARCHAR), CAST(dispatch_notified_time AS VARCHAR), CAST(unit_dispatch_time AS VARCHAR), CAST(unit_enroute_time AS VARCHAR), CAST(unit_arrival_time AS VARCHAR), CAST(unit_pt_contact_time AS VARCHAR), CAST(unit_left_scene_time AS VARCHAR), CAST(unit_arrive_dest_time AS VARCHAR), CAST(unit_toc_time AS VARCHAR), CAST(unit_in_service_time AS VARCHAR), CAST(unit_cancel_time AS VARCHAR), CAST(destination_name AS VARCHAR), CAST(destination_code AS VARCHAR), CAST(transport_disposition AS VARCHAR), CAST(unit_disposition AS VARCHAR), CAST(emd_card_number AS VARCHAR), CAST(dispatch_reason AS VARCHAR), CAST(dispatch_reason_with_code AS VARCHAR), CAST(primary_impression_code AS VARCHAR), CAST(primary_impression_desc AS VARCHAR), CAST(secondary_impression_code_list AS VARCHAR), CAST(secondary_impression_desc_list AS VARCHAR), CAST(level_of_care_provided AS VARCHAR), CAST(response_mode_to_scene AS VARCHAR), CAST(transport_mode_from_scene AS VARCHAR), CAST(dest_odometer_reading AS VARCHAR), CAST(scene_postal_code AS VARCHAR), CAST(who_canceled AS VARCHAR), CAST(incident_status AS VARCHAR), CAST(incident_validity_score AS VARCHAR), CAST(last_modified AS VARCHAR))) DESC) AS rn
    FROM pcr_incidents) WHERE rn = 1),
cand AS (
  SELECT DISTINCT source_type, label_raw FROM (
    SELECT 'transport' AS source_type, nullif(trim(transport_disposition), '') AS label_raw FROM pcr_incidents
    UNION ALL SELECT 'unit', nullif(trim(unit_disposition), '') FROM pcr_incidents)
  WHERE label_raw IS NOT NULL
    AND (source_type, label_raw) NOT IN (SELECT (source_type, label_raw) FROM disposition_curation)),
used AS (
  SELECT source_type, label_raw, count(*) AS n FROM (
    SELECT 'transport' AS source_type, transport_disposition AS label_raw FROM latest
    UNION ALL SELECT 'unit', unit_disposition FROM latest)
  WHERE label_raw IS NOT NULL GROUP BY ALL)
SELECT c.source_type, c.label_raw,
  lower(regexp_replace(regexp_replace(c.label_raw, '[^a-zA-Z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS slug,
  CAST(coalesce(u.n, 0) AS BIGINT) AS n_reports
FROM cand c LEFT JOIN used u ON u.source_type = c.source_type AND u.label_raw = c.label_raw
