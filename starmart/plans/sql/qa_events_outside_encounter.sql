-- Vital signs and procedures timed before the call or after the unit returned to service.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pcr_number
      ORDER BY last_modified DESC NULLS FIRST, exported_at DESC, export_file DESC,
        md5(concat_ws('|', CAST(pcr_number AS VARCHAR), CAST(incident_number AS VARCHAR), CAST(unit_code AS VARCHAR), CAST(shift AS VARCHAR), CAST(crew_member_id_list AS VARCHAR), CAST(psap_call_time AS VARCHAR), CAST(dispatch_notified_time AS VARCHAR), CAST(unit_dispatch_time AS VARCHAR), CAST(unit_enroute_time AS VARCHAR), CAST(unit_arrival_time AS VARCHAR), CAST(unit_pt_contact_time AS VARCHAR), CAST(unit_left_scene_time AS VARCHAR), CAST(unit_arrive_dest_time AS VARCHAR), CAST(unit_toc_time AS VARCHAR), CAST(unit_in_service_time AS VARCHAR), CAST(unit_cancel_time AS VARCHAR), CAST(destination_name AS VARCHAR), CAST(destination_code AS VARCHAR), CAST(transport_disposition AS VARCHAR), CAST(unit_disposition AS VARCHAR), CAST(emd_card_number AS VARCHAR), CAST(dispatch_reason AS VARCHAR), CAST(dispatch_reason_with_code AS VARCHAR), CAST(primary_impression_code AS VARCHAR), CAST(primary_impression_desc AS VARCHAR), CAST(secondary_impression_code_list AS VARCHAR), CAST(secondary_impression_desc_list AS VARCHAR), CAST(level_of_care_provided AS VARCHAR), CAST(response_mode_to_scene AS VARCHAR), CAST(transport_mode_from_scene AS VARCHAR), CAST(dest_odometer_reading AS VARCHAR), CAST(scene_postal_code AS VARCHAR), CAST(who_canceled AS VARCHAR), CAST(incident_status AS VARCHAR), CAST(incident_validity_score AS VARCHAR), CAST(last_modified AS VARCHAR))) DESC) AS rn
    FROM pcr_incidents) WHERE rn = 1), ev AS (
  SELECT DISTINCT 'vitals' AS source, pcr_number, vital_taken_time AS event_time FROM pcr_vitals
  WHERE pcr_number IS NOT NULL AND vital_taken_time IS NOT NULL
  UNION
  SELECT DISTINCT 'procedures', pcr_number, procedure_time FROM pcr_procedures
  WHERE pcr_number IS NOT NULL AND procedure_time IS NOT NULL)
SELECT source, ev.pcr_number, event_time, 'before_call' AS position,
  CAST(trunc((epoch_us(psap_call_time) - epoch_us(event_time)) / 60000000.0) AS BIGINT) AS minutes_outside
FROM ev JOIN latest l ON ev.pcr_number = l.pcr_number WHERE event_time < psap_call_time
UNION ALL
SELECT source, ev.pcr_number, event_time, 'after_in_service',
  CAST(trunc((epoch_us(event_time) - epoch_us(unit_in_service_time)) / 60000000.0) AS BIGINT)
FROM ev JOIN latest l ON ev.pcr_number = l.pcr_number WHERE event_time > unit_in_service_time
