-- Crew members of each report's latest version, with the position of first occurrence.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pcr_number
      ORDER BY last_modified DESC NULLS FIRST, exported_at DESC, export_file DESC,
        md5(concat_ws('|', CAST(pcr_number AS VARCHAR), CAST(incident_number AS VARCHAR), CAST(unit_code AS VARCHAR), CAST(shift AS VARCHAR), CAST(crew_member_id_list AS VARCHAR), CAST(psap_call_time AS VARCHAR), CAST(dispatch_notified_time AS VARCHAR), CAST(unit_dispatch_time AS VARCHAR), CAST(unit_enroute_time AS VARCHAR), CAST(unit_arrival_time AS VARCHAR), CAST(unit_pt_contact_time AS VARCHAR), CAST(unit_left_scene_time AS VARCHAR), CAST(unit_arrive_dest_time AS VARCHAR), CAST(unit_toc_time AS VARCHAR), CAST(unit_in_service_time AS VARCHAR), CAST(unit_cancel_time AS VARCHAR), CAST(destination_name AS VARCHAR), CAST(destination_code AS VARCHAR), CAST(transport_disposition AS VARCHAR), CAST(unit_disposition AS VARCHAR), CAST(emd_card_number AS VARCHAR), CAST(dispatch_reason AS VARCHAR), CAST(dispatch_reason_with_code AS VARCHAR), CAST(primary_impression_code AS VARCHAR), CAST(primary_impression_desc AS VARCHAR), CAST(secondary_impression_code_list AS VARCHAR), CAST(secondary_impression_desc_list AS VARCHAR), CAST(level_of_care_provided AS VARCHAR), CAST(response_mode_to_scene AS VARCHAR), CAST(transport_mode_from_scene AS VARCHAR), CAST(dest_odometer_reading AS VARCHAR), CAST(scene_postal_code AS VARCHAR), CAST(who_canceled AS VARCHAR), CAST(incident_status AS VARCHAR), CAST(incident_validity_score AS VARCHAR), CAST(last_modified AS VARCHAR))) DESC) AS rn
    FROM pcr_incidents) WHERE rn = 1),
items AS (
  SELECT pcr_number,
    list_filter(list_transform(string_split_regex(crew_member_id_list, '[|,]'), lambda x: trim(x)),
                lambda x: x <> '') AS arr
  FROM latest WHERE crew_member_id_list IS NOT NULL)
SELECT pcr_number, arr[i] AS provider_id, CAST(min(i) AS INTEGER) AS crew_position
FROM items, generate_series(1, len(arr)) AS t(i)
WHERE len(arr) > 0
GROUP BY pcr_number, arr[i]
