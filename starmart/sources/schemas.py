"""Staged and mart layouts of the EMS quality mart, as Spark DDL.

Column order matters: positional CSV loads and the staged export layouts
follow it, and mart tables are written in it.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

# Staged incident layout: one exported version of a patient care report (36 columns).
INCIDENT_STAGE_DDL = """
pcr_number string, incident_number string, unit_code string, shift string, crew_member_id_list string,
psap_call_time timestamp_ntz, dispatch_notified_time timestamp_ntz, unit_dispatch_time timestamp_ntz,
unit_enroute_time timestamp_ntz, unit_arrival_time timestamp_ntz, unit_pt_contact_time timestamp_ntz,
unit_left_scene_time timestamp_ntz, unit_arrive_dest_time timestamp_ntz, unit_toc_time timestamp_ntz,
unit_in_service_time timestamp_ntz, unit_cancel_time timestamp_ntz,
destination_name string, destination_code string, transport_disposition string, unit_disposition string,
emd_card_number string, dispatch_reason string, dispatch_reason_with_code string,
primary_impression_code string, primary_impression_desc string,
secondary_impression_code_list string, secondary_impression_desc_list string,
level_of_care_provided string, response_mode_to_scene string, transport_mode_from_scene string,
dest_odometer_reading decimal(18,4), scene_postal_code string, who_canceled string,
incident_status string, incident_validity_score int, last_modified timestamp_ntz
"""

# Staged vital-sign layout: one wide set of measurements (33 columns).
VITALS_STAGE_DDL = """
pcr_number string, vital_taken_time timestamp_ntz, last_modified timestamp_ntz,
obtained_prior_care string, cardiac_rhythm string, ecg_type string,
sbp int, dbp int, bp_method string, map int,
heart_rate int, hr_method string, spo2 int, pulse_rhythm string, resp_rate int, resp_effort string,
etco2 int, blood_glucose int,
gcs_eye string, gcs_verbal string, gcs_motor string, gcs_qualifier_list string, gcs_total int, avpu string,
temperature_f int, temperature_method string,
pain_score int, pain_scale_type string, stroke_scale_result string, stroke_scale_type string,
reperfusion_checklist string, apgar_score int, revised_trauma_score int
"""

# Staged procedure layout (16 columns).
PROCEDURES_STAGE_DDL = """
pcr_number string, procedure_time timestamp_ntz, last_modified timestamp_ntz,
procedure_description string, procedure_code string, equipment_size string, attempts int,
successful string, complication_list string, patient_response string, authorization string,
authorizing_physician string, vascular_access_location string,
prior_to_ems string, crew_member_id string, performer_role string
"""

# Load lineage carried by every staged row.
LINEAGE_DDL = "export_file string, exported_at timestamp_ntz"

DIM_UNIT_DDL = "unit_key bigint, unit_code string, service_level string, notes string"
DIM_DESTINATION_DDL = ("destination_key bigint, destination_code string, destination_name string, "
                       "notes string")
DIM_DISPOSITION_DDL = """
disposition_key bigint, source_type string, label_raw string, slug string, category string,
is_transport_expected boolean, is_patient_encounter boolean, is_canceled boolean, notes string
"""
DIM_VITAL_TYPE_DDL = """
vital_type_key bigint, vital_type_code string, nemsis_element string, is_pain_score boolean,
is_numeric boolean, scale_family string, notes string, display_name string
"""
DIM_PROCEDURE_DDL = "procedure_key bigint, procedure_code string, procedure_description string"

FACT_INCIDENT_DDL = """
pcr_number string, unit_key bigint, destination_key bigint, transport_disp_key bigint, unit_disp_key bigint,
psap_call_time timestamp_ntz, dispatch_notified_time timestamp_ntz, unit_dispatch_time timestamp_ntz,
unit_enroute_time timestamp_ntz, unit_arrival_time timestamp_ntz, unit_pt_contact_time timestamp_ntz,
unit_left_scene_time timestamp_ntz, unit_arrive_dest_time timestamp_ntz, unit_toc_time timestamp_ntz,
unit_in_service_time timestamp_ntz, unit_cancel_time timestamp_ntz,
incident_number string, unit_code string, destination_name string, destination_code string,
transport_disposition string, unit_disposition string, emd_card_number string,
dispatch_reason string, dispatch_reason_with_code string,
primary_impression_code string, primary_impression_desc string,
secondary_impression_code_list string, secondary_impression_desc_list string,
level_of_care_provided string, response_mode_to_scene string, transport_mode_from_scene string,
dest_odometer_reading decimal(18,4), scene_postal_code string, who_canceled string,
incident_status string, incident_validity_score int, last_modified timestamp_ntz
"""

FACT_VITAL_DDL = """
pcr_number string, vital_type_key bigint, vital_taken_time timestamp_ntz,
value_numeric decimal(18,4), value_text string, unit string, scale_name string, qualifiers string,
recorded_by string, last_modified timestamp_ntz
"""

FACT_PROCEDURE_DDL = """
pcr_number string, procedure_key bigint, procedure_time timestamp_ntz, procedure_description string,
equipment_size string, attempts int, successful boolean, complication_list string,
patient_response string, authorization string, authorizing_physician string,
vascular_access_location string, prior_to_ems boolean, crew_member_id string, performer_role string,
last_modified timestamp_ntz
"""


def ddl_schema(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType (needs an active session)."""
    return StructType.fromDDL(" ".join(ddl.split()))


def _ddl_parts(ddl: str) -> list[str]:
    # Split on commas that are not inside a type's parentheses, e.g. decimal(18,4).
    return [p.strip() for p in re.split(r",(?![^()]*\))", " ".join(ddl.split())) if p.strip()]


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order."""
    return [part.split()[0] for part in _ddl_parts(ddl)]


INCIDENT_STAGE_COLUMNS = ddl_columns(INCIDENT_STAGE_DDL)
VITALS_STAGE_COLUMNS = ddl_columns(VITALS_STAGE_DDL)
PROCEDURES_STAGE_COLUMNS = ddl_columns(PROCEDURES_STAGE_DDL)
FACT_INCIDENT_COLUMNS = ddl_columns(FACT_INCIDENT_DDL)
FACT_VITAL_COLUMNS = ddl_columns(FACT_VITAL_DDL)
FACT_PROCEDURE_COLUMNS = ddl_columns(FACT_PROCEDURE_DDL)

# Report milestones in response-timeline order; the cancel time stands outside the chain.
MILESTONE_CHAIN = [
    "psap_call_time", "dispatch_notified_time", "unit_dispatch_time", "unit_enroute_time",
    "unit_arrival_time", "unit_pt_contact_time", "unit_left_scene_time", "unit_arrive_dest_time",
    "unit_toc_time", "unit_in_service_time",
]


def ddl_types(ddl: str) -> dict[str, str]:
    """Column name to DDL type name."""
    out = {}
    for part in _ddl_parts(ddl):
        name, typ = part.split(None, 1)
        out[name] = typ.strip()
    return out
