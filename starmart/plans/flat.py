"""The mart as one flat table, for spreadsheets, dashboards and statistics tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize_code, service_level, split_list
from starmart.functions.timing import whole_seconds
from starmart.plans.dimensions import CREW_DELIMITERS, UNKNOWN_CODE
from starmart.plans.reports import INTERVALS, transport_outcome
from starmart.plans.versions import latest_versions_first_exported

_COPIED = ["psap_call_time", "unit_code", "destination_code", "crew_member_id_list",
           *INTERVALS["response_s"], *INTERVALS["transport_s"]]
_LABELS = ["transport_disposition", "unit_disposition"]


def analysis_table(incidents: DataFrame, dim_destination: DataFrame, curation: DataFrame, vitals: DataFrame,
                   procedures: DataFrame) -> DataFrame:
    """One row per report: its latest version with counts and extremes of its vital signs and procedures.

    ``vitals`` is the vital fact with type codes. Vital signs and procedures are summed up per report
    before they are joined, so the report that collects device uploads costs one row like all others;
    those without a report are left out. Labels that nobody curated never decide an outcome.
    """
    copied = list(dict.fromkeys(_COPIED))
    latest = latest_versions_first_exported(incidents, [*copied, *_LABELS])
    reports = transport_outcome(latest, curation.dropDuplicates(["source_type", "label_raw"]), keep=copied)

    number, time = F.col("value_numeric").cast("int"), F.col("vital_taken_time")

    def of(code: str, value=number):
        return F.when(F.col("vital_type_code") == code, value)

    measured = vitals.groupBy("pcr_number").agg(
        F.count(F.lit(1)).alias("n_vitals"),
        F.min_by(number, of("pain_score", time)).alias("first_pain_score"),
        F.max_by(number, of("pain_score", time)).alias("last_pain_score"),
        *[F.min(of(code)).alias(f"min_{code}") for code in ("spo2", "sbp", "gcs_total")])
    treated = procedures.groupBy("pcr_number").agg(
        F.count(F.lit(1)).alias("n_procedures"), F.count_if(~F.col("successful")).alias("n_failed_procedures"))
    names = dim_destination.select(F.col("destination_code").alias("code"), F.col("destination_name"))
    unknown = dim_destination.where(F.col("destination_code") == UNKNOWN_CODE).select(F.max("destination_name")).scalar()
    crew = F.size(F.array_distinct(split_list("crew_member_id_list", CREW_DELIMITERS)))
    return (reports.join(names, F.col("destination_code") == F.col("code"), "left")
            .join(measured, "pcr_number", "left").join(treated, "pcr_number", "left").select(
        "pcr_number", "psap_call_time", normalize_code("unit_code").alias("unit"),
        service_level(normalize_code("unit_code")).alias("service_level"),
        F.when(F.col("code").isNull(), unknown).otherwise(F.col("destination_name")).alias("destination_name"), "outcome",
        *[whole_seconds(*INTERVALS[i]).alias(i) for i in ("response_s", "transport_s")],
        F.when(F.col("crew_member_id_list").isNull(), 0).otherwise(crew).cast("bigint").alias("n_crew"),
        F.coalesce("n_vitals", F.lit(0)).alias("n_vitals"), "first_pain_score", "last_pain_score", "min_spo2", "min_sbp",
        "min_gcs_total", F.coalesce("n_procedures", F.lit(0)).alias("n_procedures"),
        F.coalesce("n_failed_procedures", F.lit(0)).alias("n_failed_procedures")))
