"""Case review: what changed in a report between exports, and its events on one timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timing import hour_start, whole_seconds
from starmart.plans.versions import latest_versions_first_exported
from starmart.sources.schemas import INCIDENT_STAGE_DDL, ddl_types

MILESTONE_TIMES = ("psap_call_time", "dispatch_notified_time", "unit_dispatch_time", "unit_enroute_time",
                   "unit_arrival_time", "unit_pt_contact_time", "unit_left_scene_time",
                   "unit_arrive_dest_time", "unit_toc_time", "unit_in_service_time", "unit_cancel_time")


def report_field_changes(incidents: DataFrame) -> DataFrame:
    """Fields of a report that held more than one value, with the first and last exported one.

    NULL is a value like others; text is compared exactly. Values that share an
    export time are settled by the greatest text. Rows are brought together by
    report while they hold all fields, so no shuffle has a row per field.
    """
    types = {c: t for c, t in ddl_types(INCIDENT_STAGE_DDL).items()
             if c not in ("pcr_number", "last_modified")}
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                       for c in types])
    values = (incidents.repartition("pcr_number").select("pcr_number", "exported_at", F.inline(fields))
              .groupBy("pcr_number", "column_name", "value")
              .agg(F.min("exported_at").alias("first_at"), F.max("exported_at").alias("last_at")))
    age = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col("first_at"))
    changed = (values.groupBy("pcr_number", "column_name")
               .agg(F.count(F.lit(1)).alias("n_values"),
                    F.max(F.struct(age.alias("age"), "value")).alias("first"),
                    F.max(F.struct("last_at", "value")).alias("last"))
               .where(F.col("n_values") > 1))
    is_time = F.col("column_name").isin([c for c, t in types.items() if t.startswith("timestamp")])

    def shown(value: str):
        return F.when(is_time, F.substring(value, 1, 19)).otherwise(F.col(value))

    return changed.select("pcr_number", "column_name", "n_values",
                          shown("first.value").alias("first_value"),
                          shown("last.value").alias("last_value"))


def report_timeline(incidents: DataFrame, vitals: DataFrame, procedures: DataFrame) -> DataFrame:
    """Milestones, vital signs and procedures of each report in time order, with the gaps.

    ``vitals`` carry their type code and ``procedures`` their code and the
    dimension's description. Events at the same time share the gap to the
    latest strictly earlier one.
    """
    latest = latest_versions_first_exported(incidents, list(MILESTONE_TIMES))
    none = F.lit(None).cast("string")
    times = F.array(*[F.struct(F.col(c).alias("event_time"), F.lit("milestone").alias("source"),
                               F.lit(c).alias("event"), none.alias("detail")) for c in MILESTONE_TIMES])
    milestones = latest.select("pcr_number", F.inline(times)).where(F.col("event_time").isNotNull())
    care = vitals.select("pcr_number", F.col("vital_taken_time").alias("event_time"),
                         F.lit("vital").alias("source"), F.col("vital_type_code").alias("event"),
                         F.col("value_text").alias("detail")).unionByName(
        procedures.select("pcr_number", F.col("procedure_time").alias("event_time"),
                          F.lit("procedure").alias("source"), F.col("procedure_code").alias("event"),
                          F.col("member_description").alias("detail")))
    events = milestones.unionByName(care).withColumn("hour", hour_start("event_time"))
    # Events move once, to the hour of their report; between hours only each hour's last time does.
    hours = events.groupBy("pcr_number", "hour").agg(F.max("event_time").alias("last_time"))
    hours = hours.select("pcr_number", "hour", F.lag("last_time").over(
        Window.partitionBy("pcr_number").orderBy("hour")).alias("earlier")).join(
        latest.select("pcr_number", "psap_call_time"), "pcr_number")
    before = F.lag("event_time").over(Window.partitionBy("pcr_number", "hour").orderBy("event_time"))
    # Of the events at one time only the first follows another time, if any does.
    previous = F.min("before").over(Window.partitionBy("pcr_number", "hour", "event_time"))
    return (events.withColumn("before", before).withColumn("previous", previous).join(hours, ["pcr_number", "hour"])
            .withColumn("previous", F.when(F.col("previous") < F.col("event_time"), F.col("previous"))
                        .otherwise(F.col("earlier")))
            .select("pcr_number", "event_time", "source", "event", "detail",
                    whole_seconds("psap_call_time", "event_time").alias("seconds_since_call"),
                    whole_seconds("previous", "event_time").alias("seconds_since_previous")))
