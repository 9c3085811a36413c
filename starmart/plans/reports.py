"""Operational reports over the latest version of each report: intervals, roll-ups, demand.

All are aggregations with partial (map-side) combining; exact percentiles use
Spark's ``percentile`` (linear interpolation at 0-based position p*(n-1)).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import blank_to_null, normalize_code, postal_code, service_level, split_list
from starmart.functions.timing import hour_start, iso_weekday, month_start, whole_seconds

# Standard response intervals: name -> (earlier milestone, later milestone).
INTERVALS = {
    "turnout_s": ("unit_dispatch_time", "unit_enroute_time"),
    "response_s": ("psap_call_time", "unit_arrival_time"),
    "scene_s": ("unit_arrival_time", "unit_left_scene_time"),
    "transport_s": ("unit_left_scene_time", "unit_arrive_dest_time"),
    "handoff_s": ("unit_arrive_dest_time", "unit_toc_time"),
    "task_s": ("unit_dispatch_time", "unit_in_service_time"),
}


def incident_intervals(latest: DataFrame) -> DataFrame:
    """Whole-second response intervals of each report (later minus earlier; negatives kept)."""
    return latest.select("pcr_number", *[whole_seconds(a, b).alias(name)
                                         for name, (a, b) in INTERVALS.items()])


def with_intervals(latest: DataFrame) -> DataFrame:
    return latest.select("*", *[whole_seconds(a, b).alias(name) for name, (a, b) in INTERVALS.items()])


def response_time_rollup(latest: DataFrame, dim_unit: DataFrame) -> DataFrame:
    """Report counts and response times by unit service level and month."""
    units = dim_unit.select(F.col("unit_code").alias("__code"), "service_level")
    rows = (with_intervals(latest).where(F.col("psap_call_time").isNotNull())
            .join(units, normalize_code("unit_code") == F.col("__code"), "left")
            .withColumn("service_level", F.coalesce("service_level", F.lit("UNKNOWN")))
            .withColumn("month", month_start("psap_call_time")))
    r = F.col("response_s")
    return rows.groupBy("service_level", "month").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(r).alias("n_responses"),
        F.avg(r).alias("mean_response_s"),
        F.percentile(r, 0.5).alias("p50_response_s"),
        F.percentile(r, 0.9).alias("p90_response_s"))


def response_percentiles_by_unit(latest: DataFrame) -> DataFrame:
    """Exact response-time percentiles per unit and month."""
    rows = (with_intervals(latest)
            .where(F.col("response_s").isNotNull() & F.col("psap_call_time").isNotNull())
            .select(normalize_code("unit_code").alias("unit"),
                    month_start("psap_call_time").alias("month"), "response_s"))
    r = F.col("response_s")
    return rows.groupBy("unit", "month").agg(
        F.count(r).alias("n_responses"),
        F.percentile(r, 0.5).alias("p50_s"),
        F.percentile(r, 0.9).alias("p90_s"),
        F.max(r).alias("max_s"))


def unit_response_compliance(latest: DataFrame, dim_unit: DataFrame, target_s: int) -> DataFrame:
    """Monthly share of responses within ``target_s`` seconds, per unit and its service level.

    Negative response times are clock errors and don't count; a report without a unit code
    counts under a NULL unit of UNKNOWN level.
    """
    response = whole_seconds(*INTERVALS["response_s"])
    rows = latest.select(normalize_code("unit_code").alias("unit"), month_start("psap_call_time").alias("month"),
                         response.alias("response_s")).where("response_s >= 0")
    counted = rows.groupBy("unit", "month").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("response_s") <= target_s).alias("n_within_target"))
    levels = dim_unit.select(F.col("unit_code").alias("unit"), "service_level")
    return counted.join(levels, "unit", "left").select(
        "unit", F.coalesce("service_level", F.lit("UNKNOWN")).alias("service_level"), "month",
        "n_responses", "n_within_target", (F.col("n_within_target") / F.col("n_responses")).alias("share"))


def hourly_demand_profile(latest: DataFrame) -> DataFrame:
    """Reports by weekday (1 = Monday) and hour of the call."""
    rows = latest.where(F.col("psap_call_time").isNotNull())
    return (rows.groupBy(iso_weekday("psap_call_time").cast("int").alias("weekday"),
                         F.hour("psap_call_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.countDistinct("incident_number").alias("n_distinct_incidents")))


def destination_volume(latest: DataFrame) -> DataFrame:
    """Transports and hand-off times per receiving destination and month."""
    rows = (with_intervals(latest)
            .where(F.col("unit_arrive_dest_time").isNotNull()
                   & blank_to_null("destination_code").isNotNull())
            .select(normalize_code("destination_code").alias("destination"),
                    month_start("psap_call_time").alias("month"), "transport_s", "handoff_s"))
    return rows.groupBy("destination", "month").agg(
        F.count(F.lit(1)).alias("n_transports"),
        F.avg("transport_s").alias("mean_transport_s"),
        F.avg("handoff_s").alias("mean_handoff_s"))


def disposition_mix_by_unit(latest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of each outcome category per unit and month."""
    from pyspark.sql import Window

    rows = (latest.where(F.col("psap_call_time").isNotNull())
            .select("pcr_number", normalize_code("unit_code").alias("unit"),
                    month_start("psap_call_time").alias("month"))
            .join(outcomes.select("pcr_number", "outcome"), "pcr_number", "inner"))
    counts = rows.groupBy("unit", "month", "outcome").agg(F.count(F.lit(1)).alias("n_reports"))
    w = Window.partitionBy("unit", "month")
    return counts.withColumn("share", F.col("n_reports") / F.sum("n_reports").over(w))


def top_impressions_by_month(latest: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` primary impressions per month by report count (ties by code)."""
    from pyspark.sql import Window

    code = blank_to_null(normalize_code("primary_impression_code"))
    counts = (latest.where(code.isNotNull())
              .groupBy(month_start("psap_call_time").alias("month"), code.alias("code"))
              .agg(F.count(F.lit(1)).alias("n_reports")))
    w = Window.partitionBy("month").orderBy(F.col("n_reports").desc(), F.col("code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("month", "rank", "code", "n_reports")


def postal_code_demand(latest: DataFrame) -> DataFrame:
    """Reports and transports per scene postal code and month, ranked within the month."""
    from pyspark.sql import Window

    postal = postal_code("scene_postal_code")
    counts = (latest.where(postal.isNotNull())
              .groupBy(postal.alias("postal"), month_start("psap_call_time").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_reports"),
                   F.count("unit_arrive_dest_time").alias("n_transports")))
    w = Window.partitionBy("month").orderBy(F.col("n_reports").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def cancel_summary(latest: DataFrame) -> DataFrame:
    """Canceled responses by who canceled, with the median time from dispatch to cancel."""
    rows = latest.where(F.col("unit_cancel_time").isNotNull()).select(
        F.coalesce(blank_to_null("who_canceled"), F.lit("unknown")).alias("canceled_by"),
        "unit_dispatch_time",
        whole_seconds("unit_dispatch_time", "unit_cancel_time").alias("secs"))
    return rows.groupBy("canceled_by").agg(
        F.count(F.lit(1)).alias("n_canceled"),
        F.count("unit_dispatch_time").alias("n_with_dispatch"),
        F.percentile("secs", 0.5).alias("median_seconds_to_cancel"))


def multi_patient_incidents(latest: DataFrame) -> DataFrame:
    """Incidents with two or more patient reports, with units and transports involved."""
    unit = blank_to_null(normalize_code("unit_code"))
    return (latest.where(F.col("incident_number").isNotNull())
            .groupBy("incident_number")
            .agg(F.countDistinct("pcr_number").alias("n_reports"),
                 F.countDistinct(unit).alias("n_units"),
                 F.count("unit_arrive_dest_time").alias("n_transports"),
                 F.min("psap_call_time").alias("first_call_time"))
            .where(F.col("n_reports") >= 2))


def impression_cooccurrence(latest: DataFrame) -> DataFrame:
    """How often each secondary impression accompanies each primary impression."""
    primary = blank_to_null(normalize_code("primary_impression_code"))
    items = F.array_distinct(F.transform(split_list("secondary_impression_code_list"),
                                         lambda x: F.upper(x)))
    pairs = (latest.where(primary.isNotNull())
             .select("pcr_number", primary.alias("primary_code"),
                     F.explode(items).alias("secondary_code"))
             .where(F.col("secondary_code") != F.col("primary_code")))
    return pairs.groupBy("primary_code", "secondary_code").agg(
        F.count(F.lit(1)).alias("n_reports"))


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Rows and distinct reports per clock hour of the call."""
    return (rows.where(F.col("psap_call_time").isNotNull())
            .groupBy(hour_start("psap_call_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("pcr_number").alias("n_reports")))



def transport_outcome(latest: DataFrame, dim_disposition: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One outcome per report: the transport category unless it is missing or 'other',
    else the unit category, else 'other'. Labels match exactly (untrimmed, case-sensitive)."""
    out = latest.select("pcr_number", "transport_disposition", "unit_disposition", *keep)
    for role, raw in (("transport", "transport_disposition"), ("unit", "unit_disposition")):
        side = (dim_disposition.where(F.col("source_type") == role)
                .select(F.col("label_raw").alias(f"__{role}"), F.col("category").alias(f"{role}_category")))
        out = out.join(side, F.col(raw) == F.col(f"__{role}"), "left")
    t, u = F.col("transport_category"), F.col("unit_category")
    outcome = (F.when(t.isNotNull() & (t != F.lit("other")), t)
               .when(u.isNotNull(), u).otherwise(F.lit("other")))
    return out.select("pcr_number", "transport_category", "unit_category", outcome.alias("outcome"), *keep)


# What subtotals can be grouped by.
REPORT_ATTRIBUTES = ("month", "service_level", "destination", "outcome")


def report_attributes(latest: DataFrame, destination_codes: DataFrame, curation: DataFrame) -> DataFrame:
    """Each report's call month, unit service level, destination, outcome and response time.

    A destination counts if its raw code is a member's, else the report falls under '_UNK'. Labels
    that nobody curated never decide an outcome, so the curated ones are enough.
    """
    codes = destination_codes.select(F.col("destination_code").alias("destination")).distinct()
    outcomes = transport_outcome(latest, curation.dropDuplicates(["source_type", "label_raw"]),
                                 keep=("psap_call_time", "unit_arrival_time", "unit_code", "destination_code"))
    return outcomes.join(codes, F.col("destination_code") == F.col("destination"), "left").select(
        month_start("psap_call_time").alias("month"), service_level(normalize_code("unit_code")).alias("service_level"),
        F.coalesce("destination", F.lit("_UNK")).alias("destination"), "outcome",
        whole_seconds(*INTERVALS["response_s"]).alias("response_s"))


def report_subtotals(reports: DataFrame, attributes: Sequence[str] = REPORT_ATTRIBUTES) -> DataFrame:
    """Counts and response times for every combination of attributes, down to the grand total, in one pass.

    ``level`` names the attributes that a row is grouped by; the others are NULL.
    """
    r = F.col("response_s")
    level = F.concat_ws(",", *[F.when(F.grouping(a) == 0, a) for a in attributes])
    found = reports.cube(*attributes).agg(
        level.alias("level"), F.count(F.lit(1)).alias("n_reports"), F.count(r).alias("n_responses"),
        F.avg(r).alias("mean_response_s"), F.percentile(r, 0.9).alias("p90_response_s"))
    return found.select("level", *attributes, "n_reports", "n_responses", "mean_response_s", "p90_response_s")
