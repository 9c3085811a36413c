"""Clinical and workload analytics over the facts: vital-sign series, procedures, crews, sketches.

Per-report series use aggregations with map-side combining (``min_by`` and
``max_by``) where they can. Long series are worked on in hourly slices first,
of which little moves on to the report, so a report with a very
large series (such as the shared placeholder report for device uploads)
is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import blank_to_null, normalize_code, postal_code, split_list
from starmart.functions.timing import month_start, whole_minutes
from starmart.plans.facts import last_measurements

# --------------------------------------------------------------------------- vitals


def with_type_codes(fact_vital: DataFrame, dim_vital_type: DataFrame) -> DataFrame:
    """Fact rows with their vital_type_code (the type dimension is small and fixed-size)."""
    types = F.broadcast(dim_vital_type.select("vital_type_key", "vital_type_code"))
    return fact_vital.join(types, "vital_type_key", "inner")


def first_vitals_per_report(vitals: DataFrame) -> DataFrame:
    """The first measurement of each type per report, with the number of measurements.

    ``vitals`` carry the clock ``hour`` of their time; each hour is summed up before it moves.
    """
    first = F.min_by(F.struct("vital_taken_time", "value_numeric", "value_text"), "vital_taken_time")
    hourly = (vitals.groupBy("pcr_number", "hour", "vital_type_code")
              .agg(first.alias("f"), F.count(F.lit(1)).alias("n")))
    return (by_report(hourly).groupBy("pcr_number", "vital_type_code")
            .agg(F.min_by("f", "f.vital_taken_time").alias("f"), F.sum("n").alias("n_measurements"))
            .select("pcr_number", "vital_type_code", "f.vital_taken_time", "f.value_numeric",
                    "f.value_text", "n_measurements"))


def vitals_at_handoff(vitals: DataFrame, dim_vital_type: DataFrame, latest: DataFrame) -> DataFrame:
    """Per report and type, the last measurement at or before transfer of care, from staged vital signs."""
    toc = latest.where(F.col("unit_toc_time").isNotNull()).select("pcr_number", "unit_toc_time")
    types = F.broadcast(dim_vital_type.select("vital_type_code"))
    return (last_measurements(vitals, toc, "unit_toc_time").join(types, "vital_type_code")
            .select("pcr_number", "vital_type_code", "vital_taken_time", "value_numeric", "value_text",
                    whole_minutes("vital_taken_time", "unit_toc_time").alias("minutes_before_handoff")))


def by_report(hourly: DataFrame) -> DataFrame:
    """Bring rows of a report's clock hours together by report; each ``hour`` moves as one row, its rows packed."""
    rows = F.struct(*[c for c in hourly.columns if c not in ("pcr_number", "hour")])
    return (hourly.groupBy("pcr_number", "hour").agg(F.collect_list(rows).alias("rows"))
            .repartition("pcr_number").select("pcr_number", "hour", F.inline("rows")))


def vital_trends(vitals: DataFrame) -> DataFrame:
    """Change between consecutive numeric measurements of one type within a report.

    ``vitals`` carry the clock ``hour`` of their time. Neighbours within an hour are compared there;
    between hours only the first and last measurement of each type move.
    """
    series = ["pcr_number", "vital_type_code"]
    point = F.struct("vital_taken_time", "value_numeric")
    numeric = vitals.where(F.col("value_numeric").isNotNull()).select(*series, "hour", point.alias("point"))
    within = numeric.withColumn("previous", F.lag("point").over(
        Window.partitionBy(*series, "hour").orderBy("point.vital_taken_time")))
    ends = by_report(numeric.groupBy(*series, "hour").agg(F.min("point").alias("point"), F.max("point").alias("last")))
    between = ends.withColumn("previous", F.lag("last").over(Window.partitionBy(*series).orderBy("hour"))).drop("last")
    return (within.unionByName(between).where(F.col("previous").isNotNull())
            .select(*series, "point.vital_taken_time", F.col("previous.vital_taken_time").alias("previous_time"),
                    (F.col("point.value_numeric") - F.col("previous.value_numeric")).cast("decimal(18,4)")
                    .alias("delta"),
                    whole_minutes("previous.vital_taken_time", "point.vital_taken_time").alias("minutes_between")))


def vital_type_monthly_summary(vitals: DataFrame) -> DataFrame:
    """Monthly count, range and mean of each numeric vital type."""
    rows = vitals.where(F.col("value_numeric").isNotNull())
    return rows.groupBy("vital_type_code", month_start("vital_taken_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n_measurements"),
        F.countDistinct("pcr_number").alias("n_reports"),
        F.min("value_numeric").alias("min_value"),
        F.max("value_numeric").alias("max_value"),
        F.avg(F.col("value_numeric").cast("double")).alias("mean_value"))


def pain_score_change(vitals: DataFrame) -> DataFrame:
    """First and last pain score of reports scored at least twice."""
    rows = vitals.where((F.col("vital_type_code") == "pain_score") & F.col("value_numeric").isNotNull())
    pair = F.struct("vital_taken_time", "value_numeric")
    agg = (rows.groupBy("pcr_number")
           .agg(F.min_by(pair, "vital_taken_time").alias("f"), F.max_by(pair, "vital_taken_time").alias("l"),
                F.count(F.lit(1)).alias("n_scores"))
           .where(F.col("n_scores") >= 2))
    first, last = F.col("f.value_numeric").cast("int"), F.col("l.value_numeric").cast("int")
    return agg.select("pcr_number", first.alias("first_score"), last.alias("last_score"),
                      (last - first).alias("change"), "n_scores",
                      whole_minutes(F.col("f.vital_taken_time"), F.col("l.vital_taken_time"))
                      .alias("minutes_between"))


def approx_vital_quantiles(vitals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per numeric type (rank error about 1/accuracy)."""
    v = F.col("value_numeric")
    q = F.percentile_approx(v, [0.05, 0.5, 0.95], accuracy)
    return (vitals.where(v.isNotNull()).groupBy("vital_type_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("vital_type_code", "n", *[F.col("q")[i].cast("decimal(18,4)").alias(n)
                                             for i, n in enumerate(("q05", "q50", "q95"))]))


# --------------------------------------------------------------------------- procedures

def with_procedure_codes(fact_procedure: DataFrame, dim_procedure: DataFrame) -> DataFrame:
    return fact_procedure.join(dim_procedure.select("procedure_key", "procedure_code"),
                               "procedure_key", "inner")


def procedure_success_rates(procs: DataFrame) -> DataFrame:
    """Success rate and mean attempts of each procedure by performer role."""
    s = F.col("successful")
    out = (procs.withColumn("role", blank_to_null("performer_role"))
           .groupBy("procedure_code", "role")
           .agg(F.count(F.lit(1)).alias("n_procedures"),
                F.count_if(s).alias("n_success"),
                F.count_if(~s).alias("n_failed"),
                F.count_if(s.isNull()).alias("n_unknown"),
                F.avg("attempts").alias("mean_attempts")))
    decided = F.col("n_success") + F.col("n_failed")
    rate = F.when(decided > 0, F.col("n_success") / decided)
    return out.select("procedure_code", "role", "n_procedures", "n_success", "n_failed",
                      "n_unknown", rate.alias("success_rate"), "mean_attempts")


def procedure_complications(procs: DataFrame) -> DataFrame:
    """Complications per procedure, each counted once per procedure row, with their share."""
    items = F.array_distinct(F.filter(split_list("complication_list"),
                                      lambda x: F.lower(x) != F.lit("none")))
    totals = procs.groupBy("procedure_code").agg(F.count(F.lit(1)).alias("__total"))
    counts = (procs.select("procedure_code", F.explode(items).alias("complication"))
              .groupBy("procedure_code", "complication").agg(F.count(F.lit(1)).alias("n_procedures")))
    return (counts.join(totals, "procedure_code")
            .select("procedure_code", "complication", "n_procedures",
                    (F.col("n_procedures") / F.col("__total")).alias("share")))


def procedures_per_impression(procs: DataFrame, latest: DataFrame) -> DataFrame:
    """Procedures performed for each primary impression."""
    imp = blank_to_null(normalize_code("primary_impression_code"))
    reports = latest.where(imp.isNotNull()).select("pcr_number", imp.alias("impression"))
    return (procs.join(reports, "pcr_number", "inner")
            .groupBy("impression", "procedure_code")
            .agg(F.count(F.lit(1)).alias("n_procedures"), F.countDistinct("pcr_number").alias("n_reports")))


def crew_workload(links: DataFrame, latest: DataFrame, fact_procedure: DataFrame) -> DataFrame:
    """Reports, transports and procedures per crew member and month."""
    reports = (latest.where(F.col("psap_call_time").isNotNull())
               .select("pcr_number", month_start("psap_call_time").alias("month"),
                       F.col("unit_arrive_dest_time").isNotNull().alias("__transport")))
    linked = links.select("pcr_number", "provider_id").join(reports, "pcr_number", "inner")
    done = (fact_procedure.select("pcr_number", F.trim("crew_member_id").alias("provider_id"))
            .where(F.col("provider_id").isNotNull())
            .groupBy("pcr_number", "provider_id").agg(F.count(F.lit(1)).alias("__n_proc")))
    return (linked.join(done, ["pcr_number", "provider_id"], "left")
            .groupBy("provider_id", "month")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.count_if("__transport").alias("n_transports"),
                 F.coalesce(F.sum("__n_proc"), F.lit(0)).cast("bigint").alias("n_procedures")))


# --------------------------------------------------------------------------- sketches

def approx_response_percentiles(latest_with_intervals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile response per unit and month; counts exact."""
    r = F.col("response_s")
    rows = (latest_with_intervals.where(r.isNotNull() & F.col("psap_call_time").isNotNull())
            .select(normalize_code("unit_code").alias("unit"),
                    month_start("psap_call_time").alias("month"), "response_s"))
    return (rows.groupBy("unit", "month")
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.percentile_approx(r, [0.5, 0.9], accuracy).alias("q"))
            .select("unit", "month", "n_responses", F.col("q")[0].cast("bigint").alias("p50_s"),
                    F.col("q")[1].cast("bigint").alias("p90_s")))


def approx_distinct_reports_by_postal_code(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reports per postal code and month."""
    postal = postal_code("scene_postal_code")
    rows = incidents.where(F.col("psap_call_time").isNotNull() & postal.isNotNull())
    return (rows.groupBy(postal.alias("postal"), month_start("psap_call_time").alias("month"))
            .agg(F.approx_count_distinct("pcr_number", rsd).cast("double").alias("approx_reports")))


def top_dispatch_reasons(latest: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Dispatch reasons holding at least ``min_share`` of a month's reports with a reason.

    Counts combine per (month, reason) before the shuffle, so the shares are
    exact at the cost of one small aggregation.
    """
    reason = blank_to_null("dispatch_reason")
    rows = latest.where(reason.isNotNull() & F.col("psap_call_time").isNotNull()).select(
        month_start("psap_call_time").alias("month"), reason.alias("reason"))
    counts = rows.groupBy("month", "reason").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("month")
    shares = counts.withColumn("est_share", F.col("n") / F.sum("n").over(w))
    return shares.where(F.col("est_share") >= min_share).select("month", "reason", "est_share")
