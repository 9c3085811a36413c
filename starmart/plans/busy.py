"""Unit utilisation: busy time per unit and day, and peak concurrent units per hour.

A busy interval is [dispatch, back in service) of a report's latest version.
Intervals are cut at period boundaries (midnights or clock hours) first, so
every later step works per (unit, period) or per period: a unit with a huge
number of calls is spread over many tasks. Overlaps inside a period are
merged with a running maximum over the period's pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import blank_to_null, normalize_code


def _one_micro():
    return F.expr("INTERVAL 1 MICROSECOND")


def busy_intervals(latest: DataFrame) -> DataFrame:
    """(unit, start, end) for reports with a unit and an end later than the start."""
    unit = blank_to_null(normalize_code("unit_code"))
    return (latest.select(unit.alias("unit"), F.col("unit_dispatch_time").alias("start"),
                          F.col("unit_in_service_time").alias("end"))
            .where(F.col("unit").isNotNull() & F.col("start").isNotNull()
                   & F.col("end").isNotNull() & (F.col("end") > F.col("start"))))


def split_by_period(intervals: DataFrame, period: str) -> DataFrame:
    """Cut [start, end) at every period boundary; adds ``period_start`` and clips start/end."""
    if period == "day":
        first = F.to_date("start")
        last = F.to_date(F.col("end") - _one_micro())
        periods = F.transform(F.sequence(first, last), lambda d: d.cast("timestamp_ntz"))
        step = F.expr("INTERVAL 1 DAY")
    elif period == "hour":
        first = F.date_trunc("hour", "start")
        last = F.date_trunc("hour", F.col("end") - _one_micro())
        periods = F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))
        step = F.expr("INTERVAL 1 HOUR")
    else:
        raise ValueError(period)
    cut = intervals.select("*", F.explode(periods).alias("period_start"))
    return (cut.withColumn("start", F.greatest("start", "period_start"))
            .withColumn("end", F.least("end", F.col("period_start") + step)))


def merge_overlaps(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Union of the pieces of each key group: one row per merged (start, end) island."""
    w = Window.partitionBy(*keys).orderBy("start", "end")
    reach = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pieces.withColumn("__new", F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0))
    flagged = flagged.withColumn("__island", F.sum("__new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return flagged.groupBy(*keys, "__island").agg(F.min("start").alias("start"),
                                                  F.max("end").alias("end")).drop("__island")


def unit_busy_time(latest: DataFrame) -> DataFrame:
    """Busy seconds per unit and calendar day (overlaps once) and intervals started that day."""
    intervals = busy_intervals(latest)
    islands = merge_overlaps(split_by_period(intervals, "day"), ["unit", "period_start"])
    busy = (islands.groupBy("unit", F.to_date("period_start").alias("day"))
            .agg(F.sum(F.timestamp_diff("MICROSECOND", "start", "end")).alias("__us")))
    starts = intervals.groupBy("unit", F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_starts"))
    return (busy.join(starts, ["unit", "day"], "left")
            .select("unit", "day", F.floor(F.col("__us") / 1_000_000).cast("bigint").alias("busy_seconds"),
                    F.coalesce("n_starts", F.lit(0)).cast("bigint").alias("n_starts")))


def peak_concurrent_units(latest: DataFrame) -> DataFrame:
    """Per clock hour: the most units busy at one instant, and the units busy at some instant."""
    islands = merge_overlaps(split_by_period(busy_intervals(latest), "hour"), ["unit", "period_start"])
    hour_end = F.col("period_start") + F.expr("INTERVAL 1 HOUR")
    events = islands.select("period_start", "unit", F.inline(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("delta")),
        F.when(F.col("end") < hour_end, F.struct(F.col("end").alias("t"), F.lit(-1).alias("delta")))
    )))
    events = events.where(F.col("t").isNotNull())
    w = (Window.partitionBy("period_start").orderBy("t", "delta")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = events.withColumn("__busy", F.sum("delta").over(w))
    return (running.groupBy(F.col("period_start").alias("hour_start"))
            .agg(F.max("__busy").cast("int").alias("peak_units"),
                 F.countDistinct("unit").cast("int").alias("n_units")))
