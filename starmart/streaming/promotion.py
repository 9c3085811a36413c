"""Incremental promotion of export files as they arrive, with Structured Streaming.

Exports land as Parquet files in a folder. A file-source stream with a
checkpoint picks up new files; each micro-batch grows the dimensions and
merges into the facts exactly as the batch merges do. There is no
watermark: a late correction (an old version exported later) is still
merged, and the newer-wins rule decides it.

Exactly once: every micro-batch writes its outputs as snapshot number
``batch_id + 1`` through ``write_once``. A micro-batch replayed after a
failure finds its snapshots complete and changes nothing; a restart
resumes from the checkpoint. Files must arrive in export order: the merge
of a micro-batch folds its own export groups in order, and micro-batches
apply in the order they arrive.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators import snapshots
from starmart.plans import dimensions as dims
from starmart.plans import facts
from starmart.plans.mart import SLICE, month_slice, slice_shares
from starmart.plans.quality import chronology_flags
from starmart.sources.schemas import (FACT_INCIDENT_DDL, INCIDENT_STAGE_DDL, LINEAGE_DDL,
                                      VITALS_STAGE_DDL)


def staged_schema(ddl: str) -> str:
    return " ".join(f"{ddl.strip()}, {LINEAGE_DDL}".split())


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], " ".join(ddl.split()))


def _state(spark: SparkSession, root: str, below: int) -> DataFrame | None:
    """Latest complete snapshot numbered below ``below``."""
    found = {v: p for v, p in snapshots.complete_snapshots(spark, root).items() if v < below}
    return spark.read.parquet(found[max(found)]) if found else None


def _source(spark: SparkSession, source_dir: str, ddl: str) -> DataFrame:
    # Arrivals may sit in sub-folders; they are files of one layout, not partitions.
    return (spark.readStream.schema(staged_schema(ddl)).option("recursiveFileLookup", "true")
            .parquet(source_dir))


def _run(stream: DataFrame, fn, checkpoint: str) -> StreamingQuery:
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


# --------------------------------------------------------------------------- incidents

def apply_incident_batch(batch: DataFrame, batch_id: int, state_root: str,
                         curation: DataFrame) -> None:
    """Grow the dimensions with one micro-batch and merge it into the incident fact."""
    spark = batch.sparkSession
    version = batch_id + 1
    if version in snapshots.complete_snapshots(spark, f"{state_root}/_load_log"):
        return
    batch = batch.persist()
    unit = dims.build_dim_unit(batch, _state(spark, f"{state_root}/dim_unit", version))
    dest = dims.build_dim_destination(batch, _state(spark, f"{state_root}/dim_destination", version))
    disp = dims.build_dim_disposition(batch, curation,
                                      _state(spark, f"{state_root}/dim_disposition", version))
    paths = {name: snapshots.write_once(df, f"{state_root}/{name}", version)
             for name, df in (("dim_unit", unit), ("dim_destination", dest), ("dim_disposition", disp))}
    stored = {name: spark.read.parquet(p) for name, p in paths.items()}
    keyed = facts.resolve_incident_keys(batch, stored["dim_unit"], stored["dim_destination"],
                                        stored["dim_disposition"])
    fact = _state(spark, f"{state_root}/fact_incident", version)
    fact = _empty(spark, FACT_INCIDENT_DDL) if fact is None else fact
    merged = facts.merge_incident_batches(keyed, state=fact)
    path = snapshots.write_once(merged, f"{state_root}/fact_incident_actions", version)
    written = spark.read.parquet(path)
    snapshots.write_once(written.drop("_action"), f"{state_root}/fact_incident", version)
    a = F.col("_action")
    stats = written.agg(
        F.count_if(a.isNotNull()).alias("n_candidates"),
        F.count_if(a == "inserted").alias("n_inserted"),
        F.count_if(a == "updated").alias("n_updated"),
        F.count_if(a == "unchanged").alias("n_unchanged"))
    log = stats.select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                       F.lit(batch.count()).cast("bigint").alias("n_read"), "*")
    snapshots.write_once(log.coalesce(1), f"{state_root}/_load_log", version)
    batch.unpersist()


def promote_incident_stream(spark: SparkSession, source_dir: str, state_root: str,
                            checkpoint: str, curation: DataFrame) -> DataFrame:
    """Process every export file not yet seen, then return the incident fact."""
    _run(_source(spark, source_dir, INCIDENT_STAGE_DDL),
         lambda df, bid: apply_incident_batch(df, bid, state_root, curation), checkpoint)
    return snapshots.read_latest(spark, f"{state_root}/fact_incident")


def load_log(spark: SparkSession, state_root: str) -> DataFrame:
    """The statistics rows of every applied micro-batch."""
    paths = list(snapshots.complete_snapshots(spark, f"{state_root}/_load_log").values())
    return spark.read.parquet(*paths)


# --------------------------------------------------------------------------- vitals

# One row per report and time; the rows of a month lie together.
HELD_VITALS_DDL = ("pcr_number string, vital_taken_time timestamp_ntz, measurements array<struct<"
                   "vital_type_code: string, last_modified: timestamp_ntz, value_numeric: decimal(18,4), value_text: string, "
                   "unit: string, scale_name: string, qualifiers: string, taken: timestamp_ntz>>")


def _held_vitals(spark: SparkSession, root: str, below: int | None = None,
                 months: Collection[str] | None = None) -> DataFrame:
    """Stored measurements of all or some months, each month from the latest snapshot that wrote it."""
    found: dict[str, str] = {}
    for version, path in sorted(snapshots.complete_snapshots(spark, root).items()):
        if below is None or version < below:
            found |= snapshots.written_slices(spark, path)
    return snapshots.StoredTable(HELD_VITALS_DDL, found).read(spark, months)


def apply_vital_batch(batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Merge one micro-batch of wide vital-sign rows into the stored measurements of its months."""
    spark = batch.sparkSession
    version, root = batch_id + 1, f"{state_root}/fact_vital"
    if version in snapshots.complete_snapshots(spark, root):
        return
    months = {r[0] for r in batch.select(month_slice("vital_taken_time")).distinct().collect()}
    merged = facts.merge_measurements(_held_vitals(spark, root, version, months), batch, "exported_at",
                                      slice_shares(spark, "vital_taken_time"))
    snapshots.write_once(merged.drop("share"), root, version, [SLICE])


def promote_vital_stream(spark: SparkSession, source_dir: str, state_root: str,
                         checkpoint: str, dim_vital_type: DataFrame) -> DataFrame:
    """Process every vital-sign export file not yet seen, then return the vital fact."""
    _run(_source(spark, source_dir, VITALS_STAGE_DDL),
         lambda df, bid: apply_vital_batch(df, bid, state_root), checkpoint)
    return facts.measurement_rows(_held_vitals(spark, f"{state_root}/fact_vital"), dim_vital_type)


# --------------------------------------------------------------------------- live counts and alerts

def hourly_incident_counts(spark: SparkSession, source_dir: str, state_root: str,
                           checkpoint: str) -> DataFrame:
    """Rows and distinct reports per clock hour of the call, kept current as exports arrive.

    Spark's state store keeps a running row count per (hour, report); each
    micro-batch appends the changed counts under its batch id. The current
    count of a pair is the one from its latest batch, so a replayed batch
    adds nothing. No watermark: late rows still count.
    """
    rows = (_source(spark, source_dir, INCIDENT_STAGE_DDL)
            .where(F.col("psap_call_time").isNotNull())
            .groupBy(F.date_trunc("hour", "psap_call_time").alias("hour_start"), "pcr_number")
            .agg(F.count(F.lit(1)).alias("n_rows")))
    updates = f"{state_root}/hour_report_counts"

    def write(df: DataFrame, batch_id: int) -> None:
        snapshots.write_once(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                             updates, batch_id + 1)

    q = (rows.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    paths = list(snapshots.complete_snapshots(spark, updates).values())
    current = (spark.read.parquet(*paths).groupBy("hour_start", "pcr_number")
               .agg(F.max_by("n_rows", "batch_id").alias("n_rows")))
    return current.groupBy("hour_start").agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                                             F.count(F.lit(1)).alias("n_reports"))


def chronology_alerts(spark: SparkSession, source_dir: str, sink_dir: str,
                      checkpoint: str) -> DataFrame:
    """Chronology alerts on every incident version as it arrives, each alert emitted once.

    The deduplication state and the file sink's commit log live under the
    checkpoint, so restarts neither repeat nor lose alerts.
    """
    alerts = (chronology_flags(_source(spark, source_dir, INCIDENT_STAGE_DDL),
                               keep=["pcr_number", "last_modified"])
              .dropDuplicates(["pcr_number", "last_modified", "milestone", "previous_milestone",
                               "seconds_early"]))
    q = (alerts.writeStream.format("parquet").option("path", sink_dir)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sink_dir)


# Lowest and highest allowed value per measure; None leaves that side open.
VITAL_RANGES = {"spo2": (90, None), "sbp": (90, None), "resp_rate": (10, 29)}


def out_of_range_vitals(vitals: DataFrame, ranges: dict[str, tuple[int | None, int | None]]) -> DataFrame:
    """One row per measurement outside its allowed range (bounds are inside it)."""
    def breach(code: str, low: int | None, high: int | None):
        value = F.col(code)
        side = F.when(value < F.lit(low), "low").when(value > F.lit(high), "high")
        return F.struct(F.lit(code).alias("vital_type_code"), value.cast("int").alias("value"),
                        side.alias("breach"))

    rows = vitals.where(F.col("pcr_number").isNotNull() & F.col("vital_taken_time").isNotNull())
    return rows.select("pcr_number", "vital_taken_time", F.inline(F.array(*[
        breach(code, *bounds) for code, bounds in ranges.items()]))).where(F.col("breach").isNotNull())


def vital_alerts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                 ranges: dict[str, tuple[int | None, int | None]] | None = None) -> DataFrame:
    """Alerts on vital signs outside their range as exports arrive, each emitted once.

    Corrections to another value outside the range alert again; one into the
    range withdraws nothing. The state holds one entry per alert, never per measurement.
    """
    alerts = out_of_range_vitals(_source(spark, source_dir, VITALS_STAGE_DDL),
                                 ranges or VITAL_RANGES).dropDuplicates(
        ["pcr_number", "vital_taken_time", "vital_type_code", "value"])
    q = (alerts.writeStream.format("parquet").option("path", sink_dir)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(sink_dir)
