"""Raw export files, as they arrive, all the way into the mart.

A file-source stream picks up new export records. Each micro-batch is landed
untyped, typed into the staging tables with rejects set aside, and merged
into the mart. Every table gets at most one complete snapshot per
micro-batch, numbered by its id, and the mart's manifest comes last. After a
stop between any two writes the stream repeats the micro-batch: what was
written stands, and the rest follows.

A micro-batch may hold the files of many days. They are merged day by day,
which gives the same mart as one micro-batch for each day. Days must arrive
in order, and a file's header together with its records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import snapshots
from starmart.plans import mart
from starmart.sources.exports import KIND_LAYOUTS, typed_records
from starmart.sources.folders import LANDING, LOG, QUARANTINE, staging_table
from starmart.sources.schemas import ddl_columns

RECORDS_DDL = "line_id bigint, export_file string, line_no int, line_text string"
_REJECT_COLUMNS = ("line_id", "export_file", "line_no", "reason", "column_name", "raw_value")


def export_day(file_col: str = "export_file") -> Column:
    """The day that a file's name carries, as the time of its export."""
    day = F.regexp_extract(file_col, r"(\d{8})\.csv$", 1)
    return F.try_make_timestamp_ntz(*[F.substring(day, *part).try_cast("int") for part in ((1, 4), (5, 2), (7, 2))],
                                    F.lit(0), F.lit(0), F.lit(0))


def apply_exports(records: DataFrame, batch_id: int, root: str, curation: DataFrame, catalog: DataFrame) -> None:
    """Land, stage and merge one micro-batch of export records; safe to repeat."""
    spark, load_id = records.sparkSession, batch_id + 1

    def write(df: DataFrame, table: str) -> DataFrame:
        path = snapshots.write_once(df, f"{root}/{table}", load_id)
        return spark.read.schema(df.schema).parquet(path)

    landed = write(records.withColumn("load_id", F.lit(load_id).cast("bigint")), LANDING)
    typed = {kind: typed_records(landed, kind).persist() for kind in KIND_LAYOUTS}
    staged = {kind: write(df.where(F.col("reason").isNull()).select(
        "line_id", "export_file", export_day().alias("exported_at"), *ddl_columns(KIND_LAYOUTS[kind])), staging_table(kind))
        for kind, df in typed.items()}
    rejects = [df.where(F.col("reason").isNotNull()).select(*_REJECT_COLUMNS) for df in typed.values()]
    rejected = write(reduce(DataFrame.unionByName, rejects), QUARANTINE)
    for df in typed.values():
        df.unpersist()

    n_rejected = rejected.groupBy("export_file").agg(F.count(F.lit(1)).alias("n_rejected"))
    log = (landed.where("line_no > 0").groupBy("export_file").agg(F.count(F.lit(1)).alias("n_records"))
           .join(n_rejected, "export_file", "left")
           .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "export_file", "n_records",
                   F.coalesce("n_rejected", F.lit(0)).alias("n_rejected")))
    write(log, LOG)
    mart.promote(spark, f"{root}/mart", staged["incident_list"], staged["vitals"], staged["procedures"], curation,
                 catalog, load_id=load_id, by_export=True, tiebreak=[-F.col("line_id")])


def stream_exports(spark: SparkSession, source_dir: str, root: str, checkpoint: str, curation: DataFrame,
                   catalog: DataFrame) -> DataFrame:
    """Take all export records not yet seen into the mart under ``root``; returns its contents per report.

    ``source_dir`` holds Parquet files of records (``RECORDS_DDL``), line 0 being a file's header.
    """
    source = spark.readStream.schema(RECORDS_DDL).option("recursiveFileLookup", "true").parquet(source_dir)
    query = (source.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(lambda df, batch_id: apply_exports(df, batch_id, root, curation, catalog)).start())
    query.awaitTermination()
    return report_contents(snapshots.read_published(spark, f"{root}/mart"))


def report_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """What a mart holds of every report: its incident row's unit, call time and version, and row counts."""
    counts = None
    for name in ("fact_vital", "fact_procedure"):
        part = tables[name].select("pcr_number", *[F.lit(int(t == name)).alias(t) for t in ("fact_vital", "fact_procedure")])
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("pcr_number").agg(F.sum("fact_vital").alias("v"), F.sum("fact_procedure").alias("p"))
    incidents = tables["fact_incident"].select("pcr_number", "unit_code", "psap_call_time", "last_modified")
    return incidents.join(counts, "pcr_number", "full_outer").select(
        "pcr_number", "unit_code", "psap_call_time", "last_modified", F.coalesce("v", F.lit(0)).alias("n_vitals"),
        F.coalesce("p", F.lit(0)).alias("n_procedures"))
