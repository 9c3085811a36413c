"""Loading a folder of raw export files into landing, staging and quarantine tables.

Each load takes the files that no earlier load took and writes its share of
every table into a folder of its own, the load log last. Readers see the loads
that are in the log, so a load that broke off leaves nothing behind for
them and its files are simply taken again.

A line break inside quotes belongs to its field, so where a record starts
depends on all the text before it: a file is read whole, by one task.
Export files cover one site and day each; very large files would have to be
cut by the exporting system.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import snapshots
from starmart.sources.exports import KIND_LAYOUTS, export_headers, typed_records
from starmart.sources.schemas import ddl_columns

LOG = "load_log"
LANDING = "landing"
QUARANTINE = "quarantine"

_REJECT_COLUMNS = ("export_file", "line_no", "reason", "column_name", "raw_value")

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
# A line break is put before the file's text, so every record, empty ones too, starts with one.
RECORD_PATTERN = rf"\n({_FIELD}(?:,{_FIELD})*+)"


def staging_table(kind: str) -> str:
    return f"staged_{kind}"


def read_export_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of the files as (export_file, line_no, line_text), the header being line 0."""
    text = F.concat(F.lit("\n"), F.regexp_replace("value", r"\r?\n\z", ""))
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return (spark.read.text(paths, wholetext=True)
            .select(F.col("_metadata.file_name").alias("export_file"),
                    F.posexplode(records).alias("line_no", "line_text"))
            .withColumn("line_text", F.regexp_replace("line_text", r"\r\z", "")))


def read_loaded(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table's rows from every finished load, or None before the first."""
    finished = snapshots.versions(spark, f"{root}/{LOG}")
    if not finished:
        return None
    return spark.read.parquet(*[snapshots.snapshot_path(f"{root}/{table}", v) for v in finished])


def new_files(spark: SparkSession, folder: str, root: str) -> list[str]:
    """Paths of the folder's files that no finished load took, by file name."""
    found = spark.read.format("binaryFile").load(folder).select(
        "path", F.col("_metadata.file_name").alias("export_file"))
    log = read_loaded(spark, root, LOG)
    if log is not None:
        found = found.join(log.select("export_file"), "export_file", "left_anti")
    return [r["path"] for r in found.select("path").collect()]


def load_export_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the folder's new files; returns the load log, one row per file ever loaded.

    Records land as text, accepted ones go typed to their kind's staging table
    and rejected ones to quarantine with a reason. A file of an unknown kind or without a
    ``pcr_number`` column is refused: all its records count as rejected. An
    empty file is passed over.
    """
    paths = new_files(spark, folder, root)
    if not paths:
        return read_loaded(spark, root, LOG)
    tables = [LOG, LANDING, QUARANTINE, *map(staging_table, KIND_LAYOUTS)]
    load_id = max(snapshots.next_version(spark, f"{root}/{t}") for t in tables)

    def write(df: DataFrame, table: str) -> DataFrame:
        path = snapshots.write_snapshot(df, f"{root}/{table}", load_id)
        return spark.read.schema(df.schema).parquet(path)

    landed = write(read_export_files(spark, paths).withColumn("load_id", F.lit(load_id).cast("bigint")),
                   LANDING)
    usable = F.col("kind").isNotNull() & F.coalesce(
        F.array_contains("names", F.lit("pcr_number")), F.lit(False))
    files = export_headers(landed).select("export_file", "kind", (~usable).alias("refused"))
    refused = files.where("refused").select("export_file")
    lines = (landed.join(refused, "export_file", "left_anti")
             .withColumn("line_id", F.col("line_no").cast("bigint")))
    typed = {kind: typed_records(lines, kind).persist() for kind in KIND_LAYOUTS}
    staged = [write(df.where(F.col("reason").isNull())
                    .select("export_file", "line_no", *ddl_columns(KIND_LAYOUTS[kind])), staging_table(kind))
              for kind, df in typed.items()]
    rejected = [df.where(F.col("reason").isNotNull()).select(*_REJECT_COLUMNS) for df in typed.values()]
    none = F.lit(None).cast("string")
    rejected.append(landed.where("line_no > 0").join(refused, "export_file", "left_semi").select(
        "export_file", "line_no", F.lit("refused_file").alias("reason"),
        none.alias("column_name"), none.alias("raw_value")))
    write(reduce(DataFrame.unionByName, rejected), QUARANTINE)
    for df in typed.values():
        df.unpersist()

    accepted = reduce(DataFrame.unionByName, [df.select("export_file") for df in staged])
    n_accepted = accepted.groupBy("export_file").agg(F.count(F.lit(1)).alias("n_accepted"))
    n_records = landed.groupBy("export_file").agg(F.count_if(F.col("line_no") > 0).alias("n_records"))
    log = (files.join(n_records, "export_file").join(n_accepted, "export_file", "left")
           .withColumn("n_accepted", F.coalesce("n_accepted", F.lit(0)))
           .select("export_file", "kind", "refused", "n_records", "n_accepted",
                   (F.col("n_records") - F.col("n_accepted")).alias("n_rejected")))
    write(log, LOG)
    return read_loaded(spark, root, LOG)
