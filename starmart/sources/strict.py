"""Loading export files whole or not at all.

Fields fill the staged columns by position, so a file's header is never read. One record that
breaks a rule keeps its whole file out of staging, and the log names that record. This suits
one-off loads of files whose layout is agreed, where a partly loaded file would do more harm than
a missing one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import snapshots
from starmart.sources.exports import KIND_LAYOUTS, prefix_kind, typed_records
from starmart.sources.folders import LOG, staging_table
from starmart.sources.schemas import ddl_columns


def load_exports_strict(export_lines: DataFrame, root: str) -> DataFrame:
    """Append the records of faultless files to the staging tables under ``root``; one log row per file.

    ``loaded`` tells whether the file was taken, ``n_rows`` how many records. ``failed_line`` and
    ``reason`` ('field_count', 'missing_pcr' or 'bad_value') name a refused file's first bad record. A
    file of no known kind is refused without them. The log is written last; ``folders.read_loaded``
    shows the staging rows of logged loads only, so a load that broke off can be run again.
    """
    spark = export_lines.sparkSession
    tables = {kind: f"{root}/{staging_table(kind)}" for kind in KIND_LAYOUTS}
    load_id = max(snapshots.next_version(spark, path) for path in [f"{root}/{LOG}", *tables.values()])
    typed = {kind: typed_records(export_lines, kind, by_position=True).persist() for kind in KIND_LAYOUTS}
    checked = reduce(DataFrame.unionByName, [df.select("export_file", "line_no", "line_id", "reason")
                                             for df in typed.values()])
    bad = F.when(F.col("reason").isNotNull(), F.struct("line_no", "line_id", "reason"))
    verdicts = checked.groupBy("export_file").agg(F.count(F.lit(1)).alias("n"), F.min(bad).alias("bad"))
    files = export_lines.select("export_file").distinct().withColumn("kind", prefix_kind(F.col("export_file")))
    loaded = F.col("kind").isNotNull() & F.col("bad").isNull()
    log = files.join(verdicts, "export_file", "left").select(
        "export_file", "kind", loaded.alias("loaded"),
        F.when(loaded, F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("n_rows"),
        F.col("bad.line_no").cast("int").alias("failed_line"), F.col("bad.reason").alias("reason")).checkpoint()
    taken = log.where("loaded").select("export_file")
    for kind, df in typed.items():
        rows = df.join(taken, "export_file", "left_semi")
        snapshots.write_snapshot(rows.select("export_file", "line_no", *ddl_columns(KIND_LAYOUTS[kind])), tables[kind],
                                 load_id)
        df.unpersist()
    return spark.read.schema(log.schema).parquet(snapshots.write_snapshot(log, f"{root}/{LOG}", load_id))
