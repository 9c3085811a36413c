"""Snapshot publishing on plain Parquet.

A table is a folder of numbered snapshot folders (``v00000001`` ...). A
snapshot is complete once Spark's commit has written its ``_SUCCESS``
marker; readers take the highest complete snapshot, so a half-written one
is never seen and the previous one stays readable. Several tables publish
together through a numbered manifest written last. A large table may lie in
slices, of which a new version rewrites some and takes over the others. This is a small helper
around folder naming, not a transaction log: it assumes one writer.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{8})(?:-r[0-9a-f]+)?$")
COUNTS = ("n_before", "n_inserted", "n_updated", "n_unchanged", "n_after")


def _fs_list(spark: SparkSession, root: str) -> list[tuple[str, bool]]:
    """(name, complete) for the children of ``root`` through Hadoop's FileSystem (any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((name, bool(done)))
    return out


def complete_snapshots(spark: SparkSession, table_root: str) -> dict[int, str]:
    """Snapshot number -> folder of a complete snapshot (a retried write may add a suffix)."""
    found: dict[int, str] = {}
    for name, done in sorted(_fs_list(spark, table_root)):
        m = _VERSION.match(name)
        if m and done:
            found.setdefault(int(m.group(1)), f"{table_root.rstrip('/')}/{name}")
    return found


def versions(spark: SparkSession, table_root: str) -> list[int]:
    """Complete snapshot numbers of a table, ascending."""
    return sorted(complete_snapshots(spark, table_root))


def snapshot_path(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/v{version:08d}"


def write_once(df: DataFrame, table_root: str, version: int, partition_by: Collection[str] = ()) -> str:
    """Write snapshot ``version`` unless a complete one exists; safe to repeat after a failure.

    A folder left incomplete by a failed attempt is not touched; the new
    attempt writes beside it under a suffixed name.
    """
    import uuid

    spark = df.sparkSession
    done = complete_snapshots(spark, table_root)
    if version in done:
        return done[version]
    path = snapshot_path(table_root, version)
    if any(name == f"v{version:08d}" for name, _ in _fs_list(spark, table_root)):
        path = f"{path}-r{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def next_version(spark: SparkSession, table_root: str) -> int:
    """One above every snapshot folder present, complete or not, so no folder is reused."""
    seen = [int(m.group(1)) for name, _ in _fs_list(spark, table_root)
            if (m := _VERSION.match(name))]
    return max(seen, default=0) + 1


def write_snapshot(df: DataFrame, table_root: str, version: int | None = None) -> str:
    """Write ``df`` as a new snapshot; fails rather than overwrite an existing folder."""
    spark = df.sparkSession
    version = next_version(spark, table_root) if version is None else version
    path = snapshot_path(table_root, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The highest complete snapshot, or None when the table has none."""
    found = complete_snapshots(spark, table_root)
    return spark.read.parquet(found[max(found)]) if found else None


def manifest_root(mart_root: str) -> str:
    return f"{mart_root.rstrip('/')}/_manifests"


@dataclass
class StoredTable:
    """Where one table of a published version lies: a folder per slice, and its columns as DDL.

    ``changes`` is the folder of the rows that the load changed; None if the load built the table
    or left it alone. A table that isn't sliced has one slice named ''.
    """

    layout: str
    slices: dict[str, str]
    changes: str | None = None

    def read(self, spark: SparkSession, slices: Collection[str] | None = None, layout: str | None = None) -> DataFrame:
        """Rows of all or some slices; columns that ``layout`` has and the files lack are NULL."""
        paths = [path for name, path in self.slices.items() if slices is None or name in slices]
        layout = layout or self.layout
        return spark.read.schema(layout).parquet(*paths) if paths else spark.createDataFrame([], layout)


def written_slices(spark: SparkSession, path: str) -> dict[str, str]:
    """Slice name -> folder, of a table written with ``partitionBy('slice')``."""
    return {name.split("=", 1)[1]: f"{path}/{name}" for name, _ in _fs_list(spark, path) if name.startswith("slice=")}


def publish_manifest(spark: SparkSession, mart_root: str, version: int, tables: dict[str, StoredTable],
                     counts: dict[str, dict[str, int]]) -> str:
    """Record which folders form mart version ``version``, and what the load did.

    Readers switch to the version once its manifest is complete.
    """
    rows = [(version, name, t.layout, t.slices, t.changes, *[counts[name][c] for c in COUNTS])
            for name, t in sorted(tables.items())]
    ddl = ("load_id bigint, table_name string, layout string, slices map<string,string>, changes string, "
           + ", ".join(f"{c} bigint" for c in COUNTS))
    manifest = spark.createDataFrame(rows, ddl).withColumn("loaded_at", F.current_timestamp())
    return write_once(manifest.coalesce(1), manifest_root(mart_root), version)


def manifests(spark: SparkSession, mart_root: str) -> DataFrame:
    """The manifests of every published mart version, one row per version and table."""
    return spark.read.parquet(*complete_snapshots(spark, manifest_root(mart_root)).values())


def published_tables(spark: SparkSession, mart_root: str, version: int | None = None) -> dict[str, StoredTable]:
    """The tables of a published mart version, by default the latest (empty when there is none)."""
    found = complete_snapshots(spark, manifest_root(mart_root))
    if not found:
        return {}
    manifest = spark.read.parquet(found[version or max(found)])
    return {r["table_name"]: StoredTable(r["layout"], r["slices"], r["changes"]) for r in manifest.collect()}


def read_published(spark: SparkSession, mart_root: str, version: int | None = None) -> dict[str, DataFrame]:
    """Table name -> rows of a published mart version, by default the latest."""
    return {name: t.read(spark) for name, t in published_tables(spark, mart_root, version).items()}
