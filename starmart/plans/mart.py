"""Loading, validating and publishing the whole mart.

``promote`` merges a batch of staged rows into the mart as last published, or
builds the mart when there is none. A load first stores the rows it changes,
with their old and new values, and then rewrites the parts of the tables they
fall in. What it wrote is checked against the mart's declared constraints, and
only then a manifest naming all parts is published, so readers switch to the
new mart all at once or not at all. The manifest also holds the load's
statistics, so a load and its log lines appear together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import normalize_code
from starmart.operators import checks, snapshots
from starmart.operators.keys import extend_dimension
from starmart.operators.merge import ACTION, changed_rows, insert_if_absent
from starmart.plans import dimensions as dims
from starmart.plans import facts
from starmart.plans.versions import latest_incident_versions
from starmart.sources.schemas import (DIM_DESTINATION_DDL, DIM_DISPOSITION_DDL, DIM_PROCEDURE_DDL, DIM_UNIT_DDL,
                                      DIM_VITAL_TYPE_DDL, FACT_INCIDENT_DDL, FACT_PROCEDURE_DDL, FACT_VITAL_DDL,
                                      ddl_columns)

DIMENSION_KEYS = {
    "dim_unit": ("unit_key", ["unit_code"]),
    "dim_destination": ("destination_key", ["destination_code"]),
    "dim_disposition": ("disposition_key", ["source_type", "label_raw"]),
    "dim_vital_type": ("vital_type_key", ["vital_type_code"]),
    "dim_procedure": ("procedure_key", ["procedure_code"]),
}
FACT_KEYS = {
    "fact_incident": ["pcr_number"],
    "fact_vital": facts.VITAL_KEY,
    "fact_procedure": facts.PROCEDURE_KEY,
}
LAYOUTS = {name: " ".join(ddl.split()) for name, ddl in {
    "dim_unit": DIM_UNIT_DDL, "dim_destination": DIM_DESTINATION_DDL, "dim_disposition": DIM_DISPOSITION_DDL,
    "dim_vital_type": DIM_VITAL_TYPE_DDL, "dim_procedure": DIM_PROCEDURE_DDL, "fact_incident": FACT_INCIDENT_DDL,
    "fact_vital": FACT_VITAL_DDL, "fact_procedure": FACT_PROCEDURE_DDL}.items()}
STATISTICS = snapshots.COUNTS
SLICE = "slice"
T = TypeVar("T")


class ConstraintViolation(RuntimeError):
    """Raised when a built mart breaks a declared constraint; nothing is published."""


# --------------------------------------------------------------------------- tables

def build_dimensions(incidents: DataFrame, vitals_catalog: DataFrame, curation: DataFrame,
                     procedures: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions of an empty mart."""
    return {
        "dim_unit": dims.build_dim_unit(incidents),
        "dim_destination": dims.build_dim_destination(incidents),
        "dim_disposition": dims.build_dim_disposition(incidents, curation),
        "dim_vital_type": dims.build_dim_vital_type(vitals_catalog),
        "dim_procedure": dims.build_dim_procedure(procedures),
    }


def grow_dimensions(stored: dict[str, DataFrame], incidents: DataFrame, vitals_catalog: DataFrame,
                    curation: DataFrame, procedures: DataFrame) -> dict[str, DataFrame]:
    """The stored dimensions with the batch's new members.

    Stored members keep their keys and their edited attributes; only
    destination names and procedure descriptions are refreshed, by values that
    are not NULL. Newly curated labels come in as curated.
    """
    curated = dims.curated_dispositions(curation).drop("disposition_key")
    dispositions = extend_dimension(stored["dim_disposition"], curated, ["source_type", "label_raw"],
                                    "disposition_key")
    types = dims.build_dim_vital_type(vitals_catalog, stored["dim_vital_type"])
    return {
        "dim_unit": dims.build_dim_unit(incidents, stored["dim_unit"]),
        "dim_destination": dims.build_dim_destination(incidents, stored["dim_destination"]),
        "dim_disposition": dims.build_dim_disposition(incidents, curation, dispositions),
        "dim_vital_type": insert_if_absent(stored["dim_vital_type"], types, ["vital_type_code"]),
        "dim_procedure": dims.build_dim_procedure(procedures, stored["dim_procedure"]),
    }


def build_facts(d: dict[str, DataFrame], incidents: DataFrame, vitals: DataFrame,
                procedures: DataFrame) -> dict[str, DataFrame]:
    """The facts of one batch: one row per key."""
    latest = latest_incident_versions(incidents)
    return {
        "fact_incident": facts.fact_incident(latest, d["dim_unit"], d["dim_destination"],
                                             d["dim_disposition"]),
        "fact_vital": facts.vital_fact_rows(vitals, d["dim_vital_type"]),
        "fact_procedure": facts.fact_procedure(procedures, d["dim_procedure"]),
    }


def compare_members(stored: DataFrame, grown: DataFrame, key: str) -> DataFrame:
    """A grown dimension with the ``old`` row of each member and an ``_action``, such as 'unchanged'."""
    row = F.struct(*[F.col(c) for c in grown.columns])
    old = stored.select(F.col(key), F.struct(*[F.col(c) for c in grown.columns]).alias("old"))
    action = (F.when(F.col("old").isNull(), "inserted")
              .when(F.col("old").eqNullSafe(row), "unchanged").otherwise("updated"))
    return grown.join(old, key, "left").select(*grown.columns, action.alias(ACTION), "old")


# --------------------------------------------------------------------------- constraints

def mart_constraints(m: dict[str, DataFrame]) -> list[checks.Constraint]:
    """The declared constraints of the mart, one ``Constraint`` each."""
    out: list[checks.Constraint] = []

    def rule(kind: str, table: str, col: str, broken: Column) -> None:
        out.append(checks.row_rule(f"{kind}:{table}.{col}", m[table], broken))

    def unique(table: str, key: list[str], few: str | None = None) -> None:
        out.append(checks.unique(f"unique:{table}.{','.join(key)}", m[table], key, few))

    for table, (surrogate, natural) in DIMENSION_KEYS.items():
        for c in [surrogate, *natural]:
            rule("not_null", table, c, checks.missing(c))
        unique(table, [surrogate])
        unique(table, natural)
    for c in [*facts.VITAL_KEY, "last_modified"]:
        rule("not_null", "fact_vital", c, checks.missing(c))
    unique("fact_vital", facts.VITAL_KEY, few="vital_type_key")
    unique("fact_incident", ["pcr_number"])
    for table, col, allowed in (
            ("dim_unit", "service_level", dims.SERVICE_LEVELS),
            ("dim_disposition", "source_type", dims.SOURCE_TYPES),
            ("dim_disposition", "category", dims.DISPOSITION_CATEGORIES),
            ("dim_vital_type", "scale_family", dims.SCALE_FAMILIES)):
        rule("domain", table, col, checks.outside(col, allowed))
    rule("normalized", "dim_unit", "unit_code", F.col("unit_code") != normalize_code("unit_code"))
    for table, col, dim, key in (
            ("fact_incident", "unit_key", "dim_unit", "unit_key"),
            ("fact_incident", "destination_key", "dim_destination", "destination_key"),
            ("fact_incident", "transport_disp_key", "dim_disposition", "disposition_key"),
            ("fact_incident", "unit_disp_key", "dim_disposition", "disposition_key"),
            ("fact_vital", "vital_type_key", "dim_vital_type", "vital_type_key")):
        out.append(checks.references(f"foreign_key:{table}.{col}", m[table], col, m[dim], key))
    return out


def validate(m: dict[str, DataFrame]) -> DataFrame:
    """One row per constraint: constraint_name, n_checked, n_violations."""
    return checks.summarize(mart_constraints(m))


def violations(m: dict[str, DataFrame], constraint_name: str) -> DataFrame:
    """The violating rows of one constraint, on request."""
    for c in mart_constraints(m):
        if c.name == constraint_name:
            return c.violations
    raise KeyError(constraint_name)


def materialize(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Checkpoint each table (to the session's checkpoint folder) so checks read it once."""
    return {name: df.checkpoint(eager=True) for name, df in tables.items()}


# --------------------------------------------------------------------------- loads

def month_slice(time: str) -> Column:
    """The slice of a fact row: the month of its time, as 202511, or 'none'."""
    c = F.col(time)
    return F.coalesce((F.year(c) * 100 + F.month(c)).cast("string"), F.lit("none"))


def slice_shares(spark: SparkSession, time: str) -> dict[str, Column]:
    """A row's slice and its share of it, by report: a year's shares are about as many as shuffles have partitions."""
    shares = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 12)
    return {SLICE: month_slice(time), "share": F.pmod(F.hash("pcr_number"), F.lit(shares))}


def _together(spark: SparkSession, tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent steps at the same time, so that small ones don't wait for each other."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(task)) for name, task in tasks.items()}
        return {name: step.result() for name, step in started.items()}


@contextmanager
def unsorted_slices(spark: SparkSession, most: int = 24) -> Iterator[None]:
    """Let a task write up to ``most`` slices side by side instead of sorting its rows by slice first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Load:
    """One load of a mart: its folders are new ones, so a broken load leaves nothing that readers see."""

    def __init__(self, spark: SparkSession, mart_root: str, load_id: int):
        self.spark, self.root = spark, mart_root.rstrip("/")
        self.attempt = f"v{load_id:08d}-r{uuid.uuid4().hex[:8]}"
        self.stored = snapshots.published_tables(spark, mart_root)
        self.tables: dict[str, snapshots.StoredTable] = {}
        self.counts: dict[str, dict[str, int]] = {}

    def write(self, name: str, changes: DataFrame, keys: list[str], time: str | None = None,
              gathered: bool = False) -> snapshots.StoredTable:
        """Apply changed rows (see ``changed_rows``) to a table, rewriting only the slices they fall in.

        A stored row stays in its slice for good; a new one goes to the slice of its ``time``. Rows whose
        ``_action`` is 'removed' are taken out. Rows of a new table that are ``gathered`` by slice already
        are written where they are.
        """
        layout, before = LAYOUTS[name], self.stored.get(name)
        columns, path = ddl_columns(layout), f"{self.root}/{name}/{self.attempt}"
        own = month_slice(time) if time else F.lit("")
        if before is None:
            seen = Observation()
            new = changes.select(*columns, own.alias(SLICE)).observe(seen, F.count(F.lit(1)).alias("n"))
            self._save(new, path, time, gathered)
            self._keep(name, snapshots.StoredTable(layout, self._slices(path, time)), 0, seen.get["n"], 0)
            return self.tables[name]

        stored_slice = F.col(f"old.{SLICE}") if time else F.lit(None)
        change_path = f"{self.root}/_changes/{name}/{self.attempt}"
        new = F.when(F.col(ACTION) != "removed", F.struct(*columns)).alias("new")
        changes.select(F.coalesce(stored_slice, own).alias(SLICE), ACTION, new,
                       F.when(F.col("old").isNotNull(), F.struct(*[F.col(f"old.{c}") for c in columns])).alias("old")
                       ).write.parquet(change_path)
        changes = self.spark.read.parquet(change_path).where(F.col(ACTION) != "unchanged")
        found = changes.groupBy(SLICE, ACTION).count().collect()
        n = {action: sum(r["count"] for r in found if r[ACTION] == action)
             for action in ("inserted", "updated", "removed")}
        n_before, slices = self._n_before(name), dict(before.slices)
        if found:
            touched = {r[SLICE] for r in found}
            replaced = changes.where(F.col("old").isNotNull()).select("old.*").select(*keys)
            kept = with_slices(self.spark, before, layout, touched).join(replaced, keys, "left_anti")
            new = changes.where(F.col("new").isNotNull()).select("new.*", SLICE)
            self._save(kept.unionByName(new), path, time)
            slices = {s: folder for s, folder in slices.items() if s not in touched} | self._slices(path, time)
        self._keep(name, snapshots.StoredTable(layout, slices, change_path if found else None), n_before,
                   n["inserted"], n["updated"], n["removed"])
        return self.tables[name]

    def _save(self, rows: DataFrame, path: str, time: str | None, gathered: bool = False) -> None:
        if time:
            (rows if gathered else rows.hint("rebalance", SLICE)).write.partitionBy(SLICE).parquet(path)
        else:
            rows.drop(SLICE).write.parquet(path)

    def _slices(self, path: str, time: str | None) -> dict[str, str]:
        return snapshots.written_slices(self.spark, path) if time else {"": path}

    def _n_before(self, name: str) -> int:
        if not hasattr(self, "previous"):
            latest = self.spark.read.parquet(snapshots.complete_snapshots(
                self.spark, snapshots.manifest_root(self.root))[max(snapshots.versions(
                    self.spark, snapshots.manifest_root(self.root)))])
            self.previous = {r["table_name"]: r["n_after"] for r in latest.collect()}
        return self.previous[name]

    def _keep(self, name: str, table: snapshots.StoredTable, n_before: int, inserted: int = 0, updated: int = 0,
              removed: int = 0) -> None:
        self.tables[name] = table
        self.counts[name] = dict(n_before=n_before, n_inserted=inserted, n_updated=updated,
                                 n_unchanged=n_before - updated - removed, n_after=n_before + inserted - removed)

    def rewritten(self, name: str) -> DataFrame:
        """The rows of the slices that this load wrote."""
        table = self.tables[name]
        return table.read(self.spark, [s for s, path in table.slices.items() if self.attempt in path])

    def publish(self, load_id: int) -> None:
        """Check what was written and switch readers to it; tables that weren't written are taken over."""
        for name in self.stored.keys() - self.tables.keys():
            self._keep(name, replace(self.stored[name], changes=None), self._n_before(name))
        members = {name: self.tables[name].read(self.spark) for name in DIMENSION_KEYS}
        written = {name: self.rewritten(name) for name in FACT_KEYS}
        failed = [r["constraint_name"] for r in validate({**members, **written}).where("n_violations > 0").collect()]
        if failed:
            raise ConstraintViolation(f"load {load_id} not published: {failed}")
        snapshots.publish_manifest(self.spark, self.root, load_id, self.tables, self.counts)


def with_slices(spark: SparkSession, table: snapshots.StoredTable, layout: str,
                slices: Collection[str] | None = None) -> DataFrame:
    """Stored rows with the slice that each lies in."""
    found = F.regexp_extract(F.col("_metadata.file_path"), "/slice=([^/]*)/", 1)
    if not any(slices is None or s in slices for s in table.slices):
        return table.read(spark, slices, layout).withColumn(SLICE, F.lit(""))
    return table.read(spark, slices, layout).withColumn(SLICE, found)


def slices_of_reports(spark: SparkSession, table: snapshots.StoredTable | None, layout: str,
                   batch: DataFrame) -> DataFrame | None:
    """Rows of the slices that hold a report of the batch; finding them reads one column."""
    if table is None:
        return None
    keys = with_slices(spark, table, layout).select("pcr_number", SLICE)
    held = keys.join(batch.select("pcr_number").distinct(), "pcr_number", "left_semi").select(SLICE).distinct()
    return with_slices(spark, table, layout, {r[SLICE] for r in held.collect()})


def slices_of_times(spark: SparkSession, table: snapshots.StoredTable | None, layout: str, staged: DataFrame,
                  time: str) -> DataFrame | None:
    """Rows of the slices in which the batch has times."""
    if table is None:
        return None
    return with_slices(spark, table, layout, {r[0] for r in staged.select(month_slice(time)).distinct().collect()})


def promote(spark: SparkSession, mart_root: str, incidents: DataFrame, vitals: DataFrame,
            procedures: DataFrame, curation: DataFrame, catalog: DataFrame, load_id: int | None = None,
            by_export: bool = False, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Merge staged rows into the mart and publish it if every constraint holds.

    A stored fact row is replaced only by a strictly newer version, so loading
    the same rows again changes nothing. Facts lie in slices by month; a load
    rewrites those in which it changes a row and takes over the files of all
    others. Dimensions are written before the facts that look them up, so lookups broadcast by
    file size, and only changed rows are looked up. Constraints are checked on what
    was written. On a violation nothing is published and the previous mart
    stays current; each attempt writes to folders of its own, so a refused or
    broken load can simply be run again. Incidents without a report number are left out.

    The staged rows are one batch, or with ``by_export`` a run of exports merged in order of
    ``exported_at`` (``tiebreak``: see ``incident_candidates``). A given ``load_id`` is loaded once:
    repeating it returns its log and changes nothing.

    Returns one row per mart table: table_name and the load's ``STATISTICS``.
    """
    versions = snapshots.versions(spark, snapshots.manifest_root(mart_root))
    load_id = load_id or max(versions, default=0) + 1
    if load_id not in versions:
        _merge(Load(spark, mart_root, load_id), load_id, incidents.where(F.col("pcr_number").isNotNull()), vitals,
               procedures, curation, catalog, by_export, tiebreak)
    return load_log(spark, mart_root).where(F.col("load_id") == load_id).select("table_name", *STATISTICS)


def _merge(load: Load, load_id: int, incidents: DataFrame, vitals: DataFrame, procedures: DataFrame,
           curation: DataFrame, catalog: DataFrame, by_export: bool, tiebreak: Sequence[Column]) -> None:
    spark, stored = load.spark, load.stored
    members = {name: stored[name].read(spark) for name in DIMENSION_KEYS if name in stored}
    grow = (incidents, catalog, curation, procedures)
    grown = grow_dimensions(members, *grow) if members else build_dimensions(*grow)

    def dimension(name: str) -> DataFrame:
        key = DIMENSION_KEYS[name][0]
        changes = compare_members(members[name], grown[name], key) if members else grown[name]
        return load.write(name, changes, [key]).read(spark)

    d = _together(spark, {name: partial(dimension, name) for name in DIMENSION_KEYS})

    def incident_fact() -> None:
        name = "fact_incident"
        reduced = facts.incident_candidates(incidents, by_export, tiebreak)
        old = slices_of_reports(spark, stored.get(name), LAYOUTS[name], incidents)
        changes = changed_rows(old, reduced, FACT_KEYS[name], "last_modified", facts.INCIDENT_COPIED,
                               facts.INCIDENT_INSERT_ONLY)
        keyed = facts.resolve_incident_keys(changes, d["dim_unit"], d["dim_destination"], d["dim_disposition"])
        load.write(name, keyed, FACT_KEYS[name], "psap_call_time")

    def timed_fact(name: str, staged: DataFrame, batch: DataFrame, time: str, gathered: bool = False) -> None:
        row = F.struct(*ddl_columns(LAYOUTS[name]))
        reduced = batch.select(*FACT_KEYS[name], row.alias("best"))
        old = slices_of_times(spark, stored.get(name), LAYOUTS[name], staged, time)
        load.write(name, changed_rows(old, reduced, FACT_KEYS[name], "last_modified", ddl_columns(LAYOUTS[name])),
                   FACT_KEYS[name], time, gathered)

    def vital_fact() -> None:
        # The rows of a new table are gathered by slice before they are split into measurements.
        new = "fact_vital" not in stored
        batch = facts.vital_fact_rows(vitals, d["dim_vital_type"], "exported_at" if by_export else None,
                                      slice_shares(spark, "vital_taken_time") if new else None)
        timed_fact("fact_vital", vitals, batch, "vital_taken_time", new)

    def procedure_fact() -> None:
        batch = facts.fact_procedure(procedures, d["dim_procedure"], by_export)
        timed_fact("fact_procedure", procedures, batch, "procedure_time")

    with unsorted_slices(spark):
        _together(spark, {"fact_incident": incident_fact, "fact_vital": vital_fact, "fact_procedure": procedure_fact})
    load.publish(load_id)


def load_log(spark: SparkSession, mart_root: str) -> DataFrame:
    """One row per published load and table: load_id, loaded_at, table_name, ``STATISTICS`` and where it lies."""
    return snapshots.manifests(spark, mart_root)


def table_changes(spark: SparkSession, mart_root: str, name: str, load_id: int | None = None) -> DataFrame:
    """What a load (by default the latest) changed in a table: _action, ``new`` and ``old`` row.

    ``_action`` is 'inserted' (``old`` is NULL), 'updated' or 'removed' (``new`` is NULL). A copy of the table as it was before,
    with its ``old`` rows taken out and the ``new`` ones put in, is the table as it is after.
    """
    versions = snapshots.versions(spark, snapshots.manifest_root(mart_root))
    load_id = load_id or max(versions)
    table = snapshots.published_tables(spark, mart_root, load_id)[name]
    if table.changes:
        return spark.read.parquet(table.changes).where(F.col(ACTION) != "unchanged").drop(SLICE)
    rows = table.read(spark) if load_id == min(versions) else table.read(spark, [])
    row = F.struct(*[F.col(c) for c in rows.columns])
    return rows.select(F.lit("inserted").alias(ACTION), row.alias("new"), F.when(F.lit(False), row).alias("old"))


def fact_changes(spark: SparkSession, mart_root: str, load_id: int | None = None) -> DataFrame:
    """Every fact row that a load (by default the latest) inserted, replaced or removed, with both its versions.

    ``item`` is the type of a measurement or the code of a procedure, ``item_time`` its time.
    """
    version = snapshots.published_tables(spark, mart_root, load_id)
    items = {"fact_vital": ("dim_vital_type", "vital_type_key", "vital_type_code", "vital_taken_time"),
             "fact_procedure": ("dim_procedure", "procedure_key", "procedure_code", "procedure_time")}
    out = None
    for name in FACT_KEYS:
        rows = table_changes(spark, mart_root, name, load_id).withColumn("row", F.coalesce("new", "old"))
        item, time = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
        if name in items:
            dim, key, code, time_column = items[name]
            members = version[dim].read(spark).select(F.col(key).alias("key"), F.col(code).alias("code"))
            rows = rows.join(members, F.col(f"row.{key}") == F.col("key"))
            item, time = F.col("code"), F.col(f"row.{time_column}")
        part = rows.select(F.lit(name).alias("table_name"), "row.pcr_number", item.alias("item"), time.alias("item_time"),
                           F.col(ACTION).alias("change"), F.col("old.last_modified").alias("old_last_modified"),
                           F.col("new.last_modified").alias("new_last_modified"))
        out = part if out is None else out.unionByName(part)
    return out
