"""Corrections to a published mart that no newer export brings.

Curated labels are passed on to the rows that use them, and faulty exports are taken back out.
Both find the rows they concern, rewrite only the slices these lie in and publish a new version
of the mart; the previous one stays readable, and dimension keys never change.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import slugify
from starmart.operators import snapshots
from starmart.operators.keys import extend_dimension
from starmart.operators.merge import ACTION
from starmart.plans import facts, mart
from starmart.plans.dimensions import UNKNOWN_CODE, curated_dispositions
from starmart.sources.schemas import ddl_columns

# Source type of a disposition -> the incident fact's raw label and key.
DISPOSITION_ROLES = {"transport": ("transport_disposition", "transport_disp_key"),
                     "unit": ("unit_disposition", "unit_disp_key")}
WITHDRAWN = "_withdrawn"
PERIODS = "periods"


def _next_load(spark: SparkSession, mart_root: str) -> int:
    return max(snapshots.versions(spark, snapshots.manifest_root(mart_root))) + 1


# --------------------------------------------------------------------------- curation

def curate_members(dim: DataFrame, curation: DataFrame) -> DataFrame:
    """The disposition dimension with curated attributes; keys stay, and so do notes that curation leaves out."""
    natural = ["source_type", "label_raw"]
    curated = curated_dispositions(curation).drop("disposition_key")
    grown = extend_dimension(dim, curated, natural, "disposition_key")
    attributes = [c for c in curated.columns if c not in natural]
    given = curated.select(*natural, F.struct(*attributes).alias("given"))
    return grown.join(given, natural, "left").select("disposition_key", *natural, *[
        F.coalesce(f"given.{c}", c).alias(c) for c in attributes])


def apply_curation(spark: SparkSession, mart_root: str, curation: DataFrame) -> DataFrame:
    """Give stored incidents the curated disposition that their raw label means, and publish the mart.

    A label means the curated one of the same slug: of several an equal one, else the least. Labels
    that mean none keep their member. Returns one row per report and source type that moved:
    old_label (NULL if there was none) and new_label.
    """
    load_id, name = _next_load(spark, mart_root), "fact_incident"
    load = mart.Load(spark, mart_root, load_id)
    before = load.stored["dim_disposition"].read(spark)
    grown = curate_members(before, curation)
    members = load.write("dim_disposition", mart.compare_members(before, grown, "disposition_key"),
                         ["disposition_key"]).read(spark)

    labels = curation.select("source_type", "label_raw").distinct().where(F.col("label_raw") != UNKNOWN_CODE)
    options = (labels.join(members, ["source_type", "label_raw"]).withColumn("slug", slugify("label_raw"))
               .where("slug <> ''").groupBy("source_type", "slug")
               .agg(F.array_sort(F.collect_list(F.struct("label_raw", "disposition_key"))).alias("options")))
    layout = mart.LAYOUTS[name]
    rows = mart.with_slices(spark, load.stored[name], layout)
    stored = F.struct(*rows.columns)
    moved = F.lit(False)
    for role, (raw, key) in DISPOSITION_ROLES.items():
        side = options.where(F.col("source_type") == role).select(
            F.col("slug").alias(f"{role}_slug"), F.col("options").alias(f"{role}_options"))
        equal = F.expr(f"filter({role}_options, o -> o.label_raw = {raw})")
        found = F.coalesce(F.get(equal, F.lit(0)), F.get(f"{role}_options", F.lit(0)))["disposition_key"]
        rows = (rows.join(side, slugify(raw) == F.col(f"{role}_slug"), "left")
                .withColumn(f"new_{key}", F.coalesce(found, key)))
        moved = moved | ~F.col(f"new_{key}").eqNullSafe(F.col(key))
    keys = {key: F.col(f"new_{key}").alias(key) for _, key in DISPOSITION_ROLES.values()}
    changes = rows.where(moved).select(*[keys.get(c, F.col(c)) for c in ddl_columns(layout)],
                                       F.lit("updated").alias(ACTION), stored.alias("old"))
    load.write(name, changes, mart.FACT_KEYS[name], "psap_call_time")
    load.publish(load_id)

    both = F.array(*[F.struct(F.lit(role).alias("source_type"), F.col(f"old.{key}").alias("old_key"),
                              F.col(f"new.{key}").alias("new_key")) for role, (_, key) in DISPOSITION_ROLES.items()])
    pairs = (mart.table_changes(spark, mart_root, name, load_id).select("new.pcr_number", F.inline(both))
             .where(~F.col("old_key").eqNullSafe(F.col("new_key"))))
    for side in ("old", "new"):
        pairs = pairs.join(members.select(F.col("disposition_key").alias(f"{side}_key"),
                                          F.col("label_raw").alias(f"{side}_label")), f"{side}_key", "left")
    return pairs.select("pcr_number", "source_type", "old_label", "new_label")


# --------------------------------------------------------------------------- withdrawal

def _exported_within(since: datetime, until: datetime) -> Column:
    first, end = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (since, until))
    return F.coalesce((F.col("exported_at") >= first) & (F.col("exported_at") < end), F.lit(False))


def without_withdrawn(spark: SparkSession, mart_root: str, staged: DataFrame) -> DataFrame:
    """Staged rows but for those of withdrawn periods; the filter reaches the scan."""
    periods = snapshots.complete_snapshots(spark, f"{mart_root}/{WITHDRAWN}/{PERIODS}")
    if periods:
        for r in spark.read.parquet(*periods.values()).distinct().collect():
            staged = staged.where(~_exported_within(r["since"], r["until"]))
    return staged


def _difference(stored: DataFrame, again: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Stored rows that come out differently or not at all, as changes to write."""
    old = stored.select(*keys, F.struct(*stored.columns).alias("old"))
    new = again.select(*keys, F.struct(*columns).alias("again"))
    same = F.struct(*[F.col(f"old.{c}") for c in columns]).eqNullSafe(F.col("again"))
    rows = old.join(new, keys, "left").where(F.col("again").isNull() | ~same)
    return rows.select(*keys, *[F.col(f"again.{c}") for c in columns if c not in keys],
                       F.when(F.col("again").isNull(), "removed").otherwise("updated").alias(ACTION), "old")


def withdraw_exports(spark: SparkSession, mart_root: str, incidents: DataFrame, vitals: DataFrame,
                     procedures: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Take the exports from ``since`` up to, not including, ``until`` out of the mart and publish it.

    The staged rows are all that the mart was loaded from. Facts become what the remaining rows, as
    one batch, give; only reports, measurements and procedures that the period exported are worked
    out again. Withdrawn rows are kept aside under the mart's folder, and the period is noted last:
    ``without_withdrawn`` then leaves it out of staging. A broken withdrawal can be run again.

    Returns the fact rows that disappeared or went back to another version (see ``mart.fact_changes``);
    ``change`` is 'removed' or 'restored'.
    """
    load_id = _next_load(spark, mart_root)
    load = mart.Load(spark, mart_root, load_id)
    d = {name: load.stored[name].read(spark) for name in mart.DIMENSION_KEYS}
    faulty = _exported_within(since, until)

    def correct(name: str, staged: DataFrame, time: str | None) -> None:
        staged = without_withdrawn(spark, mart_root, staged)
        aside = f"{mart_root}/{WITHDRAWN}/{name}/{load.attempt}"
        staged.where(faulty).write.parquet(aside)
        gone = spark.read.schema(staged.schema).parquet(aside)
        keys = ["pcr_number", time] if time else ["pcr_number"]
        concerned = gone.select(*keys).distinct()
        rest = staged.where(~faulty).join(concerned, keys, "left_semi")
        layout, table = mart.LAYOUTS[name], load.stored[name]
        if name == "fact_incident":
            latest = facts.incident_candidates(rest).select("best.*")
            again = facts.fact_incident(latest, d["dim_unit"], d["dim_destination"], d["dim_disposition"])
            stored = mart.slices_of_reports(spark, table, layout, gone)
        else:
            again = (facts.vital_fact_rows(rest, d["dim_vital_type"]) if name == "fact_vital"
                     else facts.fact_procedure(rest, d["dim_procedure"]))
            stored = mart.slices_of_times(spark, table, layout, gone, time)
        stored = stored.join(concerned, keys, "left_semi")
        load.write(name, _difference(stored, again, mart.FACT_KEYS[name], ddl_columns(layout)), mart.FACT_KEYS[name],
                   time or "psap_call_time")

    correct("fact_incident", incidents, None)
    correct("fact_vital", vitals, "vital_taken_time")
    correct("fact_procedure", procedures, "procedure_time")
    load.publish(load_id)
    period = spark.createDataFrame([(since, until)], "since timestamp_ntz, until timestamp_ntz")
    snapshots.write_once(period.coalesce(1), f"{mart_root}/{WITHDRAWN}/{PERIODS}", load_id)
    changed = mart.fact_changes(spark, mart_root, load_id)
    return (changed.where((F.col("change") == "removed")
                          | ~F.col("old_last_modified").eqNullSafe(F.col("new_last_modified")))
            .withColumn("change", F.when(F.col("change") == "removed", "removed").otherwise("restored")))
