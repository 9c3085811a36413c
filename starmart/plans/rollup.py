"""The monthly response-time roll-up, stored beside the mart and kept current load by load.

A refresh asks the mart which incident rows its last load changed. Only the
groups that these rows belonged to before, or belong to now, are computed
again from the fact; all others are taken over as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.timing import month_start, whole_seconds
from starmart.operators import snapshots
from starmart.plans import mart
from starmart.plans.reports import INTERVALS

GROUP = ["service_level", "month"]
_MEASURES = ["n_reports", "n_responses", "mean_response_s", "p90_response_s"]


def rollup_root(mart_root: str) -> str:
    return f"{mart_root.rstrip('/')}/_rollups/response_times"


def _grouped(incidents: DataFrame, dim_unit: DataFrame) -> DataFrame:
    """Service level, call month and response time of fact rows; those without a call time are left out."""
    levels = dim_unit.select("unit_key", "service_level")
    return incidents.where(F.col("psap_call_time").isNotNull()).join(levels, "unit_key", "left").select(
        F.coalesce("service_level", F.lit("UNKNOWN")).alias("service_level"),
        month_start("psap_call_time").alias("month"), whole_seconds(*INTERVALS["response_s"]).alias("response_s"))


def response_rollup(incidents: DataFrame, dim_unit: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Counts and response times per group of the incident fact, for all or the given groups."""
    rows, r = _grouped(incidents, dim_unit), F.col("response_s")
    if groups is not None:
        rows = rows.join(groups, GROUP, "left_semi")
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_reports"), F.count(r).alias("n_responses"),
        F.avg(r).alias("mean_response_s"), F.percentile(r, 0.9).alias("p90_response_s"))


def refresh_rollup(spark: SparkSession, mart_root: str) -> DataFrame:
    """Bring the stored roll-up up to date with the mart's latest load, whose number it takes.

    Returns all groups as they were stored before (``_before``) and as they are now; where a group
    is absent, counts are 0 and the other figures NULL. A roll-up that missed a load is built anew.
    """
    root = rollup_root(mart_root)
    load_id = max(snapshots.versions(spark, snapshots.manifest_root(mart_root)))
    tables = snapshots.read_published(spark, mart_root, load_id)
    older = {v: p for v, p in snapshots.complete_snapshots(spark, root).items() if v < load_id}
    before = spark.read.parquet(older[max(older)]) if older else None
    if before is not None and max(older) == load_id - 1:
        changes = mart.table_changes(spark, mart_root, "fact_incident", load_id)
        groups = None
        for side in ("old", "new"):
            rows = changes.where(F.col(side).isNotNull()).select(f"{side}.*")
            part = _grouped(rows, tables["dim_unit"]).select(*GROUP)
            groups = part if groups is None else groups.unionByName(part)
        groups = groups.distinct()
        months = [r["month"] for r in groups.select("month").distinct().collect()]
        # The fact lies in slices by month, so a range of call times skips most files.
        recent = tables["fact_incident"].where(F.lit(False) if not months else (
            F.col("psap_call_time") >= F.lit(min(months)).cast("timestamp_ntz")) & (
            F.col("psap_call_time") < F.add_months(F.lit(max(months)), 1).cast("timestamp_ntz")))
        after = before.join(groups, GROUP, "left_anti").unionByName(response_rollup(recent, tables["dim_unit"], groups))
    else:
        after = response_rollup(tables["fact_incident"], tables["dim_unit"])
    after = spark.read.parquet(snapshots.write_once(after.coalesce(1), root, load_id))
    before = after.limit(0) if before is None else before
    renamed = before.select(*GROUP, *[F.col(c).alias(f"{c}_before") for c in _MEASURES])
    count = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_reports_before", "n_reports", "n_responses")]
    return renamed.join(after, GROUP, "full_outer").select(
        *GROUP, count[0], "p90_response_s_before", *count[1:], "mean_response_s", "p90_response_s")
