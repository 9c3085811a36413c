"""The stored crew bridge: which crew members each report is linked with.

A report's crew list belongs to one version of the report, so the stored
table keeps a report's list as one row. A newer version replaces that row and
with it all links: who was dropped from the list is gone from the bridge,
and a report whose new list is empty stays known without links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators import snapshots
from starmart.operators.merge import ACTION, batch_actions
from starmart.plans.dimensions import build_dim_provider, crew_members, provider_links

CREWS = "report_crews"
PROVIDERS = "dim_provider"
BRIDGE = "provider_bridge"
_CREW = ["last_modified", "crew_member_id_list"]
_STORED = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def crew_versions(incidents: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The crew lists that the bridge takes over while exports are merged one after the other.

    Columns: pcr_number, last_modified, crew_member_id_list and is_current, which marks the list that
    holds in the end. ``stored`` lists of the same reports count as merged before all exports.
    """
    rows = incidents.where(F.col("pcr_number").isNotNull()).select("pcr_number", "exported_at", *_CREW)
    if stored is not None:
        known = stored.join(rows.select("pcr_number").distinct(), "pcr_number", "left_semi")
        rows = rows.unionByName(known.withColumn("exported_at", F.expr(_STORED)))
    seen = batch_actions(rows, ["pcr_number"], "last_modified", "exported_at", _CREW, [F.col("crew_member_id_list")],
                         keep_row=True)
    last = F.max("exported_at").over(Window.partitionBy("pcr_number"))
    return seen.where(F.col(ACTION) != "unchanged").select(
        "pcr_number", "rep.*", (F.col("exported_at") == last).alias("is_current"))


def merge_provider_links(spark: SparkSession, root: str, incidents: DataFrame) -> DataFrame:
    """Merge exports into the stored bridge under ``root``; every version of it stays readable.

    Stores crew lists (``report_crews``), the members with their lasting keys (``dim_provider``) and
    the links (``provider_bridge``: pcr_number, provider_key, crew_position). Returns every link that
    held at some time during this merge or before it in the reports it touched: provider_key,
    is_linked (whether it still holds) and crew_position (NULL if not).
    """
    root = root.rstrip("/")
    tables = {name: f"{root}/{name}" for name in (CREWS, PROVIDERS, BRIDGE)}
    version = max(snapshots.next_version(spark, path) for path in tables.values())
    # The bridge is written last, so its latest snapshot names the state that all three had.
    complete = snapshots.versions(spark, tables[BRIDGE])
    stored = {name: spark.read.parquet(snapshots.complete_snapshots(spark, path)[complete[-1]]) if complete else None
              for name, path in tables.items()}

    def write(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(snapshots.write_snapshot(df, tables[name], version))

    accepted = crew_versions(incidents, stored[CREWS]).checkpoint()
    current = accepted.where("is_current").drop("is_current")
    crews = current if stored[CREWS] is None else current.unionByName(
        stored[CREWS].join(current.select("pcr_number"), "pcr_number", "left_anti"))
    crews = write(crews, CREWS)
    members = write(build_dim_provider(crew_members(incidents), stored[PROVIDERS]), PROVIDERS)
    bridge = write(provider_links(crews).join(members, "provider_id").select(
        "pcr_number", "provider_key", "crew_position"), BRIDGE)
    ever = provider_links(accepted).drop("crew_position").join(members, "provider_id")
    return ever.join(bridge, ["pcr_number", "provider_key"], "left").select(
        "pcr_number", "provider_id", "provider_key", F.col("crew_position").isNotNull().alias("is_linked"), "crew_position")
