"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import Workspace


def connected_components(space: Workspace, links: DataFrame, label: str) -> DataFrame:
    """Group nodes that links connect: one row (node, component) per linked node.

    ``links`` has long columns a and b. Each pass lets every node join its neighbour of least
    random rank, renames the links accordingly and drops those inside one group, so a constant
    share of the nodes goes in each pass, also on long chains. The component is the smallest node.
    """
    links = space.save(links.select("a", "b").where("a <> b").distinct(), f"{label}-links-0")
    groups, turn = None, 0
    while not links.isEmpty():
        turn += 1
        rank = F.struct(F.xxhash64(F.lit(turn), "other").alias("rank"), F.col("other"))
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        own = F.struct(F.xxhash64(F.lit(turn), "node").alias("rank"), F.col("node").alias("other"))
        joined = space.save(
            both.groupBy("node").agg(F.min(rank).alias("best"))
                .select("node", F.least("best", own)["other"].alias("into")), f"{label}-joined-{turn}")
        if groups is None:
            groups = joined.select("node", F.col("into").alias("component"))
        else:
            moved = joined.select(F.col("node").alias("component"), "into")
            groups = groups.join(moved, "component", "left").select(
                "node", F.coalesce("into", "component").alias("component"))
        groups = space.save(groups, f"{label}-groups-{turn}")
        ends = links
        for end in ("a", "b"):
            ends = ends.join(joined.select(F.col("node").alias(end), F.col("into").alias(f"{end}2")), end)
        links = space.save(ends.select(F.col("a2").alias("a"), F.col("b2").alias("b"))
                           .where("a <> b").distinct(), f"{label}-links-{turn}")
    if groups is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("node").alias("least"))
    return groups.join(smallest, "component").select("node", F.col("least").alias("component"))
