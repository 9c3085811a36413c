"""Choosing the version of each report that the mart keeps.

A report is exported again each time it is revised. Its latest version is
the row with the greatest ``last_modified``; a row without a version stamp
ranks above every stamped one (as a descending SQL sort with NULLs first
does). Versions that tie are settled by the later export, then the greater
export file name, then a digest of the row's content, so the choice never
depends on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import latest_per_key
from starmart.sources.schemas import INCIDENT_STAGE_COLUMNS


def row_digest(columns=INCIDENT_STAGE_COLUMNS) -> Column:
    """MD5 of a row's values joined by '|' (NULLs skipped): a content tie-break."""
    return F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in columns]))


def version_tiebreak(columns=INCIDENT_STAGE_COLUMNS) -> list:
    """Order of tied versions: the later export wins, then the greater file name, then content."""
    return [F.col("exported_at").desc(), F.col("export_file").desc(), row_digest(columns).desc()]


def latest_incident_versions(incidents: DataFrame, null_version: str = "newest") -> DataFrame:
    """One row per ``pcr_number``: its latest version, all staged and lineage columns kept."""
    return latest_per_key(incidents, ["pcr_number"], "last_modified", version_tiebreak(),
                          null_version=null_version)


def latest_versions_first_exported(incidents: DataFrame, columns: list[str]) -> DataFrame:
    """Latest version per report, of tied versions the one exported first; only ``columns`` are read."""
    order = [F.col("exported_at").asc(), F.col("export_file").asc(), row_digest(columns).asc()]
    needed = incidents.select("pcr_number", "last_modified", "exported_at", "export_file", *columns)
    return latest_per_key(needed, ["pcr_number"], "last_modified", order)


def latest_versions_once(incidents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the latest versions, for queries that use them several times.

    The row is chosen whole by an aggregation, so that all uses read the same columns and Spark
    shuffles the versions once for them.
    """
    order = F.struct(F.col("last_modified").isNull(), "last_modified", "exported_at", "export_file", row_digest())
    row = F.max_by(F.struct(*columns), order)
    return incidents.groupBy("pcr_number").agg(row.alias("row")).select("pcr_number", "row.*")
