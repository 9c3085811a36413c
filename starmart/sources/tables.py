"""Reading the mart's input tables from a folder of Parquet tables.

Tables live as ``<tables_dir>/<name>.parquet``. Reads are lazy: Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGING_TABLES = ("pcr_incidents", "pcr_vitals", "pcr_procedures")
CURATED_TABLES = ("disposition_curation", "vital_type_catalog")
LANDING_TABLES = ("export_lines",)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
