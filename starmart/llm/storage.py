"""Tables and files that a job keeps in the cluster's shared folder while it runs."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_work_dir


class Workspace:
    """A fresh shared folder for one run; tables written here cut lineage and survive lost executors."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_work_dir(spark, label)

    def save(self, frame: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back: later steps start from the stored rows."""
        frame.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.path}/{name}")


def spread(frame: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out to as many tasks as shuffles have: few small rows can name a lot to read."""
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI (file, hdfs, s3, gs, ...) and the path within it; runs inside tasks."""
    return pafs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:", "", 1))
