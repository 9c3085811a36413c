"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all rows that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.contamination import benchmark_hits
from starmart.llm.divergence import language_references, quality_of
from starmart.llm.jobs import pseudonym_key
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.pseudonyms import pseudonymize
from starmart.llm.shipping import send_package
from starmart.llm.storage import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.where(quality_of(language_references(docs))["kept"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop near duplicates but for the document with the smallest id of each group."""
    send_package(spark)
    surplus = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Rows without an id can't be told apart: all of them go if one of them holds a passage.
    """
    send_package(spark)
    hits = benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    found = hits.where("contaminated").select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonymize(docs, pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    send_package(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
