"""Runnable jobs over the text tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import packing, separators, token_codec, web_archives
from starmart.llm.alignment import aligned_tokens
from starmart.llm.contamination import benchmark_hits
from starmart.llm.divergence import quality
from starmart.llm.embedding_join import similar_vectors
from starmart.llm.language_model import score_texts
from starmart.llm.licenses import license_notices
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.pseudonyms import pseudonymize
from starmart.llm.ranked_search import rank_documents
from starmart.llm.shipping import send_package
from starmart.llm.token_ids import with_checksums


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document of each group to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and in which items."""
    return benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).drop("hits", "items")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2,048 tokens, with checksums of its tokens."""
    return with_checksums(packing.pack_documents(_table(spark, tables_dir, "documents")))


def encode_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents in compressed token files, and list what reading them back gives."""
    return token_codec.round_trip(_table(spark, tables_dir, "documents"))


def count_file_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted between separators in flat token files."""
    return separators.count_tokens(_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality(_table(spark, tables_dir, "documents"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in ``spark.starmart.pseudonymKey``; without one, a new one for this run.

    Pseudonyms of different runs match only if they share the secret.
    """
    return spark.conf.get("spark.starmart.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with the personal data in their texts replaced by pseudonyms."""
    return pseudonymize(_table(spark, tables_dir, "documents"), pseudonym_key(spark))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_notices(_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages as web archives, and list the records that reading them back gives."""
    return web_archives.round_trip(_table(spark, tables_dir, "pages"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from the documents themselves."""
    return score_texts(_table(spark, tables_dir, "documents"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    found = aligned_tokens(_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def group_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of nearly equal embeddings, and the one of each group to keep."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"))


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
