"""Keep one row per key.

``top_one_per_key`` is ``row_number() == 1`` over a window. Spark plans it with
a partial group limit before the shuffle, so a hot key sends at most one row
per input partition across the network rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_number"


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows of equal keys together in as many parts as shuffles have.

    Spark doesn't merge these parts, however well their rows compress, so later sorts by key have
    little to hold at once. They need no further shuffle, and rows aren't sorted before this one.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def top_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str,
                   tiebreak: Sequence[Column] = (), null_version: str = "newest") -> DataFrame:
    """One row per key with the greatest ``version``.

    ``null_version="newest"`` ranks a missing version above every value (the
    behaviour of a descending SQL sort with NULLs first); ``"oldest"`` ranks it
    below. ``tiebreak`` orders rows that tie on the version.
    """
    v = F.col(version)
    first = v.desc_nulls_first() if null_version == "newest" else v.desc_nulls_last()
    return top_one_per_key(df, keys, [first, *tiebreak])
