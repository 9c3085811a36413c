"""Wide-to-long reshaping and list explosion, each in a single pass over the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import split_list


def unpivot_structs(df: DataFrame, ids: Sequence[str], measures: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Turn each input row into one row per measure whose condition holds.

    ``measures`` holds (condition, struct) pairs; every struct must have the
    same fields and types. All measures are built in one projection and
    expanded with ``inline``, so the input is scanned once.
    """
    items = F.array(*[F.when(cond, s) for cond, s in measures])
    present = F.filter(items, lambda x: x.isNotNull())
    return df.select(*ids, F.inline(present))


def explode_list(df: DataFrame, list_col: str | Column, keep: Sequence[str | Column],
                 pos_col: str = "pos", item_col: str = "item") -> DataFrame:
    """One row per non-empty trimmed item of a delimited list, with its 1-based position."""
    items = split_list(list_col)
    return (df.select(*keep, F.posexplode(items).alias(pos_col, item_col))
            .withColumn(pos_col, (F.col(pos_col) + 1).cast("int")))
