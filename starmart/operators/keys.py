"""Stable surrogate keys for dimension members.

A member keeps its key forever. New members get keys above the current
maximum, numbered in a caller-given order (for example, first appearance),
so a key is never reused. Only the new members pass through the numbering
window, and they are a small set (distinct codes, not rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_surrogate_keys(dim: DataFrame, members: DataFrame, natural_keys: Sequence[str],
                          key_col: str, order: Sequence[Column] | None = None) -> DataFrame:
    """Give each member of ``members`` absent from ``dim`` a new key; return only the new rows.

    ``members`` must be unique on ``natural_keys``. Keys start after the
    largest key in ``dim`` (or at 1) and follow ``order`` (natural key order by
    default).
    """
    new = members.join(dim.select(*natural_keys), list(natural_keys), "left_anti")
    base = dim.select(F.coalesce(F.max(key_col), F.lit(0)).cast("bigint")).scalar()
    w = Window.orderBy(*(order or [F.col(k).asc_nulls_first() for k in natural_keys]))
    return new.withColumn(key_col, (F.row_number().over(w) + base).cast("bigint"))


def extend_dimension(dim: DataFrame, members: DataFrame, natural_keys: Sequence[str],
                     key_col: str, order: Sequence[Column] | None = None) -> DataFrame:
    """``dim`` plus keyed rows for the members it lacks (existing rows untouched)."""
    new = assign_surrogate_keys(dim, members, natural_keys, key_col, order)
    return dim.unionByName(new, allowMissingColumns=True)
