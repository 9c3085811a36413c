"""Declared constraints as validation jobs.

A constraint counts the rows it examined and the rows that break it, and can
list the latter. Row-level rules of one table (missing values, domains,
normal forms) are counted together in one pass. Keys and references are
grouped by value before anything else happens, so a value that fills much
of the table is combined before it is shuffled or joined. A load refuses to
publish while any count of violations is above zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Constraint:
    """``name`` is 'check:table.column'. ``broken`` is a row-level rule; other checks bring ``counts``."""

    name: str
    table: DataFrame
    violations: DataFrame
    broken: Column | None = None
    counts: DataFrame | None = None


def row_rule(name: str, df: DataFrame, broken: Column) -> Constraint:
    """A rule on single rows; ``broken`` is true for a violating row (NULL passes)."""
    return Constraint(name, df, df.where(broken), broken=broken)


def missing(col: str) -> Column:
    return F.col(col).isNull()


def outside(col: str, allowed: Sequence[str]) -> Column:
    """True for values not in ``allowed``; NULL passes."""
    return ~F.col(col).isin(*allowed)


def unique(name: str, df: DataFrame, keys: Sequence[str], few: str | None = None) -> Constraint:
    """No two rows share a key without NULLs; each of the rows that do is a violation.

    ``few`` names a key column of few different whole numbers, such as a dimension key. Rows are
    then looked at by the other columns first, with a bit for each of its values, and are grouped by
    the whole key only if somewhere there are fewer bits than rows.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    repeated = complete & (F.col("__n") > 1)
    counts = _weighted(sizes, repeated)
    if few:
        bit = F.expr(f"shiftleft(1L, CAST(pmod({few}, 64) AS INT))")
        seen = df.groupBy(*[k for k in keys if k != few]).agg(F.count(few).alias("__n"), F.bit_or(bit).alias("__bits"))
        doubtful = seen.where(F.col("__n") > F.bit_count("__bits")).select(F.count(F.lit(1)) > 0).scalar()
        sizes_in_doubt = df.where(doubtful).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
        counts = _weighted(sizes_in_doubt, repeated).withColumn("n_checked", df.select(F.count(F.lit(1))).scalar())
    return Constraint(name, df, df.join(sizes.where(repeated).drop("__n"), list(keys), "left_semi"), counts=counts)


def references(name: str, df: DataFrame, col: str, parent: DataFrame, key: str) -> Constraint:
    """Every non-NULL ``col`` is a ``key`` of ``parent``."""
    known = parent.select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
    sizes = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    found = sizes.join(known.withColumn("__found", F.lit(True)), col, "left")
    return Constraint(name, df, df.where(F.col(col).isNotNull()).join(known, col, "left_anti"),
                      counts=_weighted(found, F.col(col).isNotNull() & F.col("__found").isNull()))


def _weighted(sizes: DataFrame, broken: Column) -> DataFrame:
    """(n_checked, n_violations) from group sizes ``__n``."""
    return sizes.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("n_checked"),
                     F.coalesce(F.sum(F.when(broken, F.col("__n"))), F.lit(0)).alias("n_violations"))


def summarize(constraints: Sequence[Constraint]) -> DataFrame:
    """One row per constraint: constraint_name, n_checked, n_violations."""
    parts = [c.counts.select(F.lit(c.name).alias("constraint_name"), "n_checked", "n_violations")
             for c in constraints if c.counts is not None]
    by_table: dict[int, list[Constraint]] = {}
    for c in constraints:
        if c.broken is not None:
            by_table.setdefault(id(c.table), []).append(c)
    for rules in by_table.values():
        counted = rules[0].table.agg(F.count(F.lit(1)).alias("n"),
                                     *[F.count_if(c.broken).alias(f"v{i}") for i, c in enumerate(rules)])
        parts.append(counted.select(F.inline(F.array(*[
            F.struct(F.lit(c.name).alias("constraint_name"), F.col("n").alias("n_checked"),
                     F.col(f"v{i}").alias("n_violations")) for i, c in enumerate(rules)]))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
