"""Merges of a batch into a stored table, as joins that compute the next table.

None of these deletes. Each is a pure function (current table, batch) ->
next table, so replaying a batch gives the same table again.

Newer-wins merges of many ordered batches do not loop over batches. A
sequence of merges collapses per key to two rows, computed with two
partial aggregations (see ``reduce_batches``); ``merge_reduced`` then applies
them to the stored table in one join. Applying batches one at a time,
in groups, or all at once gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_action"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add batch rows whose key is absent; existing rows stay exactly as they are."""
    new = batch.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def _full_outer(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    t = target.withColumn("__in_target", F.lit(True))
    b = batch.withColumn("__in_batch", F.lit(True))
    t = t.select(*[F.col(c).alias(c if c in keys else f"t__{c}") for c in t.columns])
    b = b.select(*[F.col(c).alias(c if c in keys else f"b__{c}") for c in b.columns])
    return t.join(b, list(keys), "full_outer")


def upsert_overwrite(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     cols: Sequence[str]) -> DataFrame:
    """Overwrite ``cols`` of matched rows with the batch's values (NULLs included) and add new rows.

    Columns of ``target`` not listed (a surrogate key, curated notes) keep their
    stored values; new rows get NULL there.
    """
    j = _full_outer(target, batch, keys)
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.when(F.col("b____in_batch"), F.col(f"b__{c}"))
                       .otherwise(F.col(f"t__{c}")).alias(c))
        else:
            out.append(F.col(f"t__{c}").alias(c))
    return j.select(*out)


def upsert_keep_non_null(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                         cols: Sequence[str]) -> DataFrame:
    """Like ``upsert_overwrite`` but a NULL batch value keeps the stored value."""
    j = _full_outer(target, batch, keys)
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.coalesce(F.col(f"b__{c}"), F.col(f"t__{c}")).alias(c))
        else:
            out.append(F.col(f"t__{c}").alias(c))
    return j.select(*out)


def batch_ordinal(batch: Column, dtype: str) -> Column:
    """A number that orders batches, from a timestamp_ntz, timestamp or numeric batch id."""
    if dtype == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), batch)
    if dtype == "timestamp":
        return F.unix_micros(batch)
    return batch.cast("bigint")


def batch_representatives(rows: DataFrame, keys: Sequence[str], version: str, batch: str,
                          row_cols: Sequence[str], tiebreak: Sequence[Column] = ()) -> DataFrame:
    """One row per (key, batch): the batch's candidate for that key.

    The candidate has the greatest version, a NULL version ranking above
    every value; ``tiebreak`` expressions (greater wins) settle ties. Output:
    keys, ``batch``, ``rep`` (struct of ``row_cols``), ``rep_version``.
    """
    rank = F.struct(F.col(version).isNull(), F.col(version), *tiebreak)
    rep = F.struct(*[F.col(c) for c in row_cols])
    return (rows.groupBy(*keys, batch)
            .agg(F.max_by(rep, rank).alias("rep"))
            .withColumn("rep_version", F.col(f"rep.{version}")))


def reduce_batches(rows: DataFrame, keys: Sequence[str], version: str, batch: str,
                   row_cols: Sequence[str], tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Collapse ordered batches into what a sequence of newer-wins merges needs per key.

    Output per key: ``first``, the candidate of the earliest batch (it is what an
    insert stores), and ``best``, among batches whose candidate has a version,
    the candidate with the greatest version, the earliest batch winning ties
    (NULL when no batch has a versioned candidate). Both steps are partial
    aggregations, so a key present in many rows is combined before the shuffle.
    """
    dtype = dict(rows.dtypes)[batch]
    reps = batch_representatives(rows, keys, version, batch, row_cols, tiebreak)
    order = batch_ordinal(F.col(batch), dtype)
    best_rank = F.when(F.col("rep_version").isNotNull(), F.struct(F.col("rep_version"), -order))
    return reps.groupBy(*keys).agg(
        F.max_by(F.col("rep"), -order).alias("first"),
        F.max_by(F.col("rep"), best_rank).alias("best"))


def fold_into_empty(reduced: DataFrame, keys: Sequence[str], version: str,
                    row_cols: Sequence[str], insert_only: Sequence[str] = ()) -> DataFrame:
    """The table a sequence of newer-wins merges builds from nothing.

    The earliest batch inserts its candidate. A NULL version then blocks every
    later update; otherwise the best candidate wins, and ``insert_only``
    columns keep the inserted values.
    """
    first_null = F.col(f"first.{version}").isNull()
    out = []
    for c in row_cols:
        if c in keys:
            out.append(F.col(c))
        elif c in insert_only:
            out.append(F.col(f"first.{c}").alias(c))
        else:
            out.append(F.when(first_null, F.col(f"first.{c}"))
                       .otherwise(F.col(f"best.{c}")).alias(c))
    return reduced.select(*out)


def merge_reduced(state: DataFrame, reduced: DataFrame, keys: Sequence[str], version: str,
                  row_cols: Sequence[str], insert_only: Sequence[str] = ()) -> DataFrame:
    """Apply reduced batches to a stored table; adds ``_action`` per row.

    A new key is inserted as ``fold_into_empty`` would. A stored row is replaced
    only when both versions are present and the best candidate's is strictly
    greater; ``insert_only`` columns keep their stored values. ``_action`` is
    'inserted', 'updated', 'unchanged' (key in the batch, row kept) or NULL
    (key not in the batch).
    """
    s = state.select(*[F.col(c).alias(c if c in keys else f"s__{c}") for c in row_cols])
    s = s.withColumn("__stored", F.lit(True))
    r = reduced.withColumn("__batch", F.lit(True))
    j = s.join(r, list(keys), "full_outer")
    stored = F.col("__stored").isNotNull()
    in_batch = F.col("__batch").isNotNull()
    best_v = F.col(f"best.{version}")
    stored_v = F.col(f"s__{version}")
    replace = stored & stored_v.isNotNull() & best_v.isNotNull() & (best_v > stored_v)
    first_null = F.col(f"first.{version}").isNull()
    out = []
    for c in row_cols:
        if c in keys:
            out.append(F.col(c))
            continue
        new_c = F.col(f"first.{c}") if c in insert_only else \
            F.when(first_null, F.col(f"first.{c}")).otherwise(F.col(f"best.{c}"))
        upd_c = F.col(f"s__{c}") if c in insert_only else F.col(f"best.{c}")
        out.append(F.when(~stored, new_c).when(replace, upd_c)
                   .otherwise(F.col(f"s__{c}")).alias(c))
    action = (F.when(~stored, F.lit("inserted")).when(replace, F.lit("updated"))
              .when(in_batch, F.lit("unchanged")))
    return j.select(*out, action.alias(ACTION))


def changed_rows(stored: DataFrame | None, reduced: DataFrame, keys: Sequence[str], version: str,
                 row_cols: Sequence[str], insert_only: Sequence[str] = ()) -> DataFrame:
    """The rows that a newer-wins merge inserts or replaces, by the rules of ``merge_reduced``.

    Only these come out: keys and ``row_cols`` as they are after the merge, ``_action`` ('inserted'
    or 'updated') and ``old``, the stored row (a struct; NULL for new keys, absent without ``stored``).
    A batch without ``first`` is a single one, of which ``best`` is inserted too.
    The stored table is on the outer side of no join, so a small batch is broadcast to it; the
    changed rows are checkpointed, so later steps start from them alone.
    """
    keys = list(keys)
    first = "first" if "first" in reduced.columns else "best"
    first_null = F.col(f"{first}.{version}").isNull()
    inserted = F.lit(True)
    rows = reduced
    if stored is not None:
        best, old = F.col(f"best.{version}"), F.col(f"old.{version}")
        matched = reduced.select(*keys).join(stored.select(*keys, F.struct("*").alias("old")), keys)
        found = reduced.join(matched, keys, "left").where(F.col("old").isNull() | F.coalesce(best > old, F.lit(False)))
        rows = found.checkpoint()
        inserted = F.col("old").isNull()
    out = []
    for c in row_cols:
        if c in keys:
            continue
        new = F.col(f"{first}.{c}") if c in insert_only else F.when(
            first_null, F.col(f"{first}.{c}")).otherwise(F.col(f"best.{c}"))
        if stored is not None:
            new = F.when(inserted, new).otherwise(F.col(f"old.{c}" if c in insert_only else f"best.{c}"))
        out.append(new.alias(c))
    action = F.when(inserted, "inserted").otherwise("updated").alias(ACTION)
    return rows.select(*keys, *out, action, *(["old"] if stored is not None else []))


def batch_actions(rows: DataFrame, keys: Sequence[str], version: str, batch: str,
                  row_cols: Sequence[str], tiebreak: Sequence[Column] = (),
                  keep_row: bool = False) -> DataFrame:
    """What each batch did to each key when ordered batches are merged newer-wins.

    One row per (key, batch) with ``_action`` 'inserted', 'updated' or
    'unchanged', and with ``keep_row`` the batch's candidate as ``rep``. The window runs over batch candidates, so a key holds at most
    one row per batch however many rows it has.
    """
    from pyspark.sql import Window

    reps = batch_representatives(rows, keys, version, batch, row_cols, tiebreak)
    w = Window.partitionBy(*keys).orderBy(F.col(batch).asc())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_first = F.row_number().over(w) == 1
    first_null = F.first(F.col("rep_version").isNull()).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev_max = F.max("rep_version").over(before)
    v = F.col("rep_version")
    action = (F.when(is_first, F.lit("inserted"))
              .when(~first_null & v.isNotNull() & (v > prev_max), F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    return reps.select(*keys, batch, action.alias(ACTION), *(["rep"] if keep_row else []))
