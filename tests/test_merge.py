"""Newer-wins merges: the set-based fold against batch-by-batch application."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.merge import (batch_actions, fold_into_empty, insert_if_absent,
                                      merge_reduced, reduce_batches, upsert_keep_non_null,
                                      upsert_overwrite)

SCHEMA = "pcr_number string, last_modified int, incident_number string, val string, batch int, export_file string"
COLS = ["pcr_number", "last_modified", "incident_number", "val"]
KEYS = ["pcr_number"]


def sequential(rows):
    """Apply batches one by one, as a loop over the rule, to give the expected table and actions."""
    state, actions = {}, {}
    for b in sorted({r[4] for r in rows}):
        reps = {}
        for r in (r for r in rows if r[4] == b):
            rank = (r[1] is None, r[1] if r[1] is not None else 0, r[5])
            if r[0] not in reps or rank > reps[r[0]][0]:
                reps[r[0]] = (rank, r)
        for pcr, (_, r) in reps.items():
            if pcr not in state:
                state[pcr] = (r[0], r[1], r[2], r[3])
                actions[(pcr, b)] = "inserted"
            else:
                s = state[pcr]
                if s[1] is not None and r[1] is not None and r[1] > s[1]:
                    state[pcr] = (r[0], r[1], s[2], r[3])
                    actions[(pcr, b)] = "updated"
                else:
                    actions[(pcr, b)] = "unchanged"
    return state, actions


def random_rows(seed, n=40):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        pcr = f"P{rnd.randint(1, 6)}"
        version = rnd.choice([None, 1, 2, 3, 4, 5, 5])
        rows.append((pcr, version, f"INC{rnd.randint(1, 3)}", f"v{i}", rnd.randint(1, 6), f"f{i:03d}"))
    return rows


def as_set(df):
    return {tuple(r) for r in df.select(*COLS).collect()}


@pytest.mark.parametrize("seed", range(6))
def test_fold_equals_sequential_merges(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    reduced = reduce_batches(df, KEYS, "last_modified", "batch", COLS, [F.col("export_file")])
    folded = fold_into_empty(reduced, KEYS, "last_modified", COLS, ["incident_number"])
    expected, actions = sequential(rows)
    assert as_set(folded) == set(expected.values())
    got = {(r["pcr_number"], r["batch"]): r["_action"]
           for r in batch_actions(df, KEYS, "last_modified", "batch", COLS,
                                  [F.col("export_file")]).collect()}
    assert got == actions


@pytest.mark.parametrize("seed", range(3))
def test_batches_one_at_a_time_equal_all_at_once(spark, seed):
    rows = random_rows(100 + seed)
    df = spark.createDataFrame(rows, SCHEMA)
    state = spark.createDataFrame([], ", ".join(SCHEMA.split(", ")[:4]))
    for b in sorted({r[4] for r in rows}):
        part = df.where(F.col("batch") == b)
        reduced = reduce_batches(part, KEYS, "last_modified", "batch", COLS, [F.col("export_file")])
        state = merge_reduced(state, reduced, KEYS, "last_modified", COLS, ["incident_number"])
        state = spark.createDataFrame(state.drop("_action").collect(), state.drop("_action").schema)
    expected, _ = sequential(rows)
    assert as_set(state) == set(expected.values())
    # Replaying the last batch changes nothing.
    last = df.where(F.col("batch") == max(r[4] for r in rows))
    again = merge_reduced(state, reduce_batches(last, KEYS, "last_modified", "batch", COLS,
                                                [F.col("export_file")]),
                          KEYS, "last_modified", COLS, ["incident_number"])
    assert as_set(again) == set(expected.values())


@pytest.mark.parametrize("stored,batch,outcome", [
    (None, [1, 2], 2),
    (1, [2], 2),
    (2, [2], 2),
    (2, [1], 2),
    (None, [2, None], None),
    (1, [2, None], 1),
    ("null", [2], None),
    (1, [], 1),
])
def test_newer_wins_cases(spark, stored, batch, outcome):
    state_rows = [] if stored is None else [("P1", None if stored == "null" else stored, "INC-old", "old")]
    state = spark.createDataFrame(state_rows, "pcr_number string, last_modified int, incident_number string, val string")
    rows = [("P1", v, "INC-new", f"new{v}", 1, f"f{i}") for i, v in enumerate(batch)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = merge_reduced(state, reduce_batches(df, KEYS, "last_modified", "batch", COLS,
                                              [F.col("export_file")]),
                        KEYS, "last_modified", COLS, ["incident_number"]).collect()
    assert len(out) == 1
    assert out[0]["last_modified"] == outcome
    if stored is not None and stored != outcome:
        assert out[0]["incident_number"] == "INC-old"


def test_dimension_merges(spark):
    target = spark.createDataFrame([("H1", "Regional", "n1", 1)], "code string, name string, notes string, k int")
    batch = spark.createDataFrame([("H1", None), ("H2", "General")], "code string, name string")
    kept = {r["code"]: r["name"] for r in upsert_keep_non_null(target, batch, ["code"], ["name"]).collect()}
    assert kept == {"H1": "Regional", "H2": "General"}
    over = {r["code"]: (r["name"], r["notes"]) for r in
            upsert_overwrite(target, batch, ["code"], ["name"]).collect()}
    assert over == {"H1": (None, "n1"), "H2": ("General", None)}
    added = insert_if_absent(target, batch.withColumn("notes", F.lit("x")), ["code"])
    assert sorted((r["code"], r["name"]) for r in added.collect()) == [("H1", "Regional"), ("H2", "General")]
