"""Near-duplicate documents: SuperMinHash signatures, banding, checks on full sets, grouping.

A document is the set of its five-word shingles (A-Z lower-cased, words split at ASCII white
space). Two documents are linked when their sets have a Jaccard similarity of 0.75 or more.

* Equal sets collapse to one class first, so copies never meet each other again.
* SuperMinHash gives each class 128 ranks. Every shingle walks its own random permutation of
  the slots, and stops as soon as no slot of the document can still improve.
* 32 bands of 4 ranks find candidates: a pair at the threshold is missed once in 200,000.
* In each band bucket, all members are compared with the member that shares most bands with
  others, which is the text that near copies have in common. Only buckets that still span
  several groups afterwards are searched for further pairs, where two bounds keep the search
  small: shared sketch bits, and shingles that no other candidate has.
* Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import Workspace
from starmart.llm.words import SPACE, blocks, mix, windows

SHINGLE_WORDS = 5
MIN_PERCENT = 75
SLOTS = 128
BAND_ROWS = 4
SKETCH = ("s0", "s1", "s2", "s3")
# Of 128 two-bit ranks, pairs at the threshold differ in 24 on average; 46 is five deviations off.
MAX_SKETCH_DIFFERENCES = 46


def superminhash(values: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of many sets: ``values[bounds[i]:bounds[i + 1]]`` is set i.

    At level j, each element draws a fraction and the next slot of its own random permutation;
    the slot keeps the smallest level + fraction. A set is done when all its slots are filled
    by levels up to j, as later levels can't lower them. Empty sets keep the maximum everywhere.
    """
    n_sets = len(bounds) - 1
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    signature = np.full((n_sets, slots), top)
    flat = signature.reshape(-1)
    owner = np.repeat(np.arange(n_sets), np.diff(bounds))
    walk = None
    for level in range(slots):
        drawn = mix(values + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = level + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - level) >> np.uint64(32)).astype(np.int64)
        if walk is None:
            slot, first_pick = pick, pick
        else:
            rows = np.arange(len(values))
            slot = walk[rows, pick].astype(np.int64)
            walk[rows, pick] = walk[:, level]
        np.minimum.at(flat, owner * slots + slot, np.uint64(level << 32) | (drawn >> np.uint64(32)))
        open_sets = (signature >= np.uint64((level + 1) << 32)).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            values, owner, first_pick = values[going], owner[going], first_pick[going]
            walk = None if walk is None else walk[going]
        if walk is None:
            walk = np.broadcast_to(np.arange(slots, dtype=np.uint8), (len(values), slots)).copy()
            walk[np.arange(len(values)), first_pick] = 0
    return signature


def _distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each set's values and drop repeats."""
    values = values.copy()
    keep = np.ones(len(values), bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            part = values[a:b]
            part.sort()
            np.not_equal(part[1:], part[:-1], out=keep[a + 1:b])
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[bounds]


def _shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for start, end, words in blocks(column, SPACE):
        yield start, end, *_distinct(*windows(words, SHINGLE_WORDS))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, values, bounds in _shingle_sets(batch.column(1)):
            signature = superminhash(values, bounds)
            bands = signature.reshape(len(signature), -1, BAND_ROWS)
            keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
            for k in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + bands[:, :, k])
            two_bits = (mix(signature) & np.uint64(3)).reshape(len(signature), 4, 32)
            sketch = (two_bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)
            keys = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)),
                                            pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), pa.array(np.diff(bounds)),
                 pa.array(_sums(mix(values), bounds).view(np.int64)),
                 pa.array(_sums(mix(values ^ np.uint64(0x5851F42D4C957F2D)), bounds).view(np.int64)),
                 *(pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(4)), keys],
                ["doc_id", "n", "set_1", "set_2", *SKETCH, "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, values, bounds in _shingle_sets(batch.column(1)):
            sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), sets], ["id", "shingles"])


def _differences(a: str, b: str) -> str:
    parts = []
    for s in SKETCH:
        x = f"({a}.{s} ^ {b}.{s})"
        parts.append(f"bit_count(({x} | shiftrightunsigned({x}, 1)) & 6148914691236517205L)")
    return " + ".join(parts)


def _may_link(a: str, b: str) -> str:
    """Whether sizes and sketches allow the similarity."""
    return (f"100 * least({a}.n, {b}.n) >= {MIN_PERCENT} * greatest({a}.n, {b}.n) "
            f"AND {_differences(a, b)} <= {MAX_SKETCH_DIFFERENCES}")


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets are similar enough."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    together = F.size("set_a") + F.size("set_b") - common
    return pairs.where(100 * common >= MIN_PERCENT * together).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents and keep one of each group.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept
    (whether that is the document itself). A text without words is empty and linked with
    nothing. Rows that share an id count as one document. A row without an id is never linked:
    its component_id is null and it is kept.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = ", ".join(f"{s} long" for s in SKETCH)
    features = space.save(texts.mapInArrow(
        _features, f"doc_id long, n long, set_1 long, set_2 long, {sketch}, bands array<long>"), "features")

    usable = features.where("n > 0 AND doc_id IS NOT NULL")
    classes = space.save(
        usable.groupBy("set_1", "set_2")
              .agg(F.min(F.struct("doc_id", "n", *SKETCH, "bands")).alias("first"), F.count("*").alias("copies"))
              .select("set_1", "set_2", "copies", F.col("first.doc_id").alias("id"), "first.n",
                      *(f"first.{s}" for s in SKETCH), "first.bands"), "classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = space.save(banded.join(shared, "band"), "shared-bands")
    central = shared.groupBy("id").agg(F.sum("size").alias("company"))
    members = space.save(shared.select("id", "band").join(
        classes.select("id", "n", *SKETCH).join(central, "id"), "id"), "members")
    sets = space.save(texts.join(central.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                      .mapInArrow(_sets, "id long, shingles array<long>"), "sets")

    hubs = members.groupBy("band").agg(
        F.max(F.struct("company", (-F.col("id")).alias("order"), "id", "n", *SKETCH)).alias("hub"))
    hubs = hubs.select("band", "hub.id", "hub.n", *(f"hub.{s}" for s in SKETCH))
    stars = (members.alias("x").join(hubs.alias("y"), F.expr(f"x.band = y.band AND x.id <> y.id AND {_may_link('x', 'y')}"))
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    links = space.save(_confirm(stars, sets), "star-links")
    grouped = connected_components(space, links, "stars")

    more = space.save(_links_across(space, members, classes, grouped, sets), "more-links")
    grouped = connected_components(space, links.union(more), "all")

    named = (classes.where("copies > 1").select("set_1", "set_2", "id")
             .union(classes.where("copies = 1").join(grouped, F.col("id") == F.col("node"), "left_semi")
                    .select("set_1", "set_2", "id"))
             .join(grouped, F.col("id") == F.col("node"), "left")
             .select("set_1", "set_2", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (features.select("doc_id", "n", "set_1", "set_2").join(named, ["set_1", "set_2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def _links_across(space: Workspace, members: DataFrame, classes: DataFrame, grouped: DataFrame,
                  sets: DataFrame) -> DataFrame:
    """Links between documents in one band bucket but in different groups.

    A document with many shingles found in no other candidate can't be similar to any; this
    bound rules out most pairs of independently edited copies. The others are compared on their
    full sets inside the join, once and not in every bucket they share, so only links come out.
    """
    now = members.join(grouped, F.col("id") == F.col("node"), "left").select(
        *members.columns, F.coalesce("component", "id").alias("group"))
    now = space.save(now, "members-grouped")
    split = now.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    now = space.save(now.join(split.select("band"), "band"), "members-split")
    private = (sets.join(now.select("id").distinct(), "id", "left_semi")
               .select("id", F.explode("shingles").alias("shingle"))
               .groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("found")).where("found = 1")
               .groupBy("id").agg(F.count("*").alias("private")))
    now = space.save(now.join(private, "id", "left").withColumn(
        "open", F.col("n") - F.coalesce("private", F.lit(0))).drop("private")
        .where(f"100 * open >= {MIN_PERCENT} * n")
        .join(classes.select("id", "bands"), "id").join(sets, "id"), "members-open")
    overlap = "least(x.open, y.open)"
    possible = f"100 * {overlap} >= {MIN_PERCENT} * (x.n + y.n - {overlap})"
    return (now.alias("x").join(now.alias("y"), F.expr(
        f"x.band = y.band AND x.group < y.group AND {possible} AND {_may_link('x', 'y')} "
        "AND x.band = array_min(array_intersect(x.bands, y.bands)) "
        f"AND {100 + MIN_PERCENT} * size(array_intersect(x.shingles, y.shingles)) >= {MIN_PERCENT} * (x.n + y.n)"))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
