"""Near-duplicate embeddings: an epsilon grid order join on cosine similarity.

Two vectors of one label are linked when their cosine is at least a threshold. For vectors of
length one that is a distance of at most epsilon, and projections never lengthen a distance.

* Equal vectors of a label are one class, so copies never meet each other.
* Classes are sorted by the grid cells (epsilon wide) of their leading principal components, and
  the sequence is cut into blocks that know the range of their components.
* The sequence is joined with itself from the top down: a pair of intervals splits into pairs of
  shorter ones, and pairs whose ranges lie further apart than epsilon are dropped with all they hold.
* Remaining pairs of blocks compare all their vectors in double precision. They return a count of
  links per vector and as few links as connect the same vectors, never all pairs.

The principal components come from at most ``SAMPLE`` vectors; they decide only how much is
skipped, never which links are found. Vectors that are null, empty or zero, or hold null or
non-finite numbers, and rows without label or id link with nothing. Vectors of different lengths
are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import Workspace

LEAST_COSINE = 0.98
SAMPLE = 4_096
COMPONENTS = 8
BLOCK_VECTORS = 2_048
# Intervals into which an interval of the next higher level splits.
FANOUT = 8
_ROWS = 512

_GROUP = ["label", "size"]
_CLASS = "h1 long, h2 long, first_id long, copies long, label {label}, size int, vector array<double>"
_BLOCKS = ("label {label}, size int, task int, turn int, low array<double>, high array<double>, "
           "h1 binary, h2 binary, first_id binary, copies binary, vectors binary")
_LINKED = "h1 long, h2 long, n_links long, a long, b long"


def _usable() -> Column:
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    return (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(v) > 0) & ~bad
            & F.exists(v, lambda x: x != 0))


def _with_class(vectors: DataFrame) -> DataFrame:
    """Add two hashes that tell classes of equal vectors apart; NULL for vectors that link with nothing."""
    usable = F.coalesce(_usable(), F.lit(False))
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding",
        F.when(usable, F.xxhash64("label", "embedding")).alias("h1"),
        F.when(usable, F.xxhash64("embedding", "label", F.lit(1))).alias("h2"))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the first division keeps squares of huge numbers finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def principal_axes(vectors: np.ndarray, count: int = COMPONENTS) -> np.ndarray:
    """Orthogonal directions of greatest variance, as columns."""
    _, axes = np.linalg.eigh(np.cov(unit_rows(vectors).T).reshape(vectors.shape[1], -1))
    return axes[:, ::-1][:, :count]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, size)


def _project(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading components; vectors of another length than the sample's have none and are never skipped."""
    if vectors.shape[1] != len(axes):
        return np.zeros((len(vectors), axes.shape[1]))
    return unit_rows(vectors) @ axes


def _add_cells(axes: np.ndarray, epsilon: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cells = np.zeros((batch.num_rows, axes.shape[1]), np.int32)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                found = _project(_matrix(batch.column("vector").take(pa.array(at)), size), axes)
                cells[at] = np.floor(found / epsilon)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(cells.reshape(-1)), axes.shape[1])
            yield batch.append_column("cells", lists.cast(pa.list_(pa.int32())))
    return run


def _cut_blocks(axes: np.ndarray, block_vectors: int):
    """Cut a task's sorted classes into blocks of one label and vector length."""
    def block(rows: pa.Table, task: int, turn: int) -> pa.RecordBatch:
        size = rows["size"][0].as_py()
        vectors = _matrix(rows["vector"].combine_chunks(), size)
        found = _project(vectors, axes)
        columns = {"label": rows["label"][:1], "size": [size], "task": [task], "turn": [turn],
                   "low": [found.min(axis=0)], "high": [found.max(axis=0)]}
        columns |= {name: [rows[name].to_numpy().astype(np.int64).tobytes()] for name in ("h1", "h2", "first_id", "copies")}
        columns["vectors"] = [vectors.tobytes()]
        return pa.table(columns).cast(pa.schema(
            [("label", rows.schema.field("label").type), ("size", pa.int32()), ("task", pa.int32()), ("turn", pa.int32()),
             ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]
            + [(name, pa.binary()) for name in ("h1", "h2", "first_id", "copies", "vectors")])).to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, turn, held, group = TaskContext.get().partitionId(), 0, [], None
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("size").to_pylist()))
            start = 0
            for i in range(1, len(keys) + 1):
                if i < len(keys) and keys[i] == keys[start] and i - start < block_vectors:
                    continue
                part = batch.slice(start, i - start)
                if held and (group != keys[start] or sum(map(len, held)) + len(part) > block_vectors):
                    yield block(pa.Table.from_batches(held), task, turn)
                    held, turn = [], turn + 1
                held.append(part)
                group, start = keys[start], i
        if held:
            yield block(pa.Table.from_batches(held), task, turn)
    return run


def _near(a: str, b: str, epsilon: float) -> Column:
    """Whether the ranges of two intervals come within epsilon of each other."""
    gap = f"greatest(0D, {a}.low[i] - {b}.high[i], {b}.low[i] - {a}.high[i])"
    return F.expr(f"aggregate(sequence(0, size({a}.low) - 1), 0D, (s, i) -> s + {gap} * {gap}) <= {epsilon ** 2 + 1e-9}")


def _interval_pairs(space: Workspace, blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a, b) of block numbers, a <= b, that may hold vectors within epsilon."""
    levels = [blocks.select(*_GROUP, F.col("number").alias("n"), "low", "high")]
    top = blocks.agg(F.max("number")).first()[0] or 0
    while top:
        top //= FANOUT
        ranges = [F.array(*[f(F.col(c)[i]) for i in range(COMPONENTS)]).alias(c) for c, f in (("low", F.min), ("high", F.max))]
        levels.append(levels[-1].groupBy(*_GROUP, F.floor(F.col("n") / FANOUT).alias("n")).agg(*ranges))
    pairs = levels[-1].select(*_GROUP, F.col("n").alias("a"), F.col("n").alias("b"))
    for k, level in enumerate(reversed(levels[:-1])):
        halves = level.select(*_GROUP, F.floor(F.col("n") / FANOUT).alias("up"), F.struct("n", "low", "high").alias("x"))
        left = halves.withColumnsRenamed({"up": "a", "x": "left"})
        right = halves.withColumnsRenamed({"up": "b", "x": "right"})
        found = (pairs.join(left, [*_GROUP, "a"]).join(right, [*_GROUP, "b"])
                 .where("left.n <= right.n").where(_near("left", "right", epsilon)))
        pairs = space.save(found.select(*_GROUP, F.col("left.n").alias("a"), F.col("right.n").alias("b")), f"pairs-{k}")
    return pairs.select("a", "b")


def _spanning(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of rows and columns that true cells of a matrix connect."""
    n, m = near.shape
    rows, columns = np.arange(n), np.full(m, n)
    while True:
        low = np.where(near, rows[:, None], n).min(axis=0, initial=n)
        columns = np.minimum(columns, low)
        better = np.minimum(rows, np.where(near, columns[None, :], n).min(axis=1, initial=n))
        if np.array_equal(better, rows):
            return rows, columns
        rows = better


def _compare(least: float):
    """Compare all vectors of each pair of blocks."""
    def load(row: dict, side: str) -> tuple[np.ndarray, ...]:
        ids = [np.frombuffer(row[f"{side}_{name}"], np.int64) for name in ("h1", "h2", "first_id", "copies")]
        return unit_rows(np.frombuffer(row[f"{side}_vectors"], np.float64).reshape(-1, row["size"])), *ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                left = load(row, "a")
                same = row["a"] == row["b"]
                right = left if same else load(row, "b")
                counts = np.zeros(len(right[0]), np.int64)
                for start in range(0, len(left[0]), _ROWS):
                    near = left[0][start:start + _ROWS] @ right[0].T >= least
                    if same:
                        near[np.arange(len(near)), np.arange(start, start + len(near))] = False
                    some_rows, some_columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                    if len(some_rows) == 0:
                        continue
                    near = near[np.ix_(some_rows, some_columns)]
                    counts[some_columns] += near.T @ left[4][start + some_rows]
                    rows, columns = _spanning(near)
                    mine, first = start + some_rows, left[3][start + some_rows]
                    yield _linked(left, mine, 0 * mine if same else near @ right[4][some_columns], first, first[rows])
                    yield _linked(right, some_columns, 0 * some_columns, right[3][some_columns], first[columns])
                at = np.flatnonzero(counts)
                yield _linked(right, at, counts[at], right[3][at], right[3][at])
    return run


def _linked(side: tuple[np.ndarray, ...], at: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (side[1][at], side[2][at], counts, a, b)],
                                      ["h1", "h2", "n_links", "a", "b"])


def similar_vectors(vectors: DataFrame, least: float = LEAST_COSINE, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of equal label with a cosine of ``least`` or more.

    One row per input row: vec_id; n_links, the other rows it is linked with; component_id, the
    smallest vec_id that links lead to, itself included; kept, whether that is its own.
    """
    space, label = Workspace(vectors.sparkSession, "embeddings"), vectors.schema["label"].dataType.simpleString()
    epsilon = math.sqrt(max(0.0, 2 - 2 * least))
    keyed = _with_class(vectors)
    classes = space.save(keyed.where("h1 IS NOT NULL").groupBy("label", "embedding", "h1", "h2").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).select(
        "h1", "h2", "first_id", "copies", "label", F.size("embedding").alias("size"),
        F.col("embedding").cast("array<double>").alias("vector")), "classes")

    sample = [r["vector"] for r in classes.orderBy("h1").limit(SAMPLE).select("vector").collect()]
    size = max(map(len, sample), key=[len(v) for v in sample].count) if sample else 1
    sample = np.array([v for v in sample if len(v) == size] or [[1.0]])
    axes = np.zeros((size, COMPONENTS))
    if len(sample) > 1:
        found = principal_axes(sample)
        axes[:, :found.shape[1]] = found

    cells = classes.mapInArrow(_add_cells(axes, epsilon), _CLASS.format(label=label) + ", cells array<int>")
    ordered = cells.repartitionByRange("label", "size", "cells", "h1").sortWithinPartitions("label", "size", "cells", "h1")
    blocks = space.save(ordered.mapInArrow(_cut_blocks(axes, block_vectors), _BLOCKS.format(label=label)), "blocks")
    # Number the blocks along the whole sequence; there is one row per task to sum over.
    tasks = {r["task"]: r["n"] for r in blocks.groupBy("task").agg(F.count(F.lit(1)).alias("n")).collect()}
    before = np.cumsum([0, *(tasks.get(t, 0) for t in range(max(tasks, default=0)))]).tolist()
    starts = vectors.sparkSession.createDataFrame(list(enumerate(before)), "task int, before long")
    blocks = blocks.join(starts, "task").withColumn("number", F.col("before") + F.col("turn"))

    pairs = _interval_pairs(space, blocks, epsilon)
    payload = ["h1", "h2", "first_id", "copies", "vectors"]
    left = blocks.select("size", F.col("number").alias("a"), *[F.col(c).alias(f"a_{c}") for c in payload])
    right = blocks.select(F.col("number").alias("b"), *[F.col(c).alias(f"b_{c}") for c in payload])
    linked = space.save(pairs.join(left, "a").join(right, "b").mapInArrow(_compare(least), _LINKED), "linked")
    sums = linked.groupBy("h1", "h2").agg(F.sum("n_links").alias("n"))
    groups = connected_components(space, linked.select("a", "b"), "groups").withColumnRenamed("node", "first_id")
    found = (classes.select("h1", "h2", "first_id", "copies").join(sums, ["h1", "h2"], "left").join(groups, "first_id", "left")
             .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "h1", "h2").join(found, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
