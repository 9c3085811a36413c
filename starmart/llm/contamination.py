"""Find benchmark passages inside documents with a Wu-Manber search over words.

Words are runs of ASCII digits, ASCII letters (A-Z lower-cased) and all characters beyond ASCII.
Every run of ten words of a benchmark item is a search window; a shorter item is one window.
The search looks at the pair of words that ends the current window of the document: a shift
table says how far the window can move on, pairs that end some search window select a bucket by
their hash, and the words themselves are compared before an occurrence counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import NON_ALNUM, Words, blocks, mix, spread

WINDOW_WORDS = 10
# Search windows held by a task at a time; a larger benchmark is searched in several such parts.
WINDOWS_PER_PART = 500_000
_LANE = 512
_STEP = np.uint64(0x2545F4914F6CDD1D)


class WindowSearch:
    """Wu-Manber tables for search windows of one length.

    ``windows``: distinct texts of ``size`` words joined by single spaces; ``items``: for each,
    the indexes of the items that hold it.
    """

    def __init__(self, size: int, windows: list[bytes], items: list[list[int]]):
        self.size = size
        self.block = min(2, size)
        data = np.frombuffer(b"".join(windows), np.uint8)
        bounds = np.cumsum([0, *map(len, windows)])
        words = Words(data, bounds, NON_ALNUM).hashes.reshape(len(windows), size)
        keys = self._key(words, np.arange(self.block - 1, size))
        self.mask = np.uint64((1 << max(16, (4 * keys.size).bit_length())) - 1)
        self.shift = np.full(int(self.mask) + 1, size - self.block + 1, np.int32)
        for k in range(keys.shape[1]):
            at = keys[:, k] & self.mask
            self.shift[at] = np.minimum(self.shift[at], size - self.block - k)
        order = np.argsort(keys[:, -1], kind="stable")
        self.suffixes, self.words = keys[order, -1], words[order]
        self.windows = [windows[i] for i in order]
        self.item_counts = np.array([len(items[i]) for i in order], np.int64)
        self.item_starts = np.cumsum(self.item_counts) - self.item_counts
        self.items = np.array([x for i in order for x in items[i]], np.int64)

    def _key(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words that end at ``ends``."""
        key = words[..., ends]
        return mix(words[..., ends - 1] * _STEP + key) if self.block == 2 else key

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: (first word, index of the search window)."""
        n = words.counts()
        ends = words.first[:-1] + self.size - 1
        lanes = np.maximum(0, -(-(n - self.size + 1) // _LANE))
        at = np.repeat(ends, lanes) + _LANE * spread(np.zeros_like(lanes), lanes)
        stop = np.minimum(at + _LANE, np.repeat(words.first[1:], lanes))
        found = [np.zeros(0, np.int64)]
        while len(at):
            move = self.shift[self._key(words.hashes, at) & self.mask]
            found.append(at[move == 0])
            at = at + np.maximum(move, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(found)
        key = self._key(words.hashes, at)
        low = np.searchsorted(self.suffixes, key, "left")
        count = np.searchsorted(self.suffixes, key, "right") - low
        first, window = np.repeat(at, count) - self.size + 1, spread(low, count)
        for k in range(self.size):
            same = words.hashes[first + k] == self.words[window, k]
            first, window = first[same], window[same]
        text, starts, stops = words.data.tobytes(), words.starts, words.ends
        same = np.fromiter((b" ".join(text[starts[i]:stops[i]] for i in range(a, a + self.size)) == self.windows[w]
                            for a, w in zip(first.tolist(), window.tolist())), bool, len(first))
        return first[same], window[same]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, words in blocks(batch.column(1), NON_ALNUM):
            text, found, ids, sizes = words.data.tobytes(), [], [], []
            names = batch.column(0).slice(start, end - start).to_pylist()
            for name, a, b in zip(names, words.first[:-1].tolist(), words.first[1:].tolist()):
                parts = [text[words.starts[i]:words.ends[i]] for i in range(a, b)]
                for i in range(max(min(1, len(parts)), len(parts) - WINDOW_WORDS + 1)):
                    run = parts[i:i + WINDOW_WORDS]
                    found.append(b" ".join(run))
                    sizes.append(len(run))
                    ids.append(name)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(found, pa.binary()), pa.array(sizes, pa.int32())],
                ["item", "window", "size"])


def _search(search: Callable[[], WindowSearch], names: Callable[[], list[str]]):
    """A task function that adds the hits of one set of search windows to those found before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, items = search(), names()
        for batch in batches:
            for start, end, words in blocks(batch.column(1), NON_ALNUM):
                part = batch.slice(start, end - start)
                first, window = tables.find(words)
                edges = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + tables.size, -1)
                hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                doc = np.searchsorted(words.first, hit, "right") - 1
                hits = _lists(doc, hit - words.first[doc], len(part), pa.int32())
                count = tables.item_counts[window]
                owner = np.repeat(np.searchsorted(words.first, first, "right") - 1, count)
                pairs = np.unique(np.stack([owner, tables.items[spread(tables.item_starts[window], count)]], 1), axis=0)
                named = _lists(pairs[:, 0], [items[i] for i in pairs[:, 1]], len(part), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(words.counts()), _joined(part.column(3), hits),
                     _joined(part.column(4), named)], ["doc_id", "text", "n_words", "hits", "items"])
    return run


def _lists(owner: np.ndarray, values, n: int, kind: pa.DataType) -> pa.ListArray:
    bounds = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, kind))


def _joined(before: pa.ListArray, now: pa.ListArray) -> pa.ListArray:
    """Row by row, the values of both lists without repeats."""
    if len(before.flatten()) == 0:
        return now
    return pa.array([sorted({*a, *b}) for a, b in zip(before.to_pylist(), now.to_pylist())], now.type)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Returns per document: doc_id, n_words, n_hit (words inside any occurrence), n_items (items
    with an occurrence), items_sha256 (of their ids, sorted as strings and comma-joined),
    contaminated (n_hit > 0), and the lists behind them: hits (word positions from 0) and items.
    A null text has no words; an item without an id marks words but is not listed.
    """
    context = docs.sparkSession.sparkContext
    windows = (benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
               .mapInArrow(_item_windows, "item string, window binary, size int")
               .groupBy("size", "window").agg(F.array_sort(F.collect_set("item")).alias("items")))
    sizes = {r["size"]: r["n"] for r in windows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for size in sorted(sizes) or [WINDOW_WORDS]:
        parts = -(-sizes.get(size, 0) // WINDOWS_PER_PART) or 1
        for part in range(parts):
            rows = windows.where((F.col("size") == size) & (F.pmod(F.xxhash64("window"), F.lit(parts)) == part)).collect()
            names = sorted({x for r in rows for x in r["items"]})
            index = {x: i for i, x in enumerate(names)}
            tables = context.broadcast(WindowSearch(size, [bytes(r["window"]) for r in rows],
                                                    [[index[x] for x in r["items"]] for r in rows]))
            listed = context.broadcast(names)
            found = found.mapInArrow(_search(lambda b=tables: b.value, lambda b=listed: b.value), schema)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), "hits", "items")
