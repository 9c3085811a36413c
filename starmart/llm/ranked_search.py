"""Ranked full-text search: the best documents for each query, by Block-Max MaxScore.

``build_index`` cuts the documents into shards. A shard keeps, for every term, its postings
(document number and number of occurrences) in compressed blocks, and for each block the most
occurrences and the fewest terms of any of its documents. From these two follows an upper bound of
a block's scores for whatever the statistics of the whole collection turn out to be.

A search works on one shard at a time. Lists are scored in order of their highest possible score.
Once the lists left over can't lift a new document among the best, they are no longer essential:
only documents found so far remain candidates, and the bounds of the blocks they fall in reject
most of them before a block is decompressed. The best of all shards are merged at the end.

Terms are runs of ASCII digits, ASCII letters (A-Z lower-cased) and all characters beyond ASCII.
Scores are whole numbers: a saturating share of a term's occurrences, less for long documents,
times a weight that falls with the number of documents that hold the term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import Workspace
from starmart.llm.words import NON_ALNUM, Words, blocks, spread

BEST = 20
BLOCK_POSTINGS = 128
SHARD_BYTES = 16_000_000
# Queries searched in one pass over the index; more are searched in several passes.
QUERIES_PER_PASS = 5_000

_INDEX = ("n_documents long, n_terms long, terms binary, holders binary, first_block binary, last_document binary, "
          "most binary, fewest binary, block_end binary, postings binary, lengths binary, doc_ids array<long>")
_STATISTICS = "n_documents long, n_terms long, term long, holders long"
_HITS = "query int, doc_id long, score long"


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write numbers in as many 7-bit groups as they need; returns the bytes and each number's size."""
    sizes = 1 + sum((values >= 1 << (7 * k)).astype(np.int64) for k in range(1, 5))
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for k in range(int(sizes.max(initial=0))):
        more = sizes > k
        out[starts[more] + k] = ((values[more] >> (7 * k)) & 127) | np.where(sizes[more] > k + 1, 128, 0)
    return out, sizes


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack_numbers`` wrote."""
    ends = np.flatnonzero(data < 128)
    sizes = np.diff(ends, prepend=-1)
    place = spread(np.zeros(len(ends), np.int64), sizes)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), ends - sizes + 1) if len(ends) else ends


def _postings(words: Words) -> tuple[np.ndarray, ...]:
    """Distinct (term, document) pairs in this order, with their occurrences."""
    documents = np.repeat(np.arange(len(words.first) - 1), words.counts())
    order = np.argsort(words.hashes, kind="stable")
    terms, documents = words.hashes[order], documents[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (documents[1:] != documents[:-1])
    at = np.flatnonzero(new)
    return terms[at], documents[at], np.diff(np.append(at, len(terms)))


def _shard(parts: list[tuple[np.ndarray, ...]], lengths: np.ndarray, doc_ids: pa.Array) -> pa.RecordBatch:
    """One index row from the postings of consecutive runs of documents."""
    terms, documents, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(terms, kind="stable")
    terms, documents, counts = terms[order], documents[order], counts[order]
    new = np.ones(len(terms), bool)
    new[1:] = terms[1:] != terms[:-1]
    lists = np.flatnonzero(new)
    holders = np.diff(np.append(lists, len(terms)))
    starts = new | (spread(np.zeros(len(lists), np.int64), holders) % BLOCK_POSTINGS == 0)
    block = np.flatnonzero(starts)
    gaps = np.where(starts, documents, np.diff(documents, prepend=0))
    data, sizes = pack_numbers(np.column_stack([gaps, counts]).reshape(-1))
    ends = np.append(block[1:], len(terms))
    n = 0 if len(block) == 0 else 1
    columns = {
        "terms": terms[lists], "holders": holders.astype(np.int32),
        "first_block": np.append(np.searchsorted(block, lists), len(block)).astype(np.int32),
        "last_document": documents[ends - 1].astype(np.int32),
        "most": np.maximum.reduceat(counts, block).astype(np.int32) if n else block,
        "fewest": np.minimum.reduceat(lengths[documents], block).astype(np.int32) if n else block,
        "block_end": np.cumsum(sizes)[2 * ends - 1].astype(np.int64) if n else block, "postings": data,
        "lengths": lengths.astype(np.int32)}
    return pa.RecordBatch.from_pydict(
        {"n_documents": pa.array([int((lengths > 0).sum())], pa.int64()), "n_terms": pa.array([int(lengths.sum())], pa.int64())}
        | {name: pa.array([v.tobytes()], pa.binary()) for name, v in columns.items()}
        | {"doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(pa.int64()))})


def _index(shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, lengths, first, size = [], [], 0, 0
            for start, end, words in blocks(batch.column(1), NON_ALNUM):
                terms, documents, counts = _postings(words)
                parts.append((terms, documents + start - first, counts))
                lengths.append(words.counts())
                size += len(words.data)
                if size >= shard_bytes or end == batch.num_rows:
                    yield _shard(parts, np.concatenate(lengths), batch.column(0).slice(first, end - first))
                    parts, lengths, first, size = [], [], end, 0
    return run


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The search index of (doc_id, text): one row per shard of about ``shard_bytes`` of text."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index(shard_bytes), _INDEX)


def _array(row: dict, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(row[name], kind)


def _statistics(vocabulary: np.ndarray):
    """Per shard: its documents and terms, and how many documents hold each searched term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                terms = _array(row, "terms", np.uint64)
                found, mine, theirs = np.intersect1d(vocabulary, terms, assume_unique=True, return_indices=True)
                holders = _array(row, "holders", np.int32)[theirs]
                yield pa.RecordBatch.from_pydict({
                    "n_documents": pa.array([row["n_documents"]] + [0] * len(found), pa.int64()),
                    "n_terms": pa.array([row["n_terms"]] + [0] * len(found), pa.int64()),
                    "term": pa.array([-1, *mine.tolist()], pa.int64()), "holders": pa.array([0, *holders.tolist()], pa.int64())})
    return run


def term_weight(n_documents: int, holders: int) -> int:
    """Rare terms weigh more."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))


def occurrence_share(counts: np.ndarray, lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """What a term's occurrences add to a document's score, per unit of the term's weight."""
    norm = 100 - 25 + 25 * lengths.astype(np.int64) * n_documents // n_terms
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * norm)


class Shard:
    """One index row prepared for a set of searched terms, whose scores it keeps once computed."""

    def __init__(self, row: dict, vocabulary: np.ndarray, weights: np.ndarray, n_documents: int, n_terms: int):
        terms = _array(row, "terms", np.uint64)
        _, mine, theirs = np.intersect1d(vocabulary, terms, assume_unique=True, return_indices=True)
        self.lists = dict(zip(mine.tolist(), theirs.tolist()))
        self.weights, self.collection = weights, (n_documents, n_terms)
        self.first_block, self.last_document = _array(row, "first_block", np.int32), _array(row, "last_document", np.int32)
        self.block_end, self.data = _array(row, "block_end", np.int64), _array(row, "postings", np.uint8)
        self.most, self.fewest = _array(row, "most", np.int32), _array(row, "fewest", np.int32)
        self.lengths = _array(row, "lengths", np.int32)
        ids = [(1, 0) if x is None else (0, x) for x in row["doc_ids"]]
        self.doc_ids, self.id_order = row["doc_ids"], np.empty(len(ids), np.int64)
        self.id_order[sorted(range(len(ids)), key=ids.__getitem__)] = np.arange(len(ids))
        self.bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block_bounds(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Last document and highest possible score of each block of a term's list."""
        if term not in self.bounds:
            a, b = self.first_block[self.lists[term]:self.lists[term] + 2]
            share = occurrence_share(self.most[a:b], self.fewest[a:b], *self.collection)
            self.bounds[term] = self.last_document[a:b], self.weights[term] * share
        return self.bounds[term]

    def block(self, term: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the k-th block of a term's list, decompressed at first use."""
        at = int(self.first_block[self.lists[term]]) + k
        if at not in self.blocks:
            gaps, counts = unpack_numbers(self.data[self.block_end[at - 1] if at else 0:self.block_end[at]]).reshape(-1, 2).T
            documents = np.cumsum(gaps)
            share = occurrence_share(counts, self.lengths[documents], *self.collection)
            self.blocks[at] = documents, self.weights[term] * share
        return self.blocks[at]

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.whole:
            found = [self.block(term, k) for k in range(len(self.block_bounds(term)[0]))]
            self.whole[term] = tuple(np.concatenate(x) for x in zip(*found))
        return self.whole[term]

    def search(self, query: dict[int, int], best: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the shard's best documents for a query (term -> occurrences)."""
        terms = sorted(((times * int(self.block_bounds(t)[1].max()), t, times) for t, times in query.items()
                        if t in self.lists), reverse=True)
        left = sum(bound for bound, _, _ in terms)
        scores, floor, k = np.zeros(len(self.lengths), np.int64), 1, 0
        while k < len(terms) and left >= floor:
            bound, term, times = terms[k]
            documents, gained = self.postings(term)
            scores[documents] += times * gained
            left, k, floor = left - bound, k + 1, _floor(scores, best, floor)

        found = np.flatnonzero(scores + left >= floor)
        found = found[scores[found] > 0]
        rest = []
        for _, term, times in terms[k:]:
            last, bounds = self.block_bounds(term)
            at = np.searchsorted(last, found)
            rest.append((term, times, at, np.append(times * bounds, 0)[at]))
        possible = sum((x[3] for x in rest), np.zeros(len(found), np.int64))
        alive = np.ones(len(found), bool)
        for term, times, at, bounds in rest:
            alive &= scores[found] + possible >= floor
            for b in np.unique(at[alive & (bounds > 0)]):
                documents, gained = self.block(term, b)
                mine = found[alive & (at == b)]
                place = np.minimum(np.searchsorted(documents, mine), len(documents) - 1)
                scores[mine] += np.where(documents[place] == mine, times * gained[place], 0)
            possible -= bounds
            floor = _floor(scores[found], best, floor)
        found = found[alive & (scores[found] >= floor)]
        found = found[np.lexsort([self.id_order[found], -scores[found]])][:best]
        return found, scores[found]


def _floor(scores: np.ndarray, best: int, floor: int) -> int:
    """The least score that can still be among the best."""
    return floor if len(scores) <= best else max(floor, int(np.partition(scores, -best)[-best]))


def _search(queries: list[dict[int, int]], vocabulary: np.ndarray, weights: np.ndarray, n_documents: int, n_terms: int,
            best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.slice(i, 1).to_pylist()[0], vocabulary, weights, n_documents, n_terms)
                hits = [(q, shard.doc_ids[d], s) for q, query in enumerate(queries)
                        for d, s in zip(*(x.tolist() for x in shard.search(query, best)))]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    list(zip(*hits)) or [[], [], []], (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])
    return run


def search_index(index: DataFrame, texts: list[str | None], best: int = BEST) -> DataFrame | None:
    """The best documents of a stored index for each text: (query, doc_id, score), query being its position.

    None when no text has a term.
    """
    column = pa.array(texts, pa.large_string())
    terms = [np.unique(words.hashes[a:b], return_counts=True) for _, _, words in blocks(column, NON_ALNUM)
             for a, b in zip(words.first[:-1], words.first[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in terms)]))
    if len(vocabulary) == 0:
        return None
    seen = index.select("n_documents", "n_terms", "terms", "holders").mapInArrow(_statistics(vocabulary), _STATISTICS)
    rows = seen.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("n_documents", "n_terms", "holders")]).collect()
    totals = next((r for r in rows if r["term"] == -1), None)
    n_documents, n_terms = (totals["n_documents"], totals["n_terms"]) if totals else (0, 0)
    weights = np.zeros(len(vocabulary), np.int64)
    for r in rows:
        if r["term"] >= 0:
            weights[r["term"]] = term_weight(n_documents, r["holders"])
    queries = [dict(zip(np.searchsorted(vocabulary, t).tolist(), n.tolist())) for t, n in terms]
    hits = index.mapInArrow(_search(queries, vocabulary, weights, n_documents, n_terms, best), _HITS)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``best`` documents of (doc_id, text) for each item of (item_id, text), all documents being searched.

    Returns item_id, rank (from 1), doc_id and score; only documents with a score above 0 appear.
    Equal scores rank by ascending doc_id, null ids last. Rows with equal or null ids are documents
    of their own; repeated items count once. Null and empty texts have no terms and find nothing.
    """
    space = Workspace(docs.sparkSession, "search")
    index = space.save(build_index(docs, shard_bytes), "index")
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    passes = max(1, math.ceil(items.count() / QUERIES_PER_PASS))
    items = space.save(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))), "items")
    id_type, found = items.schema["item_id"].dataType.simpleString(), None
    for part in range(passes):
        rows = items.where(F.col("part") == part).collect()
        hits = search_index(index, [r["text"] for r in rows], best)
        if hits is None:
            continue
        names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                                  f"query int, item_id {id_type}")
        hits = hits.join(names, "query").select("item_id", "rank", "doc_id", "score")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return found
