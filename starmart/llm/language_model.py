"""Score documents with a two-word language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair follows the
first word, how often the word occurs at all, and a constant. The weights depend on how often the
first word occurs, and are learned by expectation-maximisation on deleted counts: every training
token is predicted from the counts of all others.

Counting and scoring never bring all counts together. Documents are cut into chunks of over
a million tokens. A chunk asks for the corpus counts of its own distinct words and pairs, by ranges
of their hashes; each range is summed over all chunks in one task and answered. A common word is
one entry per chunk, whatever its frequency.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import Workspace, open_store
from starmart.llm.words import SPACE, blocks, mix

CHUNK_TOKENS = 3 << 19
FOLDS, HELD_OUT_FOLD = 7, 2
MAX_BUCKET = 48
EM_STEPS = 60
_STEP, _PAIR = np.uint64(0x2545F4914F6CDD1D), np.uint64(1)
END = np.uint64(0x1D8E4E27C47D124F) & ~_PAIR  # as all words, without the bit that marks pairs


def held_out(doc_id) -> bool:
    """Whether a document is kept out of training; a null id counts as empty text."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % FOLDS == HELD_OUT_FOLD


class Chunk:
    """Tokens of some documents as numbers into the chunk's sorted distinct words."""

    def __init__(self, doc_ids: list, bounds: np.ndarray, words: np.ndarray, tokens: np.ndarray):
        self.doc_ids, self.bounds, self.words, self.tokens = doc_ids, bounds, words, tokens
        self.held_out = np.array([held_out(i) for i in doc_ids], bool)
        before = np.concatenate([tokens[:1], tokens[:-1]])
        before[bounds[:-1]] = np.searchsorted(words, END)
        self.before = before
        self.pairs, self.pair = np.unique(before.astype(np.uint64) << np.uint64(32) | tokens.astype(np.uint64),
                                          return_inverse=True)
        first, second = (self.pairs >> np.uint64(32)).astype(np.int64), (self.pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        keys = np.concatenate([words & ~_PAIR, mix(words[first] * _STEP + words[second]) | _PAIR])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def train_counts(self) -> np.ndarray:
        """Occurrences of every key in the chunk's training documents."""
        use = np.repeat(~self.held_out, np.diff(self.bounds))
        return np.concatenate([np.bincount(self.tokens[use], minlength=len(self.words)),
                               np.bincount(self.pair[use], minlength=len(self.pairs))])[self.order]

    def save(self, name: str) -> None:
        store, where = open_store(name)
        table = pa.table({"doc_id": pa.array([self.doc_ids]), "bounds": pa.array([self.bounds]),
                          "words": pa.array([self.words]), "tokens": pa.array([self.tokens.astype(np.uint32)])})
        with store.open_output_stream(where) as out, pa.ipc.new_file(
                out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)

    @classmethod
    def load(cls, name: str) -> Chunk:
        store, where = open_store(name)
        with store.open_input_file(where) as file:
            row = pa.ipc.open_file(file).read_all()
        values = [c.chunk(0).values for c in row.columns]
        return cls(values[0].to_pylist(), *(v.to_numpy() for v in values[1:3]), values[3].to_numpy().astype(np.int64))


def _ask(folder: str, range_bits: int):
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        words, tokens = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
        sizes = np.concatenate([np.diff(h[1]) for h in held])
        chunk = Chunk([i for h in held for i in h[0]], np.concatenate([[0], np.cumsum(sizes)]), words, tokens)
        name = f"{folder}/{uuid.uuid4().hex}.arrow"
        chunk.save(name)
        counts = chunk.train_counts().astype("<u4")
        part = (chunk.keys >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(chunk.keys), np.int64)
        starts = np.searchsorted(part, np.arange((1 << range_bits) + 1))
        for k, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([k], pa.int64()), pa.array([chunk.keys[a:b].tobytes()]),
                 pa.array([counts[a:b].tobytes()])], ["chunk", "part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start, end, words in blocks(batch.column(1), SPACE):
                hashes = np.insert(words.hashes & ~_PAIR, words.first[1:], END)
                held.append((batch.column(0).slice(start, end - start).to_pylist(),
                             words.first + np.arange(len(words.first)), hashes))
                size += len(hashes)
                if size >= CHUNK_TOKENS:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)
    return run


def _answer(rows: pa.Table) -> pa.Table:
    """Sum one range of keys over all chunks; the last row holds the totals over words."""
    keys = [np.frombuffer(k, np.uint64) for k in rows.column("keys").to_pylist()]
    counts = [np.frombuffer(c, "<u4") for c in rows.column("counts").to_pylist()]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(distinct)).astype("<i8")
    ends = np.cumsum([len(k) for k in keys])[:-1]
    words = totals[(distinct & _PAIR) == 0]
    part = rows.column("part").to_pylist()
    return pa.table({"chunk": pa.array([*rows.column("chunk").to_pylist(), None], pa.string()),
                     "part": pa.array([*part, part[0]], pa.int64()),
                     "totals": pa.array([*(totals[p].tobytes() for p in np.split(place, ends)), None], pa.binary()),
                     "tokens": pa.array([*[0] * len(part), int(words.sum())], pa.int64()),
                     "distinct": pa.array([*[0] * len(part), int((words > 0).sum())], pa.int64())})


def _counted(rows: pa.Table) -> tuple[Chunk, np.ndarray, np.ndarray]:
    """The chunk of some answers, with the corpus counts of its words and of its pairs."""
    rows = rows.sort_by("part")
    chunk = Chunk.load(rows.column("chunk")[0].as_py())
    totals = np.empty(len(chunk.keys), np.int64)
    totals[chunk.order] = np.concatenate([np.frombuffer(t, "<i8") for t in rows.column("totals").to_pylist()])
    return chunk, totals[:len(chunk.words)], totals[len(chunk.words):]


def _bucket(count: np.ndarray) -> np.ndarray:
    """Contexts by frequency: 0, 1, 2-3, 4-7, ..."""
    return np.minimum(np.frexp(np.maximum(count, 0).astype(float))[1], MAX_BUCKET)


def _evidence(n: int, v: int):
    """Training tokens by context bucket and by how much likelier each estimate is than the constant.

    Likelihood ratios are rounded to quarters of a power of two, so the table stays small.
    """
    def run(rows: pa.Table) -> pa.Table:
        chunk, words, pairs = _counted(rows)
        use = np.repeat(~chunk.held_out, np.diff(chunk.bounds))
        seen = np.bincount(chunk.pair[use], minlength=len(chunk.pairs))
        at = np.flatnonzero(seen)
        first, second = (chunk.pairs[at] >> np.uint64(32)).astype(np.int64), (chunk.pairs[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        context = words[first] - 1
        cells = _bucket(context)
        for count, total in ((pairs[at] - 1, np.maximum(context, 1)), (words[second] - 1, max(n - 1, 1))):
            ratio = count / total * (v + 1)
            rounded = np.where(count > 0, np.round(4 * np.log2(np.maximum(ratio, 1e-30))), -999)
            cells = cells << 11 | (rounded + 1_000).astype(np.int64)  # from -999 to 256, as counts are below 2^64
        cells, place = np.unique(cells, return_inverse=True)
        weight = np.bincount(place, seen[at], len(cells)).astype(float)  # without training tokens it counts in integers
        return pa.table({"bucket": (cells >> 22).astype(np.int64), "pair": (cells >> 11 & 2047) - 1_000.0,
                         "word": (cells & 2047) - 1_000.0, "weight": weight})
    return run


def learn_weights(cells: pd.DataFrame) -> np.ndarray:
    """Mixture weights (pair, word, constant) of every context bucket, by expectation-maximisation."""
    weights = np.full((MAX_BUCKET + 1, 3), 1 / 3)
    for bucket, rows in cells.groupby("bucket"):
        likely = np.stack([np.where(rows[c] > -999, 2.0 ** (rows[c] / 4), 0) for c in ("pair", "word")] + [np.ones(len(rows))], 1)
        share, times = weights[bucket], rows["weight"].to_numpy()
        for _ in range(EM_STEPS):
            blame = likely * share
            blame /= blame.sum(axis=1, keepdims=True)
            share = (blame * times[:, None]).sum(axis=0) + 1e-3
            share = share / share.sum()
        weights[bucket] = share
    return weights


def _score(n: int, v: int, weights: np.ndarray):
    def run(rows: pa.Table) -> pa.Table:
        chunk, words, pairs = _counted(rows)
        context = words[chunk.before]
        share = weights[_bucket(context)]
        likely = (share[:, 0] * pairs[chunk.pair] / np.maximum(context, 1)
                  + share[:, 1] * words[chunk.tokens] / max(n, 1) + share[:, 2] / (v + 1))
        base, known = np.log10((words + 1) / (n + v + 1)), words > 0

        def per_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, chunk.bounds[:-1])
        return pa.table({
            "doc_id": pa.array(chunk.doc_ids, pa.int64()), "held_out": pa.array(chunk.held_out),
            "n_tokens": pa.array(np.diff(chunk.bounds)), "n_known": pa.array(per_doc(known[chunk.tokens].astype(np.int64))),
            "train_tokens": pa.array(np.full(len(chunk.doc_ids), n)), "base_score": pa.array(per_doc(base[chunk.tokens])),
            "score": pa.array(per_doc(np.log10(likely)))})
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document's whole text.

    ``docs`` needs doc_id (long) and text (null: empty); other columns are ignored. Training uses
    all documents but those whose crc32 of the id falls into fold 2 of 7. Tokens are words split
    at ASCII white space, A-Z lower-cased, and one end per text. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (single words with one
    added to each count) and score (this model). Repeated rows are scored each.
    """
    space = Workspace(docs.sparkSession, "language-model")
    store, where = open_store(f"{space.path}/chunks")
    store.create_dir(where)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    range_bits = (4 * max(1, texts.rdd.getNumPartitions()) - 1).bit_length()
    asked = texts.mapInArrow(_ask(f"{space.path}/chunks", range_bits), "chunk string, part long, keys binary, counts binary")
    answers = space.save(asked.groupBy("part").applyInArrow(
        _answer, "chunk string, part long, totals binary, tokens long, distinct long"), "answers")
    totals = answers.agg(F.sum("tokens"), F.sum("distinct")).first()
    n, v = totals[0] or 0, totals[1] or 0
    by_chunk = answers.where("chunk IS NOT NULL").select("chunk", "part", "totals").groupBy("chunk")
    cells = by_chunk.applyInArrow(_evidence(n, v), "bucket long, pair double, word double, weight double")
    weights = learn_weights(cells.groupBy("bucket", "pair", "word").agg(F.sum("weight").alias("weight")).toPandas())
    return by_chunk.applyInArrow(_score(n, v, weights), (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
