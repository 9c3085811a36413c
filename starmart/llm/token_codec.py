"""Compressed token files: static range asymmetric numeral systems over interleaved blocks.

A file is a row of segments; a segment holds whole documents and can be decoded alone. Its blocks
of ``BLOCK_TOKENS`` tokens share one frequency table but have their own coder state, so all
blocks of a segment are coded together, one token of each at a time. Layout of a segment, all
integers little-endian:

* ``HEADER``: magic, documents, tokens, distinct tokens, blocks, 32-bit words of code
* per document: id (int64), whether it has an id (uint8), tokens (uint32)
* per distinct token: token, frequency (uint32; frequencies add up to 2^18)
* per block, the checkpoint to start decoding there: words before it (uint32), state (uint64),
  crc32 of its tokens (uint32)
* the code words (uint32)
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import Workspace, open_store, spread
from starmart.llm.token_ids import encoded, forget_words, id_lists, tokenizer_file, with_checksums

HEADER = struct.Struct("<4s5I")
MAGIC = b"TKS1"
BLOCK_TOKENS = 512
SEGMENT_TOKENS = 4 << 20
SCALE_BITS = 18
_LOW = np.uint64(1 << 31)
_BITS, _WORD, _MASK = np.uint64(SCALE_BITS), np.uint64(32), np.uint64((1 << SCALE_BITS) - 1)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to the table's total, each at least 1."""
    scaled = np.maximum(1, counts * (1 << SCALE_BITS) // counts.sum())
    excess = int(scaled.sum()) - (1 << SCALE_BITS)
    for i in np.argsort(-scaled, kind="stable"):
        if excess <= 0:
            scaled[i] -= excess
            break
        cut = min(excess, int(scaled[i]) - 1)
        scaled[i] -= cut
        excess -= cut
    return scaled.astype(np.uint64)


def encode(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment; ``ids`` are the documents' tokens (uint32), at least one, one after the other."""
    counts = np.bincount(ids)  # as long as the vocabulary at most
    symbols = np.flatnonzero(counts)
    numbers = np.zeros(len(counts), np.uint32)
    numbers[symbols] = np.arange(len(symbols))
    freq = _frequencies(counts[symbols])
    low = np.cumsum(freq) - freq
    n_blocks = -(-len(ids) // BLOCK_TOKENS)
    grid = np.zeros(n_blocks * BLOCK_TOKENS, np.uint32)
    grid[:len(ids)] = numbers[ids]
    grid = np.ascontiguousarray(grid.reshape(n_blocks, BLOCK_TOKENS).T)
    state = np.full(n_blocks, _LOW)
    words, out = np.empty(grid.shape, np.uint32), np.empty(grid.shape, bool)
    for t in range(BLOCK_TOKENS - 1, -1, -1):
        f, c = freq[grid[t]], low[grid[t]]
        out[t] = full = state >= f << np.uint64(63 - SCALE_BITS)
        words[t] = state
        state = np.where(full, state >> _WORD, state)
        quotient = state // f
        state = (quotient << _BITS) + (state - quotient * f) + c
    n_words = out.sum(axis=0)
    code = words.T[out.T]
    sums = [zlib.crc32(ids[i:i + BLOCK_TOKENS]) for i in range(0, len(ids), BLOCK_TOKENS)]
    return b"".join([
        HEADER.pack(MAGIC, len(doc_ids), len(ids), len(symbols), n_blocks, len(code)),
        np.array([i or 0 for i in doc_ids], "<i8").tobytes(), np.array([i is not None for i in doc_ids], np.uint8).tobytes(),
        lengths.astype("<u4").tobytes(), symbols.astype("<u4").tobytes(), freq.astype("<u4").tobytes(),
        (np.cumsum(n_words) - n_words).astype("<u4").tobytes(), state.astype("<u8").tobytes(),
        np.array(sums, "<u4").tobytes(), code.astype("<u4").tobytes()])


def decode(segment: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The documents' ids, lengths and tokens; a damaged block raises ValueError."""
    magic, n_docs, n_tokens, n_symbols, n_blocks, n_words = HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    at = HEADER.size

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(segment, kind, n, at)
        at += part.nbytes
        return part

    names, has_name, lengths = take("<i8", n_docs), take("u1", n_docs), take("<u4", n_docs)
    symbols, freq = take("<u4", n_symbols), take("<u4", n_symbols).astype(np.uint64)
    pointer, state, sums = take("<u4", n_blocks).astype(np.int64), take("<u8", n_blocks), take("<u4", n_blocks)
    code = np.append(take("<u4", n_words), np.uint32(0)).astype(np.uint64)
    low = np.cumsum(freq) - freq
    by_slot = np.repeat(np.arange(n_symbols), freq.astype(np.int64))
    grid = np.empty((BLOCK_TOKENS, n_blocks), np.uint32)
    for t in range(BLOCK_TOKENS):
        slot = state & _MASK
        s = by_slot[slot]
        grid[t] = symbols[s]
        state = freq[s] * (state >> _BITS) + slot - low[s]
        more = state < _LOW
        state = np.where(more, (state << _WORD) | code[np.minimum(pointer, n_words)], state)
        pointer += more
    ids = np.ascontiguousarray(grid.T).reshape(-1)[:n_tokens]
    for k in range(n_blocks):
        if zlib.crc32(ids[k * BLOCK_TOKENS:(k + 1) * BLOCK_TOKENS]) != sums[k]:
            raise ValueError(f"block {k} is damaged")
    return [i if ok else None for i, ok in zip(names.tolist(), has_name)], lengths, ids


def _write(folder: str, path: str, last: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, place, rows = f"{folder}/{uuid.uuid4().hex}.tks", TaskContext.get().partitionId(), []
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        store, where = open_store(name)

        with store.open_output_stream(where) as out:
            def flush() -> None:
                segment = encode([i for h in held for i in h[0]], np.concatenate([h[1] for h in held]),
                                 np.concatenate([h[2] for h in held]))
                rows.append((name, place, out.tell(), len(segment), sum(len(h[2]) for h in held)))
                out.write(segment)
                held.clear()

            for doc_ids, ids, bounds in encoded(batches, path, last):
                held.append((doc_ids.to_pylist(), np.diff(bounds), ids))
                if sum(len(h[2]) for h in held) >= SEGMENT_TOKENS:
                    flush()
            if held:
                flush()
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "place", "at", "size", "n_tokens"), r)) for r in rows])
    return run


def write_token_files(docs: DataFrame, space: Workspace, path: str | None = None, last: int = 1) -> DataFrame:
    """Write documents in ascending doc_id order; one row per segment, with the tokens before it.

    Each range of ids becomes one file. ``last`` ends every document. Documents without an id come first.
    """
    store, where = open_store(f"{space.path}/token-files")
    store.create_dir(where)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    segments = space.save(ordered.mapInArrow(
        _write(f"{space.path}/token-files", path or tokenizer_file(), last),
        "file string, place long, at long, size long, n_tokens long"), "segments")
    earlier = Window.orderBy("place", "at").rowsBetween(Window.unboundedPreceding, -1)
    return segments.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_words()  # this worker may have encoded texts before; others work beside it now
    for batch in batches:
        for row in batch.to_pylist():
            store, where = open_store(row["file"])
            with store.open_input_file(where) as file:
                file.seek(row["at"])
                names, lengths, ids = decode(file.read(row["size"]))
            ends = np.cumsum(lengths, dtype=np.int64)
            starts = ends - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(row["before"] + starts), pa.array(lengths.astype(np.int64)),
                 id_lists(ids, np.concatenate([[0], ends]))], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(segments: DataFrame) -> DataFrame:
    """Decode segments in parallel: doc_id, start (tokens before it in all files), n_tokens, ids."""
    return spread(segments, "file", "at").mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids array<int>")


def round_trip(docs: DataFrame, path: str | None = None, last: int = 1) -> DataFrame:
    """Store ``docs`` (doc_id, text; null text: empty) in token files and list what they hold, with checksums."""
    return with_checksums(read_token_files(
        write_token_files(docs, Workspace(docs.sparkSession, "token-codec"), path, last)))
