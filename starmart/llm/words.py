"""Words of many texts at once, as 64-bit hashes computed on the UTF-8 bytes of an Arrow column.

A text is bytes; a class table says which bytes belong to words and a lower-case table folds
A-Z. Word hashes come from one running sum over the bytes, so no Python object exists per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes that end a word: ASCII white space, or every ASCII byte but digits and letters.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NON_ALNUM = np.ones(256, bool)
NON_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(1 << max(16, (n - 1).bit_length()), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:n]


class Words:
    """The words of consecutive texts: hashes, byte ranges, and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray):
        """``data``: lower-cased bytes; ``offsets``: n + 1 text bounds in them; ``breaks``: class table."""
        inside = ~breaks[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.empty(len(data), bool)
        before[:1] = False
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.empty(len(data), bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.data = data
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _power_table(_BASE, len(data)), out=total[1:])
        back = _power_table(_INVERSE, len(data) + 1)
        self.hashes = mix((total[self.ends] - total[self.starts]) * back[self.starts])

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)


def blocks(column: pa.Array, breaks: np.ndarray, block_bytes: int = 1 << 21) -> Iterator[tuple[int, int, Words]]:
    """Cut a string column into runs of whole texts of about ``block_bytes`` and find their words.

    Yields (first row, row after the last, words). A null text has no words; one text longer
    than a block is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        part = LOWER[data[offsets[at]:offsets[to]]]
        yield at, to, Words(part, offsets[at:to + 1] - offsets[at], breaks)
        at = to


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the bounds of each text's runs.

    A text of fewer words, but not none, has one run: all its words.
    """
    h, first, n = words.hashes, words.first, words.counts()
    if len(h) == 0:
        return h, np.zeros(len(first), np.int64)
    runs = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x2545F4914F6CDD1D) + h[k:k + len(runs)]
    runs = mix(runs)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(bounds[-1], np.uint64)
    full = n >= size
    where = np.repeat(first[:-1][full] - bounds[:-1][full], count[full]) + spread(bounds[:-1][full], count[full])
    out[spread(bounds[:-1][full], count[full])] = runs[where]
    short, last = np.flatnonzero(~full & (n > 0)), len(h) - 1
    whole = n[short].astype(np.uint64)
    for k in range(size - 1):
        more = k < n[short]
        whole = np.where(more, whole * np.uint64(0x2545F4914F6CDD1D) + h[np.minimum(first[short] + k, last)], whole)
    out[bounds[short]] = mix(whole)
    return out, bounds


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... for each (start, count), one after the other."""
    total = np.cumsum(counts)
    if len(total) == 0:
        return np.zeros(0, np.int64)
    return np.repeat(starts - (total - counts), counts) + np.arange(total[-1])
