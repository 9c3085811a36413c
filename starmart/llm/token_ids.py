"""Token ids of many texts with a public tokenizer, encoding each distinct word once."""

from __future__ import annotations

import os
import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.words import spread

VOCABULARY = "word_bpe_49k.json"
MAX_WORDS = 500_000
ENCODED_AT_ONCE = 16_384
_PUNCTUATION = string.punctuation
_encoders: dict[str, WordEncoder] = {}


def byte_values() -> dict[str, int]:
    """The characters by which a byte-level vocabulary writes bytes: printable ones stand for
    themselves, the others for code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _normal(piece: str) -> str:
    """The tokenizer's normal form: composed, and each character in lower case for itself."""
    return piece.lower() if piece.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", piece)))


def tokenizer_file(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


class WordEncoder(dict):
    """Maps pieces of text between spaces to slots that hold their token ids.

    For a tokenizer that drops white space and never joins text across it, a text's ids are
    those of its pieces, one after the other; pieces repeat, so most cost one lookup. The memory
    is emptied when it holds ``MAX_WORDS`` pieces.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_values().items()}
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.pending: list[str] = []
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.sizes = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int32)

    def __missing__(self, piece: str) -> int:
        slot = self[piece] = len(self)
        self.pending.append(piece)
        return slot

    def _keep(self, slots: Sequence[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Store the ids of some slots, which lie one after the other."""
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[slots] = self.used + np.cumsum(sizes) - sizes
        self.sizes[slots] = sizes
        self.used += len(ids)

    def _fill(self) -> None:
        """Encode the new pieces.

        One of letters only is a single word, which the library's merges take as it is. A letter or
        digit ends a token, so ASCII punctuation after it stands alone. All others go through the
        whole tokenizer.
        """
        first, merge = len(self) - len(self.pending), self.merges.tokenize
        slots, others, pairs, ids, ends = [], [], array("q"), array("I"), [0]
        for slot, piece in enumerate(self.pending, first):  # grows on the way: both parts of a pair become pieces
            word = _normal(piece)
            if word.isalpha():
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.letters)
                ids.extend([token.id for token in merge(word)])
                ends.append(len(ids))
                slots.append(slot)
                continue
            body = piece.rstrip(_PUNCTUATION)
            if len(body) == len(piece) or not _normal(body[-1:])[-1:].isalnum() or "<|" in piece:
                others.append(slot)
            else:
                pairs.extend((slot, self[body], self[piece[len(body):]]))
        for at in range(0, len(others), ENCODED_AT_ONCE):  # the library's results take far more memory than the ids
            lot = [self.pending[slot - first] for slot in others[at:at + ENCODED_AT_ONCE]]
            for e in self.tokenizer.encode_batch_fast(lot, add_special_tokens=False):
                ids.extend(e.ids)
                ends.append(len(ids))
        while len(self) > len(self.starts):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        self._keep(slots + others, np.frombuffer(ids, np.uint32), np.diff(ends))
        if pairs:
            whole, parts = np.split(np.frombuffer(pairs, np.int64).reshape(-1, 3), [1], axis=1)
            sizes = self.sizes[parts]
            self._keep(whole[:, 0], self.ids[spread(self.starts[parts].ravel(), sizes.ravel())], sizes.sum(axis=1))
        self.pending = []

    def encode(self, texts: list[str | None], last: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, each ended by the id ``last`` if given, and their bounds."""
        if len(self) > MAX_WORDS:
            self._reset()
        slots, counts = [], []
        for text in texts:
            text = text or ""
            text = text.lower() if text.isascii() else text
            pieces = text.replace("\n", " ").split(" ")
            part = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
            slots.append(part)
            counts.append(len(part))
        if self.pending:
            self._fill()
        flat = np.concatenate(slots) if slots else np.zeros(0, np.int64)
        sizes = self.sizes[flat]
        ids = self.ids[spread(self.starts[flat], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        if last is not None:
            ids = np.insert(ids, ends[1:], last)
            ends = ends + np.arange(len(ends))
        return ids, ends


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a vocabulary; Spark reuses its Python workers, and so the memory."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def forget_words() -> None:
    """Release the words that the process's encoders remember, and Arrow's free memory."""
    for tool in _encoders.values():
        tool._reset()
    pa.default_memory_pool().release_unused()


def encoded(batches: Iterator[pa.RecordBatch], path: str, last: int | None,
            block_chars: int = 1 << 21) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For batches of (id, text): runs of (ids of the rows, token ids, bounds of each text's tokens)."""
    tool = encoder(path)
    for batch in batches:
        column, start, size = batch.column(1), 0, 0
        for i, length in enumerate(pc.utf8_length(column).to_pylist(), 1):
            size += length or 0
            if size >= block_chars or i == len(column):
                yield batch.column(0).slice(start, i - start), *tool.encode(column.slice(start, i - start).to_pylist(), last)
                start, size = i, 0
    pa.default_memory_pool().release_unused()  # the process may wait for long before it gets more work


def id_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The ids between each two bounds as one list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_words()
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        lists = batch.column(at)
        bounds, ids = lists.offsets.to_pylist(), lists.values.to_numpy()
        sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())
        yield batch.set_column(at, "ids_crc32", sums)


def with_checksums(frame: DataFrame) -> DataFrame:
    """Replace the lists in column ids by ids_crc32, of the ids as little-endian 32-bit integers."""
    columns = ", ".join("ids_crc32 long" if f.name == "ids" else f"`{f.name}` {f.dataType.simpleString()}"
                        for f in frame.schema)
    return frame.mapInArrow(_checksums, columns)
