"""Align the tokens of two tokenizers within the same texts, and count which ids go together.

Two tokenizers cut a text at different places. Where both end a token at the same byte, the text
is cut into groups; within a group every token of the first tokenizer is linked with every token
of the second. An id pair's count is the number of documents that hold it linked.

* The tokenizers' own spans (characters of the first, bytes of the second) say where tokens end.
  Tokens that share a character, and tokens that stand for one byte, are refined by their bytes.
* Neither tokenizer joins text across a single space between two visible characters, so a text's
  groups are those of its words, and each distinct word is aligned once per block of documents.
* A block of documents keeps its words once and each document as word numbers. Pair counts are
  summed over blocks and joined back to the blocks, never to single tokens.

A text that is null or empty, or whose tokens don't spell it exactly, has no tokens. Rows with
equal or null ids are documents of their own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import Workspace
from starmart.llm.token_ids import byte_values
from starmart.llm.words import spread

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# A cut that no token crosses: one space between two characters that are no white space.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_UNEVEN = re.compile(r"\s\s|\A\s|\s\Z")
BLOCK_CHARS = 6_000_000
MAX_WORDS = 400_000
_SHIFT = 20
_aligners: dict[tuple[str, str], WordAligner] = {}

_BLOCKS = """block long, doc_id long, words array<int>, word_groups array<int>, shapes array<int>,
             links array<int>, pairs array<long>, documents array<int>"""
_RESULT = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
             groups string"""


def split_words(text: str | None) -> list[str]:
    """The parts of a text between its cuts; all but the first had a space before them."""
    if not text:
        return []
    return _CUT.split(text) if _UNEVEN.search(text) else text.split(" ")


def join_words(words: list[str], size: int) -> list[str]:
    """Texts of up to ``size`` words with a space before each. A word that ends in a space ends its text, as
    the piece model would join that space with the next word's."""
    ends = [i for i, w in enumerate(words, 1) if w.endswith(" ")]
    texts = []
    for start, end in pairwise([0, *ends, len(words)]):
        texts += [" " + " ".join(words[i:min(i + size, end)]) for i in range(start, end, size)]
    return texts


class TokenBytes:
    """The bytes of every token of a vocabulary, so that many ids are spelt at once."""

    def __init__(self, tokens: dict[int, bytes]):
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in ordered], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(ordered), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[spread(self.starts[ids], self.sizes[ids])]


def _flat(lists: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


class WordAligner(dict):
    """Numbers distinct words and keeps, for each, its token groups and linked id pairs."""

    def __init__(self, byte_file: str, piece_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        values = byte_values()
        self.a_bytes = TokenBytes({i: bytes(values.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = {i: self.b.id_to_piece(i) for i in range(self.b.vocab_size())}
        self.b_single = np.array([self.b.is_byte(i) for i in pieces])
        self.b_bytes = TokenBytes({i: bytes([int(p[3:5], 16)]) if self.b_single[i] else p.replace("▁", " ").encode()
                                   for i, p in pieces.items()})
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.pending: list[str] = []
        self.spelt = np.zeros(0, bool)
        self.shapes, self.shape_ends = np.zeros((0, 2), np.int32), np.zeros(1, np.int64)
        self.links, self.link_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.pending.append(word)
        return number

    def _tokens(self, texts: list[str], raw: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids and byte ends of both tokenizers' tokens, over all texts one after the other."""
        chars = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        found = self.a.encode_batch(texts, add_special_tokens=False)
        a = _flat(e.ids for e in found)
        spans = _flat(span for e in found for span in e.offsets).reshape(-1, 2)
        spans += np.repeat(np.cumsum([0, *map(len, texts[:-1])]), list(map(len, found)))[:, None]
        # A token that stops inside a character shares it with the next one: its bytes tell its end.
        shared = np.append(spans[1:, 0] < spans[:-1, 1], False)
        a_ends = np.where(shared, np.cumsum(self.a_bytes.sizes[a]), chars[spans[:, 1]])
        # These spans count bytes and leave out the space put before a text.
        pieces = [[(p.id, p.end) for p in found.pieces]
                  for found in self.b.encode([t[1:] for t in texts], return_type="proto", num_threads=1)]
        flat = _flat(piece for part in pieces for piece in part).reshape(-1, 2)
        starts = np.cumsum([0, *(len(t.encode()) for t in texts[:-1])])
        b, b_ends = flat[:, 0], flat[:, 1] + 1 + np.repeat(starts, [len(part) for part in pieces])
        single = self.b_single[b]
        return a, a_ends, b, np.where(single, np.cumsum(self.b_bytes.sizes[b]), b_ends)

    def _align(self, words: list[str], size: int) -> None:
        """Align words, ``size`` at a time in one text; those that aren't spelt exactly are tried alone."""
        texts = join_words(words, size)
        raw = np.frombuffer("".join(texts).encode(), np.uint8)
        a, a_ends, b, b_ends = self._tokens(texts, raw)
        if not (np.array_equal(self.a_bytes.spell(a), raw) and np.array_equal(self.b_bytes.spell(b), raw)):
            if len(words) > 1:
                for part in (words[:len(words) // 2], words[len(words) // 2:]):
                    self._align(part, size)
                return
            self.spelt = np.append(self.spelt, False)
            self.shape_ends = np.append(self.shape_ends, self.shape_ends[-1])
            self.link_ends = np.append(self.link_ends, self.link_ends[-1])
            return
        self.spelt = np.append(self.spelt, np.ones(len(words), bool))
        place = np.minimum(np.searchsorted(b_ends, a_ends), len(b_ends) - 1)
        cuts = a_ends[b_ends[place] == a_ends]
        a_first = np.concatenate([[0], np.searchsorted(a_ends, cuts, "right")])
        b_first = np.concatenate([[0], np.searchsorted(b_ends, cuts, "right")])
        n_a, n_b = np.diff(a_first), np.diff(b_first)
        n_links = n_a * n_b
        group, k = np.repeat(np.arange(len(cuts)), n_links), spread(np.zeros(len(cuts), np.int64), n_links)
        codes = (a[a_first[group] + k // n_b[group]] << _SHIFT) + b[b_first[group] + k % n_b[group]]
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        groups = np.searchsorted(cuts, word_ends, "right") if len(cuts) else np.zeros(len(words), np.int64)
        self.shapes = np.concatenate([self.shapes, np.column_stack([n_a, n_b]).astype(np.int32)])
        self.shape_ends = np.concatenate([self.shape_ends, self.shape_ends[-1] + groups])
        self.links = np.concatenate([self.links, codes])
        self.link_ends = np.concatenate([self.link_ends, self.link_ends[-1] + np.cumsum([0, *n_links])[groups]])

    def block(self, texts: list[str | None]) -> tuple[list[np.ndarray], dict]:
        """Word numbers of each text, and the block's table of words, links and linked pairs."""
        if len(self) > MAX_WORDS:
            self.reset()
        found = [np.fromiter(map(self.__getitem__, split_words(t)), np.int64) for t in texts]
        for i in range(0, len(self.pending), 1 << 15):
            self._align(self.pending[i:i + (1 << 15)], 256)
        self.pending = []
        found = [w if self.spelt[w].all() else w[:0] for w in found]
        used = np.zeros(len(self), bool)
        for w in found:
            used[w] = True
        words, local = np.flatnonzero(used), np.cumsum(used) - 1
        n_links = np.diff(self.link_ends)[words]
        ends = np.cumsum([0, *n_links])
        pairs, links = np.unique(self.links[spread(self.link_ends[words], n_links)], return_inverse=True)
        found = [local[w] for w in found]
        documents, last = np.zeros(len(pairs), np.int64), np.zeros(max(len(pairs), len(words)), np.int64)

        def distinct(values: np.ndarray) -> np.ndarray:
            places = np.arange(len(values))
            last[values] = places
            return values[last[values] == places]

        for w in found:
            w = distinct(w)
            documents[distinct(links[spread(ends[w], n_links[w])])] += 1
        n_groups = np.diff(self.shape_ends)[words]
        shapes = self.shapes[spread(self.shape_ends[words], n_groups)]
        return found, {"word_groups": n_groups, "shapes": shapes.reshape(-1), "links": links, "pairs": pairs,
                       "documents": documents}


def aligner(byte_file: str, piece_file: str) -> WordAligner:
    """The process's aligner; Spark reuses its Python workers, and so the words they know."""
    key = (byte_file, piece_file)
    if key not in _aligners:
        _aligners[key] = WordAligner(*key)
    return _aligners[key]


def _align_blocks(byte_file: str, piece_file: str, block_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        tool = aligner(byte_file, piece_file)
        types = {"words": pa.int32(), "word_groups": pa.int32(), "shapes": pa.int32(), "links": pa.int32(),
                 "pairs": pa.int64(), "documents": pa.int32()}
        for batch in batches:
            start = size = 0
            lengths = np.asarray(pc.fill_null(pc.utf8_length(batch.column(1)), 0))
            for end, length in enumerate(lengths.tolist(), 1):
                size += length
                if size < block_chars and end < len(lengths):
                    continue
                words, table = tool.block(batch.column(1).slice(start, end - start).to_pylist())
                n = len(words)
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([block] * (n + 1), pa.int64()),
                     "doc_id": pa.array([*batch.column(0).slice(start, n).to_pylist(), None], pa.int64())} |
                    {name: pa.array([*words, None] if name == "words" else [None] * n + [table[name]], pa.list_(t))
                     for name, t in types.items()})
                block, start, size = block + 1, end, 0
    return run


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with the given sizes."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(sizes)])])


def group_texts(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, word_groups: np.ndarray) -> list[str]:
    """The groups of each word as text: ``a1,a2|b1;a3|b2,b3``."""
    owner = np.arange(len(n_a))
    order = np.argsort(np.concatenate([np.repeat(2 * owner, n_a), np.repeat(2 * owner + 1, n_b)]), kind="stable")
    mark = np.zeros(len(order), np.int64)
    ends = np.cumsum(n_a + n_b) - 1
    mark[ends - n_b], mark[ends] = 1, 2
    sizes = _sums(n_a + n_b, word_groups)
    mark[np.cumsum(sizes)[sizes > 0] - 1] = 3
    ids = pc.binary_join_element_wise(pa.array(np.concatenate([a, b])[order]).cast(pa.string()),
                                      pa.array([",", "|", ";", ""]).take(pa.array(mark)), "")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), ids), "").to_pylist()


def _finish(highest: np.ndarray):
    """Results of a block's documents; ``highest``: for every id of the first tokenizer, its best count."""
    def run(rows: pa.Table, counts: pa.Table) -> pa.Table:
        _aligners.clear()  # this worker may have aligned words before; it needs the memory now
        is_table = pc.is_null(rows["words"])
        table = {name: c[0].values.to_numpy() for name, c in
                 zip(rows.column_names, rows.filter(is_table).columns) if name not in ("block", "doc_id", "words")}
        documents = rows.filter(pc.invert(is_table)).combine_chunks()
        pairs, links, word_groups = table["pairs"], table["links"], table["word_groups"]
        total = table["documents"].astype(np.int64)
        total[np.searchsorted(pairs, counts["pair"].to_numpy())] = counts["total"].to_numpy()
        best = (total == highest[pairs >> _SHIFT]).astype(np.int64)
        n_a, n_b = table["shapes"].reshape(-1, 2).astype(np.int64).T
        n_links = n_a * n_b
        per_word = _sums(n_links, word_groups)
        measures = [_sums(n_a, word_groups), _sums(n_b, word_groups), word_groups, per_word,
                    _sums(best[links], per_word), _sums(total[links], per_word)]
        first = np.cumsum(n_links) - n_links
        a = pairs[links[spread(first, n_a) + spread(np.zeros_like(n_a), n_a) * (np.repeat(n_b, n_a) - 1)]] >> _SHIFT
        b = pairs[links[spread(first, n_b)]] & ((1 << _SHIFT) - 1)
        spell = group_texts(a, b, n_a, n_b, word_groups).__getitem__

        lists = documents["words"].combine_chunks()
        words, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        ends = np.cumsum([0, *sizes]).tolist()
        found = {name: _sums(values[words], sizes) for name, values in
                 zip(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"), measures)}
        groups = [";".join(map(spell, words[i:j].tolist())) for i, j in zip(ends, ends[1:])]
        return pa.table({"doc_id": documents["doc_id"], **found, "groups": pa.array(groups, pa.string())})
    return run


def aligned_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Aligned tokens of each document's text by two tokenizers, a byte-level BPE and a piece model.

    Returns doc_id, the numbers of tokens (n_a, n_b), groups and links; n_best, the links whose
    pair count is the highest of their first id in the corpus; count_sum, the sum of the links'
    pair counts; and ``groups``, the ids as ``a1,a2|b1;a3|b2`` ('' without tokens). Vocabulary
    files default to those in the folder that TOKENIZER_DIR names.
    """
    folder = Path(os.environ.get("TOKENIZER_DIR", "."))
    space = Workspace(docs.sparkSession, "alignment")
    run = _align_blocks(byte_file or str(folder / BYTE_VOCABULARY), piece_file or str(folder / PIECE_VOCABULARY),
                        block_chars)
    blocks = space.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _BLOCKS), "blocks")
    held = blocks.where("pairs IS NOT NULL").select("block", F.inline(F.arrays_zip("pairs", "documents")).alias("pair", "n"))
    totals = space.save(held.withColumn("total", F.sum("n").over(Window.partitionBy("pair"))), "totals")
    # One row per id of the vocabulary, so this stays small for any corpus.
    highest = np.zeros(1 << _SHIFT, np.int64)
    for row in totals.groupBy(F.shiftright("pair", _SHIFT).alias("a")).agg(F.max("total").alias("total")).collect():
        highest[row["a"]] = row["total"]
    # A pair of one block only is counted there.
    shared = totals.where("total > n").select("block", "pair", "total")
    return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_finish(highest), _RESULT)
