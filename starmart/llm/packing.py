"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. The pieces are dealt evenly into groups of about
``GROUP_PIECES`` that pack independently, so no task sees more, and each group wastes less than
one sequence beyond what its lengths force. A group starts from best-fit placement in falling
order and then searches locally: the emptiest sequence gives documents away, by moving one,
exchanging one for a shorter one, or two for one, always into fuller sequences. Every such step
raises the sum of squared fills; sequences that run empty disappear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import Workspace
from starmart.llm.token_ids import encoded, forget_words, id_lists, tokenizer_file

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000
_STUCK = 32


def _best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """Place each length, longest first, where the least room remains; room of every bin."""
    place, room = np.zeros(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    present = 0  # bit r: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = present >> size
        if fitting:
            found = size + (fitting & -fitting).bit_length() - 1
            b = by_room[found].pop()
            if not by_room[found]:
                present &= ~(1 << found)
        else:
            found, b = capacity, len(room)
            room.append(capacity)
        left = room[b] = found - size
        place[i] = b
        if left:
            by_room[left].append(b)
            present |= 1 << left
    return place, room


def _empty_out(place: np.ndarray, lengths: np.ndarray, room: np.ndarray, giver: int, capacity: int) -> bool:
    """Give away the documents of one bin; True when it ran empty."""
    while True:
        own = np.flatnonzero(place == giver)
        if len(own) == 0:
            return True
        others = np.flatnonzero((room[place] > 0) & (place != giver))
        gives = [(i,) for i in own] + list(combinations(own[np.argsort(lengths[own])][:24], 2))
        best, step = 0, None
        for give in gives:
            size = int(lengths[list(give)].sum())
            if len(give) == 1:
                open_bins = np.flatnonzero(room >= size)
                open_bins = open_bins[(open_bins != giver) & (room[open_bins] < capacity)]
                if len(open_bins):
                    best, step = size, (give, open_bins[np.argmin(room[open_bins])], None)
                    break
            back = lengths[others]
            gain = np.where((back < size) & (size - back <= room[place[others]]), size - back, 0)
            if len(gain) and gain.max() > best:
                k = int(np.argmax(gain))
                best, step = int(gain[k]), (give, place[others[k]], others[k])
        if step is None:
            return False
        give, taker, back = step
        place[list(give)] = taker
        if back is not None:
            place[back] = giver
        room[taker] -= best
        room[giver] += best


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The bin of every length (each at most ``capacity``); bins are numbered from 0."""
    place, room = _best_fit(lengths, capacity)
    room = np.array(room, np.int64)
    fewest, bins, stuck = -(-int(lengths.sum()) // capacity), len(room), 0
    for giver in np.argsort(-room, kind="stable").tolist():
        if bins <= fewest or stuck == _STUCK:
            break
        if _empty_out(place, lengths, room, giver, capacity):
            bins, stuck = bins - 1, 0
        else:
            stuck += 1
    return np.unique(place, return_inverse=True)[1]


def _pieces(path: str, capacity: int, last: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, bounds in encoded(batches, path, last):
            rows = [(i, p, at - a, min(capacity, b - at))
                    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                    for p, at in enumerate(range(a, b, capacity))]
            doc, piece, start, length = (pa.array(x, pa.int64()) for x in zip(*rows))
            lists = id_lists(ids, np.concatenate([[0], np.cumsum(length.to_numpy())]))
            yield pa.RecordBatch.from_arrays([doc_ids.take(doc), piece.cast(pa.int32()), start, length, lists],
                                             ["doc_id", "piece", "start", "length", "ids"])
    return run


def _pack_group(rows: pa.Table) -> pa.Table:
    forget_words()  # this worker may have encoded texts before; it needs the memory now
    lengths = rows.column("length").to_numpy()
    sequence = (rows.column("part").to_numpy() << 32) + pack(lengths)
    offset = pd.Series(lengths).groupby(sequence).cumsum().to_numpy() - lengths
    return (rows.drop_columns("part").append_column("sequence_id", pa.array(sequence, pa.int64()))
            .append_column("offset", pa.array(offset, pa.int64())))


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   last: int = 0) -> DataFrame:
    """Assign every document to training sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. A document's tokens are the ids of
    its whole text (null: empty), then the id ``last``. Returns one row per piece: doc_id, piece
    (from 0), start (tokens of the document before it), length, ids (its tokens), sequence_id and
    offset (place in the sequence). Repeated rows are packed each.
    """
    space = Workspace(docs.sparkSession, "packing")
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids array<int>"
    pieces = space.save(docs.select("doc_id", "text").mapInArrow(
        _pieces(path or tokenizer_file(), capacity, last), columns), "pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // GROUP_PIECES))
    dealt = rest.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    packed = dealt.groupBy("part").applyInArrow(_pack_group, f"{columns}, sequence_id long, offset long")
    return full.union(packed)
