"""Count the tokens of each document in flat token files that have no index.

A file is nothing but 16-bit token ids with a separator id after each document. Files are cut
into blocks of fixed size; each block is searched for separators as one array. A document may
span blocks, so a prefix scan over the blocks of a file carries on how many separators, and
which last one, lie before each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import Workspace, open_store, spread
from starmart.llm.token_ids import encoded, tokenizer_file

SEPARATOR = 0xFFFF
BLOCK_TOKENS = 4 << 20


def _write(folder: str, path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ordinal = f"{folder}/{uuid.uuid4().hex}.tokens", 0
        store, where = open_store(name)
        with store.open_output_stream(where) as out:
            for doc_ids, ids, _ in encoded(batches, path, SEPARATOR):
                out.write(ids.astype("<u2").tobytes())
                n = len(doc_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * n), pa.array(np.arange(ordinal, ordinal + n)), doc_ids],
                    ["file", "ordinal", "doc_id"])
                ordinal += n
    return run


def write_token_files(docs: DataFrame, space: Workspace, path: str | None = None) -> DataFrame:
    """Write the documents as flat token files; lists which file holds which document, in order."""
    store, where = open_store(f"{space.path}/token-files")
    store.create_dir(where)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return space.save(docs.select("doc_id", "text").mapInArrow(
        _write(f"{space.path}/token-files", path or tokenizer_file()),
        f"file string, ordinal long, doc_id {kind}"), "files")


def _cut(block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, where = open_store(name)
                starts = np.arange(0, store.get_file_info(where).size // 2, block_tokens)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(starts)), pa.array(starts, pa.int64())],
                                                 ["file", "start"])
    return run


def _scan(block_tokens: int, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, where = open_store(name)
                with store.open_input_file(where) as file:
                    file.seek(2 * start)
                    found = start + np.flatnonzero(np.frombuffer(file.read(2 * block_tokens), "<u2") == separator)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([start]), pa.array([found])],
                                                 ["file", "start", "ends"])
    return run


def document_lengths(files: DataFrame, block_tokens: int = BLOCK_TOKENS, separator: int = SEPARATOR) -> DataFrame:
    """Tokens of every document of flat token files: file, ordinal (from 0) and n_tokens.

    ``files`` has the column file. Separators are not counted; tokens after the last separator
    belong to no document.
    """
    blocks = files.select("file").distinct().mapInArrow(_cut(block_tokens), "file string, start long")
    found = (spread(blocks, "file", "start")
             .mapInArrow(_scan(block_tokens, separator), "file string, start long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "file", "ends", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)).alias("last"))
    sizes = F.zip_with("ends", F.concat(F.array("last"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))),
                       lambda end, previous: end - previous - 1)
    return (carried.where(F.size("ends") > 0)
            .select("file", "earlier", F.posexplode(sizes).alias("at", "n_tokens"))
            .select("file", (F.col("earlier") + F.col("at")).alias("ordinal"), "n_tokens"))


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``docs`` (doc_id, text) as flat token files and count each document's tokens from them.

    Returns doc_id and n_tokens; a null or blank text has none. Repeated rows are counted each.
    """
    listed = write_token_files(docs, Workspace(docs.sparkSession, "token-counts"), path)
    return listed.join(document_lengths(listed), ["file", "ordinal"]).select("doc_id", "n_tokens")
