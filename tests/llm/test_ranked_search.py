"""Ranked search against scoring every document."""

import collections
import math
import random
import re

import numpy as np
import pytest

from starmart.llm import ranked_search
from starmart.llm.ranked_search import pack_numbers, rank_documents, unpack_numbers

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(docs, items, best):
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holders = collections.Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        hits = []
        for i, c in counted:
            norm = 100 - 25 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                        for t in terms(text) if c[t])
            hits += [(-score, i is None, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(hits, key=lambda h: (h[0], h[1], h[2] or 0))[:best], 1)]
    return sorted(out, key=str)


def test_numbers_round_trip():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**31, 5])
    assert (unpack_numbers(pack_numbers(values)[0]) == values).all() and len(unpack_numbers(np.zeros(0, np.uint8))) == 0


@pytest.mark.parametrize("queries_per_pass", [3, 5_000])
def test_search_matches_scoring_every_document(spark, monkeypatch, queries_per_pass):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", queries_per_pass)
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    common = [1 / (k + 1) for k in range(300)]
    docs = [(i, " ".join(draw.choices(vocabulary, common, k=draw.randint(1, 80)))) for i in range(2_000)]
    # Odd rows: copies that tie, repeated and missing ids, no terms, other scripts, a very long text.
    docs += [(i + 5_000, t) for i, t in docs[:40]] + [(7, "w7 w8"), (None, "w7 w8 W9"), (9_000, None), (9_001, " .,"),
                                                      (9_002, "ÉTÉ été 日本 w250"), (9_003, "w1 w290 " * 40_000)]
    items = [("a", "w0 w1 w2 w250 w299"), ("a", "w0 w1 w2 w250 w299"), ("b", "W7, w8! w7"), ("c", None), ("d", "unknown"),
             ("e", "été 日本"), (None, " ".join(vocabulary[::3])), ("f", "w0"), ("g", "w290 w291 w292 w0")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, n_terms int")
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, doc_id int")
    got = rank_documents(frame, queries, best=5, shard_bytes=20_000)
    assert sorted(map(tuple, got.collect()), key=str) == ranked(docs, set(items), 5)
    assert rank_documents(frame.limit(0), queries).count() == rank_documents(frame, queries.limit(0)).count() == 0
