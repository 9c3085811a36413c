"""Similar embeddings against comparing all pairs."""

import numpy as np

from starmart.llm.embedding_join import similar_vectors


def linked(rows, least):
    """(id, links, component, kept) of each row by comparing every pair."""
    group = {r[0]: r[0] for r in rows}

    def usable(row):
        i, v, label = row
        return i is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)

    counts = [0] * len(rows)
    for x, a in enumerate(rows):
        for y, b in enumerate(rows[:x]):
            if usable(a) and usable(b) and a[2] == b[2] and len(a[1]) == len(b[1]):
                u, v = np.array(a[1], float), np.array(b[1], float)
                if u @ v / (np.linalg.norm(u) * np.linalg.norm(v)) >= least:
                    counts[x], counts[y] = counts[x] + 1, counts[y] + 1
                    low, high = sorted((group[a[0]], group[b[0]]))
                    group = {i: low if g == high else g for i, g in group.items()}
    return sorted(((i, n, group[i], group[i] == i) for (i, _, _), n in zip(rows, counts)), key=str)


def test_join_matches_all_pairs(spark):
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(12, 10))
    rows = [(i, (centers[i % 12] + draw.normal(scale=0.12, size=10)).astype(np.float32).tolist(), i % 3) for i in range(400)]
    rows += [(1_000 + i, rows[5][1], rows[5][2]) for i in range(60)]  # one vector many times
    rows += [(2_000, [2 * x for x in rows[5][1]], rows[5][2]), (2_001, rows[5][1], None), (2_002, None, 1), (2_003, [], 1),
             (2_004, [0.0] * 10, 1), (2_005, [float("nan")] + [1.0] * 9, 1), (2_006, [None] + [1.0] * 9, 1),
             (2_007, [1e38] * 10, 1), (2_008, [1e-30] * 10, 1), (2_009, [1.0, 1.0], 1), (2_010, [2.0, 2.0], 1),
             (2_011, [float("inf")] * 10, 1), (None, rows[5][1], rows[5][2])]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, label int, size int, h1 int")
    got = sorted(map(tuple, similar_vectors(frame, block_vectors=16).collect()), key=str)
    want = [(i, n, c, True if i is None else k) for i, n, c, k in linked(rows, 0.98)]
    assert sum(n for _, n, _, _ in want) > 60 * 60
    assert got == want
    assert similar_vectors(frame.limit(0)).count() == 0
