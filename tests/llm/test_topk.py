"""Top-k search against scoring every pair."""

from __future__ import annotations

import numpy as np

from railwatch.llm import topk
from railwatch.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, queries, k):
    found = {}
    for q, v in queries:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
        found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def test_matches_every_pair_with_ties_and_repeats(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-20, 20, (5, 30))
    rows = [(i, [float(x) for x in centres[i % 5] + rng.integers(-3, 4, 30)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(40)] + [(900, [1.0, 2.0]), (901, [2.0, 2.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + rows[:5]], SCHEMA)
    vectors = usable_vectors(table)
    found = topk.search(vectors, vectors.where("vec_id % 20 = 0"), k=7, block_rows=60).toPandas()
    expected = brute(rows, [(i, v) for i, v in rows if i % 20 == 0], 7)
    got = {q: list(zip(g["vec_id"], g["score"])) for q, g in found.sort_values("rank").groupby("query_id")}
    assert got == expected


def test_bounds_hold(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(50, 19)), rng.normal(size=(60, 19)) * 3
    for segments in (1, 4, 16, 40):
        bound = topk.segment_statistics(a, segments) @ topk.segment_statistics(b, segments).T
        assert (bound >= a @ b.T - 1e-9).all()


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, []), (None, [1.0, 1.0]), (6, [0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    assert sorted(r["vec_id"] for r in usable_vectors(table).collect()) == [0, 6]
    assert [r["vec_id"] for r in usable_vectors(table, zero=False).collect()] == [0]
    empty = usable_vectors(table.limit(0))
    assert topk.search(empty, empty).count() == 0
