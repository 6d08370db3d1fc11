"""Nearest neighbours against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.neighbours import nearest_neighbours


def expected(rows, asked, k):
    good = {i: np.array(v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    found = set()
    for q in asked:
        if q in good:
            near = sorted((-(good[q] * v).sum(), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            found |= {(q, rank + 1, i) for rank, (_, i) in enumerate(near[:k])}
    return found


@pytest.mark.parametrize("factor", [1.0, 1.5])
def test_matches_every_pair(spark, factor):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + 0.3 * rng.normal(size=6)).tolist()) for i in range(1500)]
    rows += [(i, [0.5] * 6) for i in range(2000, 2060)]  # ties
    # Made up for the tests: vectors that take no part, and one of another length.
    rows += [(3000, None), (3001, []), (3002, [0.0] * 6), (3003, [1.0, None] * 3), (3004, [float("nan")] * 6),
             (3005, [float("inf")] * 6), (None, [1.0] * 6), (3006, [1.0, 2.0]), (2000, [0.5] * 6)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    result = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 2999"), k=7, factor=factor, shard_rows=600, block_rows=30)
    got = {(r["query_id"], r["rank"], r["vec_id"]) for r in result.collect()}
    want = expected(rows, [i for i, _ in rows if i is not None and (i % 50 == 0 or i > 2999)], 7)
    if factor == 1:
        assert got == want
    pairs = lambda found: {(q, i) for q, _, i in found}
    assert len(pairs(got) & pairs(want)) >= 0.9 * len(want)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(empty, empty).count() == 0
