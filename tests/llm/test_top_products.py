"""Largest inner products against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.top_products import fixed_point, largest_products

SCHEMA = "vec_id long, vector array<long>, score string, length string"


def all_pairs(rows, every, k):
    expected = set()
    for q, query in rows:
        if q % every:
            continue
        scored = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != q and len(v) == len(query)]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])}
    return expected


def test_equals_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    # Lengths differ by a factor of a thousand, many vectors are copies, and small numbers make ties.
    rows = [(i, [int(x) for x in rng.normal(0, 10 ** rng.uniform(0, 3), 6)]) for i in range(500)]
    rows += [(i, rows[7][1]) for i in range(500, 900)] + [(i, [int(x) for x in rng.integers(-1, 2, 6)]) for i in range(900, 1200)]
    rows += [(1200, [5, 5]), (1205, [0, 0]), (1210, [0] * 6), (1215, [2**20] * 6)]
    odd = [(None, [1] * 6), (2000, None), (2005, [1, None, 1, 1, 1, 1]), (2010, [2**40] * 6), (3, rows[3][1])]
    df = spark.createDataFrame([(i, v, "taken", "taken") for i, v in rows + odd], SCHEMA)
    for sizes in ({}, {"shard_rows": 150, "block_rows": 100}):
        found = largest_products(df, df.where("vec_id % 5 = 0"), k=4, **sizes)
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        assert {tuple(r) for r in found.collect()} == all_pairs(rows, 5, 4)
        assert found.count() == len(all_pairs(rows, 5, 4))
    assert largest_products(df.limit(0), df).count() == largest_products(df, df.limit(0)).count() == 0


def test_fixed_point_rounds_down(spark):
    rows = [([0.5, -0.0001],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v")))
    assert [r[0] for r in df.collect()] == [[512, -1], None, None, None, None, []]
