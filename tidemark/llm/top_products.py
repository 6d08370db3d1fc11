"""Exact search for the largest inner products among whole-number vectors.

No product exceeds the two lengths multiplied.  So the longest vectors are
searched first, and what they yield tells which shorter ones can be left out.
Inside a shard, vectors are turned so that most of their length lies in the
first few components.  A product over those, plus the lengths of the rest,
bounds the whole product.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read, staged

CHUNK = 1024
# Share of the squared lengths that the first components hold after turning.
HEAD_SHARE = 0.7
# Room for rounding in the bounds, relative to the lengths.
SLACK = 1e-9
LONGEST = 2.0**31
FOUND = "query_id long, vec_id long, score long"


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and product of each query's ``k`` largest in one shard, itself excluded.

    Products below a query's floor may be left out.
    """
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    # The right singular vectors, largest first.
    plain = vectors.astype(float)
    energy, turn = np.linalg.eigh(plain.T @ plain)
    energy, turn = np.cumsum(np.maximum(energy[::-1], 0)), turn[:, ::-1]
    head = int(np.searchsorted(energy, HEAD_SHARE * energy[-1])) + 1 if len(energy) else 0
    turned, asked = plain @ turn, queries.astype(float) @ turn
    rest, asked_rest = (np.sqrt((x[:, head:] ** 2).sum(axis=1)) for x in (turned, asked))
    asked_lengths = np.sqrt((asked**2).sum(axis=1))

    floors = floors.copy()
    query, vector, score = (np.zeros(0, np.int64) for _ in range(3))
    for start in range(0, len(ids), CHUNK):
        slack = SLACK * asked_lengths * lengths[start] + SLACK
        active = np.flatnonzero(asked_lengths * lengths[start] + slack >= floors)
        if not len(active):
            break
        chunk = slice(start, start + CHUNK)
        low = (floors - slack)[active, None]
        part = asked[active, :head] @ turned[chunk, :head].T
        near = np.flatnonzero((part + asked_rest[active, None] * rest[chunk] >= low).any(axis=0))
        whole = part[:, near] + asked[active, head:] @ turned[chunk][near, head:].T
        whole[query_ids[active, None] == ids[chunk][near]] = -np.inf
        if len(near) > k:
            low = np.maximum(low, -np.partition(-whole, k - 1, axis=1)[:, k - 1 : k] - slack[active, None])
        q, v = np.nonzero((whole >= low) & (whole > -np.inf))
        q, v = active[q], near[v] + start
        query, vector = np.append(query, q), np.append(vector, v)
        score = np.append(score, (queries[q] * vectors[v]).sum(axis=1))
        order = np.lexsort((ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == k - 1
        floors[query[last]] = np.maximum(floors[query[last]], score[last])
        query, vector, score = (x[place < k] for x in (query, vector, score))
    return query_ids[query], ids[vector], score


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One vector per id, with its number of components and its length."""
    vector = F.col(vector_col)
    whole = df.select(F.col(id_col).cast("long").alias("id"), vector.cast("array<long>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    one = whole.groupBy("id").agg(F.min("vector").alias("vector"))
    return one.select("*", F.size("vector").alias("dim"), _length("vector").alias("length")).where(
        F.col("length") < LONGEST
    )


def _largest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", k: int = 10,
    shard_rows: int = 8_192, block_rows: int = 4_096, most_bands: int = 64,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` largest inner products.

    Vectors hold whole numbers and scores are exact.  Ties go to the smaller
    id, and a query never finds its own id.  Vectors are cut by length into at
    most ``most_bands`` bands, and those into shards of about ``shard_rows``.
    Queries come in blocks of about ``block_rows``; a task holds one shard and
    one block.  The band of the longest vectors is searched first; after that
    a query only meets bands long enough to hold a larger product.

    Vectors that are null, hold a null or are 2^31 or longer take no part, nor
    do null ids.  Of several vectors with one id the smallest counts.  Only
    vectors of the query's own number of components are compared.  Other
    columns are ignored.
    """
    vectors, queries = _usable(vectors, id_col, vector_col), staged(_usable(queries, id_col, vector_col), "queries")
    # Of equal vectors only the smallest ids can be found, one more than k because a query leaves itself out.
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    vectors = staged(vectors, "vectors")
    count, asked = vectors.count(), queries.count()
    if not count or not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    cuts = min(most_bands, -(-count // shard_rows))
    shares = [1 - i / cuts for i in range(1, cuts)]
    limits = vectors.agg(F.percentile_approx("length", shares)).first()[0] if shares else []
    band = sum(((F.col("length") < limit).cast("int") for limit in limits), F.lit(0))
    vectors = vectors.withColumn("band", band)
    # One row per band, at most most_bands of them.
    bands = {
        r.band: (-(-r.rows // shard_rows), r.longest)
        for r in vectors.groupBy("band").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).collect()
    }
    shards = F.create_map(*[F.lit(x) for b, (n, _) in bands.items() for x in (b, n)])
    blocks = -(-asked // block_rows)
    keys = ("dim", "band", "shard", "block")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = (np.zeros(0, np.int64),) * 3
        if len(left) and len(right):
            found = search_shard(
                left["id"].to_numpy(), np.stack(left["vector"]), right["id"].to_numpy(), np.stack(right["vector"]),
                right["floor"].to_numpy(), k,
            )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    def searched(asked: DataFrame, which: list[int]) -> DataFrame:
        """Search the bands ``which`` for the queries that may find something there."""
        meets = [
            F.when(
                F.col("length") * (longest * (1 + SLACK)) + SLACK >= F.col("floor"),
                F.struct(F.lit(b).alias("band"), F.lit(n).alias("shards")),
            )
            for b, (n, longest) in bands.items() if b in which
        ]
        right = asked.select("*", F.explode(F.array_compact(F.array(*meets))).alias("meet")).select(
            "id", "vector", "dim", "floor", F.col("meet.band"),
            F.explode(F.sequence(F.lit(0), F.col("meet.shards") - 1)).alias("shard"),
            F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        )
        left = vectors.where(F.col("band").isin(which)).select(
            "id", "vector", "dim", "band",
            F.pmod(F.xxhash64("id"), shards[F.col("band")]).cast("int").alias("shard"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        )
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)

    first = min(bands)
    found = searched(queries.withColumn("floor", F.lit(-math.inf)), [first])
    if len(bands) > 1:
        found = staged(_largest(found, k).drop("rank"), "longest")
        floors = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
        floor = F.when(F.col("n") == k, F.col("least").cast("double")).otherwise(F.lit(-math.inf))
        others = queries.join(floors.withColumnRenamed("query_id", "id"), "id", "left").withColumn("floor", floor)
        found = found.unionByName(searched(others, [b for b in bands if b != first]))
    return _largest(found, k).select("query_id", "rank", "vec_id", "score")


def fixed_point(vector: Column, scale: int = 1024) -> Column:
    """A vector's components times ``scale``, rounded down; null if one is null or not finite."""
    parts = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).try_cast("long"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, parts)


def largest_embedding_products(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """The 10 largest fixed-point products of each vector whose id is a multiple of ``every``."""
    vectors = read(spark, root, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    return largest_products(vectors, vectors.where(F.col("vec_id") % every == 0))
