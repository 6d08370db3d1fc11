"""Nearest neighbours by inner product, with a vantage-point tree for each shard.

Vectors get one more component that makes them all equally long.  Nearest by
distance is then the same as largest by inner product, and the triangle
inequality tells which parts of a tree cannot hold a nearer vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read

LEAF = 256


class VantagePointTree:
    """Distinct vectors in a tree: each node splits them by distance from one of them."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        self.squares = (vectors**2).sum(axis=1)
        self.longest = self.squares.max(initial=0.0)
        self.lift = np.sqrt(np.maximum(self.longest - self.squares, 0))
        self.random = np.random.default_rng(seed)
        self.root = self._split(np.arange(len(vectors)))

    def _split(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        centre = int(self.random.choice(members))
        product = self.vectors[members] @ self.vectors[centre] + self.lift[members] * self.lift[centre]
        distance = np.sqrt(np.maximum(2 * self.longest - 2 * product, 0))
        order = np.argsort(distance, kind="stable")
        half = len(members) // 2
        return (
            centre, distance[order[half - 1]], distance[order[half]],
            self._split(members[order[:half]]), self._split(members[order[half:]]),
        )

    def nearest(self, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors with the largest inner product for each query: their products and numbers.

        A subtree is skipped if its least possible distance times ``factor`` exceeds
        the k-th distance so far.  One is exact; more skips more and may miss some.
        Free places hold minus infinity and -1.
        """
        self.queries, self.factor = queries, factor
        self.lengths = (queries**2).sum(axis=1)
        self.best = np.full((len(queries), k), -np.inf)
        self.which = np.full((len(queries), k), -1)
        self._visit(self.root, np.arange(len(queries)))
        return self.best, self.which

    def _radius(self, asked: np.ndarray) -> np.ndarray:
        """Distance of the k-th vector found so far, a little more for rounding."""
        square = self.lengths[asked] + self.longest - 2 * self.best[asked, -1]
        return np.sqrt(np.maximum(square, 0)) * (1 + 1e-9) + 1e-7

    def _visit(self, node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if isinstance(node, np.ndarray):
            products = self.queries[asked] @ self.vectors[node].T
            better = (products >= self.best[asked, -1:]).any(axis=1)
            asked, products = asked[better], products[better]
            products = np.hstack([self.best[asked], products])
            numbers = np.hstack([self.which[asked], np.broadcast_to(node, (len(asked), len(node)))])
            order = np.lexsort((numbers, -products), axis=1)[:, : self.best.shape[1]]
            self.best[asked] = np.take_along_axis(products, order, axis=1)
            self.which[asked] = np.take_along_axis(numbers, order, axis=1)
            return
        centre, inner, outer, near, far = node
        square = self.lengths[asked] + self.longest - 2 * (self.queries[asked] @ self.vectors[centre])
        distance = np.sqrt(np.maximum(square, 0))
        inside = distance <= (inner + outer) / 2
        self._visit(near, asked[inside])
        self._visit(far, asked[~inside])
        rest = (outer - distance) * self.factor <= self._radius(asked)
        self._visit(far, asked[inside & rest])
        rest = (distance - inner) * self.factor <= self._radius(asked)
        self._visit(near, asked[~inside & rest])


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
    """Query, vector and inner product of each query's ``k`` nearest in one shard, itself excluded."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Equal vectors share one place in the tree; only their smallest ids can be among the nearest.
    _, first, same = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    first_order = np.argsort(first)
    renumbered = np.empty_like(first_order)
    renumbered[first_order] = np.arange(len(first))
    place = renumbered[same.ravel()]
    by_place = np.argsort(place, kind="stable")
    starts = np.searchsorted(place[by_place], np.arange(len(first) + 1))
    tree = VantagePointTree(vectors[first[first_order]])
    _, which = tree.nearest(queries, k + 1, factor)
    query, column = np.nonzero(which >= 0)
    group = which[query, column]
    size = np.minimum(starts[group + 1] - starts[group], k + 1)
    nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    query, member = np.repeat(query, size), by_place[np.repeat(starts[group], size) + nth]
    score = (queries[query] * vectors[member]).sum(axis=1)
    keep = ids[member] != query_ids[query]
    query, member, score = query[keep], member[keep], score[keep]
    order = np.lexsort((ids[member], -score, query))
    query, member, score = query[order], member[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    top = rank < k
    return query_ids[query[top]], ids[member[top]], score[top]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
    factor: float = 1.0, shard_rows: int = 8_192, block_rows: int = 16_384,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    The nearest have the largest inner product, ties go to the smaller id.  Every
    query meets every shard: queries come in blocks of about ``block_rows``, vectors
    in shards of about ``shard_rows``, and one task holds one of each.  Vectors that
    are null, all zero or hold a null or non-finite component take no part, nor do
    null ids.  Only vectors of the query's own length are compared.  Repeated
    rows count as one.  Other columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("vector")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & vector.isNotNull())
            .where(finite & F.exists(vector, lambda x: x != 0))
            .distinct().withColumn("dim", F.size("vector"))
        )

    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.withColumn("shard", part(shards)).withColumn("block", each(blocks))
    asked = queries.withColumn("block", part(blocks)).withColumn("shard", each(shards))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(left) and len(right):
            found = search_shard(
                left["id"].to_numpy(), np.stack(left["vector"]), right["id"].to_numpy(), np.stack(right["vector"]), k, factor
            )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("dim", "shard", "block")
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is a multiple of ``every``."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
