"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import staged


def _pointed(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Point a node's neighbours at the smallest node around it.

    ``to_larger`` moves each node's larger neighbours, the other step its smaller
    ones and the node itself.  Alternating the two turns every component into a
    star around its smallest node.
    """
    high_low = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where("node <> near")
    if to_larger:
        high_low = high_low.unionByName(high_low.select(F.col("near").alias("node"), F.col("node").alias("near")))
    centre = high_low.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    joined = high_low.join(centre, "node")
    if to_larger:
        moved = joined.where("near > node").select(F.col("least").alias("a"), F.col("near").alias("b"))
    else:
        moved = joined.select(F.col("least").alias("a"), F.col("near").alias("b")).unionByName(
            centre.select(F.col("least").alias("a"), F.col("node").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of the edges ``a``, ``b``."""
    known = None
    while True:
        edges = staged(_pointed(_pointed(edges, True), False), "components")
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == known or not seen[0]:
            centres = edges.select("a").distinct()
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                centres.select(F.col("a").alias("node"), F.col("a").alias("component"))
            )
        known = seen
