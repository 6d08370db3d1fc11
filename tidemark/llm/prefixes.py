"""The tree of all beginnings that conversations share.

Each distinct sequence of first turns is a node.  Conversations are cut into
shards of neighbouring ids.  A shard gives each beginning a place in flat
arrays by a minimal perfect hash of its digest, and counts there.  Nodes that
several shards know are then added up by digest.  Totals over subtrees are
summed in the same arrays, from the deepest nodes up through the place of
each node's parent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import staged

SHARD_ROWS = 200_000
PLACES = (
    "shard long, x long, y long, parent_x long, parent_y long, depth long, conv_id long, members long, bytes long, "
    "inner boolean, ended array<long>"
)
SUMS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)


class PrefixTree(NamedTuple):
    """``nodes`` has one row per node; ``ends`` lists the conversations that end at each.

    ``ends`` has ``conv_id`` and ``depth`` of the node and an ascending list
    ``members``.  A node where many conversations end has several rows, whose
    lists cover ids that don't overlap.
    """

    nodes: DataFrame
    ends: DataFrame


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SlotTable:
    """A minimal perfect hash: each of n distinct digests gets its own slot from 0 to n - 1.

    Digests that are alone on a spot of the first level stay there; the others
    try again on the next, smaller one.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken = digests, 0
        while len(left):
            spot = self._spots(left, len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(spot, minlength=2 * len(left) + 1) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            taken += int(alone.sum())
            left = left[~alone[spot]]
        self.digests = np.empty_like(digests)
        self.digests[self._find(digests)] = digests

    @staticmethod
    def _spots(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(digests[:, 0] ^ mixed(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, places in enumerate(self.levels):
            slots[left] = places[self._spots(digests[left], level, len(places))]
            left = left[slots[left] < 0]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slots of known digests; each is checked against the digest stored there."""
        slots = self._find(digests)
        if (slots < 0).any() or (self.digests[slots] != digests).any():
            raise KeyError("a digest is not in the table")
        return slots


def _digests(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row the digest of its conversation so far and its depth, and the rows where conversations start.

    A digest adds up the turns' hashes, each mixed with its depth.
    """
    starts = np.flatnonzero(~rows["is_turn"].to_numpy(bool))
    begin = np.repeat(starts, np.diff(np.append(starts, len(rows))))
    depth = np.arange(len(rows)) - begin
    digests = np.empty((len(rows), 2), np.uint64)
    for lane, name in enumerate(("a", "b")):
        steps = mixed(rows[name].to_numpy(np.int64).view(np.uint64) ^ mixed(depth.astype(np.uint64)))
        steps[starts] = 0
        total = np.cumsum(steps, dtype=np.uint64)
        digests[:, lane] = total - total[begin]
    return digests, depth, starts


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes that the conversations of one shard pass, as described by ``PLACES``."""
    digests, depth, starts = _digests(rows)
    table = SlotTable(np.unique(digests, axis=0))
    slot = table.slots(digests)
    conv, size = rows["conv_id"].to_numpy(np.int64), len(table.digests)
    first = np.empty(size, np.int64)
    first[slot[::-1]] = np.arange(len(rows))[::-1]
    parent = np.where(depth[first] > 0, slot[first - 1], slot[first])
    last = np.append(starts[1:], len(rows)) - 1
    order = np.argsort(slot[last], kind="stable")
    ended = np.split(conv[last][order], np.searchsorted(slot[last][order], np.arange(1, size)))
    inner = np.bincount(parent[depth[first] > 0], minlength=size) > 0
    signed = table.digests.view(np.int64)
    return pd.DataFrame({
        "shard": conv[0], "x": signed[:, 0], "y": signed[:, 1],
        "parent_x": signed[parent, 0], "parent_y": signed[parent, 1], "depth": depth[first], "conv_id": conv[first],
        "members": np.bincount(slot, minlength=size), "bytes": rows["bytes"].to_numpy(np.int64)[first],
        "inner": inner, "ended": [ids if len(ids) else None for ids in ended],
    })


def _shards(batches: Iterator[pd.DataFrame], shard_rows: int) -> Iterator[pd.DataFrame]:
    """Cut sorted rows into shards of about ``shard_rows``, between conversations."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= shard_rows:
            rows = pd.concat(held, ignore_index=True)
            cut = int(np.flatnonzero(~rows["is_turn"].to_numpy(bool))[-1])
            if cut:
                yield rows[:cut].reset_index(drop=True)
            held = [rows[cut:]]
    rows = pd.concat(held, ignore_index=True) if held else []
    if len(rows):
        yield rows


def subtree_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """What one shard adds to the totals of its nodes, as described by ``SUMS``.

    A node counts in the shard of its smallest member alone, which knows all
    nodes above it.
    """
    table = SlotTable(rows[["x", "y"]].to_numpy(np.int64).view(np.uint64))
    slot = table.slots(rows[["x", "y"]].to_numpy(np.int64).view(np.uint64))
    rows = rows.iloc[np.argsort(slot)]
    parent = table.slots(rows[["parent_x", "parent_y"]].to_numpy(np.int64).view(np.uint64))
    depth, conv = rows["depth"].to_numpy(), rows["conv_id"].to_numpy()
    own = (rows["home"] == rows["shard"]).to_numpy()
    children = np.bincount(parent[own & (depth > 0)], minlength=len(rows))
    leaves = (own & ~rows["inner"].to_numpy(bool)).astype(np.int64)
    saved = np.where(own, (rows["members"] - 1) * rows["bytes"], 0).astype(np.int64)
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        if depth[level[0]] > 0:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
    above = pd.Series(conv[parent], dtype="Int64").where(depth > 0)
    return pd.DataFrame({
        "conv_id": conv, "depth": depth, "parent_conv_id": above, "n_convs": rows["members"].to_numpy(),
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
    })


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> PrefixTree:
    """The tree of shared beginnings of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken by
    number, nulls first.  ``conversations`` may name further ``conv_id`` that
    have no turns.  A node is named by its smallest member ``conv_id`` and its
    ``depth``; the root, which all conversations share, has depth 0.

    ``n_convs`` counts the conversations that begin with the node, ``n_children``
    its children and ``n_leaves`` the childless nodes of its subtree.
    ``saved_tokens`` is what storing each turn of the subtree once saves, in
    UTF-8 bytes.  Null roles and texts count as empty, rows without ``conv_id``
    are left out, and without any conversation there is no node.  Turns with
    the same number come in an order that depends on their content alone.
    Other columns are ignored.

    Texts are hashed where they are read, so only digests are shuffled.  A
    conversation is never split between shards.
    """
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select(
        conv_id, F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"),
    ).where(F.col("conv_id").isNotNull())
    ids = turns.select(conv_id)
    if conversations is not None:
        ids = ids.unionByName(conversations.select(conv_id))
    zero = F.lit(0).cast("long")
    starts = ids.where(F.col("conv_id").isNotNull()).distinct().select(
        "conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"),
        zero.alias("a"), zero.alias("b"), zero.alias("bytes"),
    )
    rows = hashed.unionByName(starts).repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", F.col("turn").asc_nulls_first(), "a", "b"
    )

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(shard_nodes, _shards(batches, shard_rows))

    known = staged(rows.mapInPandas(places, PLACES), "shard-nodes")
    # Shards follow each other by id, so the one that holds the smallest member has the smallest number.
    nodes = staged(
        known.groupBy("x", "y").agg(
            F.min("conv_id").alias("conv_id"), F.min("shard").alias("home"), F.sum("members").alias("members"),
            F.bool_or("inner").alias("inner"),
        ),
        "nodes",
    )
    placed = known.select("shard", "x", "y", "parent_x", "parent_y", "depth", "bytes").join(nodes, ["x", "y"])
    sums = placed.groupBy("shard").applyInPandas(subtree_sums, SUMS)
    totals = sums.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
    )
    ends = known.where(F.col("ended").isNotNull()).select("x", "y", "depth", F.col("ended").alias("members"))
    return PrefixTree(totals, ends.join(nodes.select("x", "y", "conv_id"), ["x", "y"]).select("conv_id", "depth", "members"))
