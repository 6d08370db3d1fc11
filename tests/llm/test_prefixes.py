"""The tree of shared beginnings against one built from whole sequences."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.prefixes import SlotTable, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"


def plain_tree(talks):
    """Node -> its numbers; a node is a sequence of turns."""
    members, parts = {}, {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    for node in members:
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        ends = sorted(c for c in members[node] if len(talks[c]) == len(node))
        parts[min(members[node]), len(node)] = (parent, len(members[node]), len(children), len(leaves), saved, ends)
    return parts


@pytest.mark.parametrize("shard_rows", [1, 40, 200_000])
def test_equals_a_tree_of_whole_sequences(spark, rng, shard_rows):
    # Made-up chat turns: few different ones, so that many beginnings are shared.
    talks = {i: [(rng.choice(["user", "assistant"]), rng.choice(["é", "yes"])) for _ in range(rng.randint(0, 6))] for i in range(150)}
    talks |= {i: talks[3] for i in range(200, 260)} | {300: [("", "")], 301: [("", ""), ("user", "x" * 5000)]}
    rows = [(c, t, *turn, "taken", "taken") for c, turns in talks.items() for t, turn in enumerate(turns)]
    # Null numbers come first, and null roles and texts count as empty.
    rows = [(c, None if c == 301 and t == 0 else t, r or None, x or None, *more) for c, t, r, x, *more in rows]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + [(None, 1, "user", "lost", "", "")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    tree = prefix_tree(df.repartition(5), ids, shard_rows)
    ends = {}
    for r in sorted(tree.ends.collect(), key=lambda r: r.members[0]):
        ends.setdefault((r.conv_id, r.depth), []).extend(r.members)
    got = {(r[0], r[1]): (*r[2:], ends.get((r[0], r[1]), [])) for r in tree.nodes.collect()}
    assert got == plain_tree(talks)
    assert tree.nodes.count() == len(got)
    assert prefix_tree(df.limit(0)).nodes.count() == 0


def test_every_digest_has_its_own_slot():
    digests = np.unique(np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64), axis=0)
    table = SlotTable(digests)
    assert sorted(table.slots(digests)) == list(range(len(digests)))
    with pytest.raises(KeyError):
        table.slots(digests[:1] + np.uint64(1))
