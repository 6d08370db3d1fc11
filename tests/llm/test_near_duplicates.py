"""Near duplicates against comparing every pair of shingle multisets."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

import pytest

from llm_rows import ODD, document, prose
from tidemark.llm import near_duplicates
from tidemark.llm.components import components
from tidemark.llm.near_duplicates import _linked, bag_signatures, drop_near_duplicates, duplicate_groups, overlap


def bag(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def similarity(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def expected(docs, threshold=0.8):
    bags, group = [bag(d[1]) for d in docs], list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if group[i] != group[j] and similarity(bags[i], bags[j]) >= threshold:
                group = [group[j] if g == group[i] else g for g in group]
    return group


def edited(rng, text, n):
    words = text.split()
    for at in rng.sample(range(len(words)), n):
        words[at] = "edited" + str(rng.random())[2:6]
    return " ".join(words)


def test_groups_match_every_pair(as_docs, rng):
    docs, texts = [], [prose(rng, 200) for _ in range(12)]
    for text in texts:
        # One edited word changes five shingles: some of these pairs are above the threshold, some below.
        docs += [text, text.upper() + "!", *(edited(rng, text, n) for n in (1, 2, 3, 12))]
    chain = prose(rng, 300).split()
    docs += [" ".join(chain[i : i + 240]) for i in (0, 20, 40, 60)]
    docs += ["from " * 400, "from " * 390, "from " * 100, "tiny text", "Tiny, text", prose(rng, 20_000)]
    rows = ODD + [document(i, t) for i, t in enumerate(docs)]
    got = duplicate_groups(as_docs(rows)).collect()
    assert len(got) == len(rows) and sum(r["first"] for r in got) == len(set(expected(rows)))
    want: dict = {}
    for row, group in zip(rows, expected(rows), strict=True):
        want.setdefault(group, []).append(-1 if row[0] is None else row[0])
    found = sorted((-1 if r["id"] is None else r["id"], -1 if r["group_id"] is None else r["group_id"], r["group_size"]) for r in got)
    assert found == sorted((i, min(g), len(g)) for g in want.values() for i in g)

    kept = drop_near_duplicates(as_docs(rows))
    assert kept.count() == len(want) and kept.schema == as_docs(rows).schema


def test_every_similar_pair_of_a_large_bucket_is_found(spark, rng):
    # Pages on one template share about 0.7 with each other; each has one lightly edited copy.
    template, pages = prose(rng, 250), []
    for _ in range(20):
        page = f"{template} {' '.join(str(rng.random())[2:9] for _ in range(50))}"
        pages += [page, edited(rng, page, 2)]
    packed = [(i, np.array(sorted(hash(x) & 0xFFFFFFFF for x in bag(t).elements()), "<u4").tobytes()) for i, t in enumerate(pages)]
    members = spark.createDataFrame([(7, i, 0) for i in range(len(pages))], "bucket long, row long, first long")
    linked = _linked(members, spark.createDataFrame(packed, "row long, shingles binary"), 0.8).collect()
    assert {r["node"]: r["component"] for r in linked} == {i: i // 2 * 2 for i in range(len(pages))}


@pytest.fixture
def broadcast_limit(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    yield lambda limit: spark.conf.set(name, limit)
    spark.conf.set(name, before)


def test_shingles_are_not_shuffled_to_pick_the_candidates(as_docs, rng, plans, broadcast_limit):
    broadcast_limit("10k")  # A list of these 2,000 rows is larger.
    docs = []
    for i in range(1000):
        text = prose(rng, 12)
        docs += [document(2 * i, text), document(2 * i + 1, text + " " + text.split()[0])]
    found = plans(near_duplicates)
    groups = duplicate_groups(as_docs(docs)).where("group_size = 2").count()
    assert groups > 1000
    for name in ("bands", "shingles"):
        (plan,) = found[name]
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_rows_are_picked_exactly(spark, broadcast_limit, limit):
    broadcast_limit(limit)
    rows = [(p << 33) + i for p in range(3) for i in range(200)]
    wanted = [r for r in rows if r % 7 == 0 or r % 64 == 63]
    table = spark.createDataFrame([(r, str(r)) for r in rows], "row long, text string")
    got = near_duplicates._only(table, spark.createDataFrame([(r,) for r in wanted * 2], "row long"), "wanted")
    assert sorted(map(tuple, got.collect())) == [(r, str(r)) for r in wanted]


def test_signatures_estimate_weighted_similarity():
    counts = np.array([[1, 3, 8, 2, 0, 5], [2, 3, 4, 0, 7, 5]])
    keys = np.arange(1, 7, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys = np.sort(keys)
    bags = [np.repeat(keys, c) for c in counts]
    signatures = bag_signatures(np.concatenate(bags), np.array([0, *np.cumsum([len(b) for b in bags])]), 4000)
    exact = np.minimum(*counts).sum() / np.maximum(*counts).sum()
    assert abs((signatures[0] == signatures[1]).mean() - exact) < 0.03
    short = [(b >> np.uint64(32)).astype("<u4").tobytes() for b in bags]
    assert overlap(*short) == exact


def test_components_of_chains_and_stars(spark, rng):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 90), (90, 201)]
    rng.shuffle(edges)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 90, 90: 90, 201: 90}


def test_no_documents(as_docs):
    assert duplicate_groups(as_docs([])).count() == 0
