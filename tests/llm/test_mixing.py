"""Budgets in a tree of parts, and the documents chosen to meet them."""

from __future__ import annotations

import pytest
from llm_rows import ODD, document

from tidemark.llm.mixing import leaf_budgets, mix


def shared(parts, total):
    """Plain version: hand out by weight again and again until no part is over its room."""
    given, open_parts = {}, dict(parts)
    while open_parts:
        weight = sum(w for w, _ in open_parts.values())
        full = {p: room for p, (w, room) in open_parts.items() if room <= total * w / weight + 1e-9}
        if not full:
            return given | {p: total * w / weight for p, (w, _) in open_parts.items()}
        given |= full
        total -= sum(full.values())
        open_parts = {p: x for p, x in open_parts.items() if p not in full}
    return given


def test_shortages_go_to_siblings_first(spark, rng):
    rows = [(d, s, float(rng.randint(1, 300))) for d in "abc" for s in "uvwxyz"[: rng.randint(2, 6)]] + [("d", "u", 50.0)]
    leaves = spark.createDataFrame(rows, "domain string, source string, tokens double")
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    for total in (10, 400, 1500, 1e6):
        got = {(r["domain"], r["source"]): r["budget"] for r in leaf_budgets(leaves, ("domain", "source"), (weights, {}), total, 2).collect()}
        room = {d: sum(2 * t for x, _, t in rows if x == d) for d in weights}
        domains = shared({d: (w, room[d]) for d, w in weights.items()}, total)
        want = {}
        for d in weights:
            want |= {(d, s): b for s, b in shared({s: (1, 2 * t) for x, s, t in rows if x == d}, domains[d]).items()}
        assert got == pytest.approx(want)


def test_unlisted_values_take_part_or_make_no_room(spark):
    rows = [("web", "en", 100.0), ("web", "it", 900.0), ("feed", "en", 5000.0), ("feed", "", 40.0)]
    leaves = spark.createDataFrame(rows, "domain string, lang string, tokens double")

    def budgets(lang):
        weights = ({"web": 0.6, "feed": 0.4}, lang)
        return {(r[0], r[1]): r.budget for r in leaf_budgets(leaves, ("domain", "lang"), weights, 800, 1).select("domain", "lang", "budget").collect()}

    # Italian has no weight, so the web can take 100 tokens and the feed gets what is left.
    assert budgets({"en": 1.0}) == pytest.approx({("web", "en"): 100, ("feed", "en"): 700})
    web, feed = shared({"en": (0.9, 100), "it": (0.1, 900)}, 480), shared({"en": (0.9, 5000), "": (0.1, 40)}, 320)
    want = {("web", k): v for k, v in web.items()} | {("feed", k): v for k, v in feed.items()}
    assert budgets({"en": 0.9, None: 0.1}) == pytest.approx(want)


def test_documents_fill_but_never_exceed_their_budget(as_docs, rng):
    docs = [document(i, "w " * rng.randint(1, 40), lang=rng.choice(["en", "de"])) for i in range(3000)]
    sizes = {d[0]: len(d[1].split()) for d in docs}
    options = dict(levels=("lang",), weights=({"en": 0.9, "de": 0.1},), budget_share=0.8)
    chosen = mix(as_docs(docs), **options).collect()
    assert sorted(map(str, chosen)) == sorted(map(str, mix(as_docs(docs), **options).collect()))
    assert len({(r["doc_id"], r["epoch"]) for r in chosen}) == len(chosen)
    total = sum(sizes.values())
    for lang, weight in (("en", 0.9), ("de", 0.1)):
        taken = sum(sizes[r["doc_id"]] for r in chosen if r["lang"] == lang)
        assert total * 0.8 * weight - 80 <= taken <= total * 0.8 * weight + 1e-6
    english = {e: {r["doc_id"] for r in chosen if r["lang"] == "en" and r["epoch"] == e} for e in (0, 1)}
    assert len(english[0]) == sum(d[2] == "en" for d in docs) and english[1] < english[0]


def test_odd_rows_and_no_rows(as_docs):
    docs = as_docs(ODD)
    everything = mix(docs, ("lang", "source"), ({}, {}), budget_share=1.0, max_epochs=1)
    assert everything.columns == [*docs.columns, "epoch"]
    assert everything.where("text like '%id'").count() == 1
    assert mix(as_docs([]), ("lang",), ({},)).count() == 0
