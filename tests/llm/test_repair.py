"""Repairs against a search through all edits in order of (cost, audit)."""

from __future__ import annotations

import heapq
import re

from tidemark.llm.repair import apply_edits, cheapest_edits, faults, repair_conversations


def first_by_cost(turns):
    """Try edits in order of (cost, audit) until the roles fit."""
    heap, settled = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        # What comes later depends on the last role alone.
        if (i, roles[-1:]) in settled or not re.fullmatch("s?(ua)*u?", roles):
            continue
        settled.add((i, roles[-1:]))
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", i, roles + role))
        if i == len(turns):
            continue
        initial, fault = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles))
        if fault not in ("blank", "duplicate"):
            more = 3 if fault == "truncated" else 0
            heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + (initial or "?")))
            for role in "ua":
                heapq.heappush(heap, (cost + more + 3, audit + "R", i + 1, roles + role))


def test_cheapest_edits_equal_a_search_through_all(rng):
    for _ in range(400):
        turns = [(rng.choice("ssuuuaaat") if rng.random() < 0.97 else "", rng.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(rng.randint(0, 5))]
        assert cheapest_edits(turns) == first_by_cost(turns), turns


def test_a_long_conversation_is_repaired_whole():
    cost, audit = cheapest_edits([("u", ""), ("u", "")] * 20_000)
    assert (cost, len(audit)) == (60_000, 40_000)


def test_reports(spark):
    # Made-up chat turns with one fault each.
    long = "word " * 50_000 + "."
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 4, "user", "Hi."), (1, 5, "assistant", "and then"),
        (2, None, "user", "Well?"), (2, 3, "assistant", " \t\n"), (3, 1, None, None), (4, 7, "user", long),
        (None, 1, "user", "lost"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (5,), (5,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(df, ids).collect()}
    assert got[1] == (2, 0, 1, 1, 1, 7, "KKDK", [("system", "Be brief."), ("user", "Hi."), ("assistant", "and then")])
    assert got[2] == (0, 1, 0, 0, 0, 7, "KDI", [("user", "Well?"), ("assistant", "")])
    assert got[3] == (0, 1, 0, 0, 0, 4, "D", [])
    assert got[4] == (0, 0, 0, 0, 0, 3, "KI", [("user", long), ("assistant", "")])
    assert got[5] == (0, 0, 0, 0, 0, 0, "", [])
    assert len(got) == 5 and repair_conversations(df.limit(0)).count() == 0
    assert faults([("user", "a."), ("user", "a."), ("assistant", "a."), ("user", "")]) == ["", "duplicate", "", "blank"]
    assert apply_edits([("tool", "t."), ("user", "u.")], "RDI") == [("user", "t."), ("assistant", "")]
