"""Page verdicts: rules, and trust and distrust over a small link graph."""

from __future__ import annotations

import pytest

from tidemark.llm import hosts
from tidemark.llm.hosts import judge_pages, propagate


def test_rules_and_propagation(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    pages = [
        (1, "http://A.Example.NET/en/x?q#f", ""), (2, "http://a.example.net", ""), (3, "https://b.net/de?x=/en/", None),
        (4, "ftp://w.example.com/de/1", ""), (5, "http://example.com/fr/", ""), (6, "http://good.org/fr/1", link("friend.info", "friend.info")),
        (7, "http://friend.info/a", ""), (8, "http://farm.info/", link("b.net")), (9, "no url", ""), (10, None, None),
        (None, "http://notnet/", "x"), (8, "http://farm.info/", link("b.net")),
    ]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, trust string")
    got = {r["id"]: r for r in judge_pages(table).collect()}
    assert (got[1]["host"], got[1]["path"], got[1]["rule"], got[1]["verdict"]) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2]["rule"] is None and got[2]["path"] == ""
    assert (got[3]["rule"], got[3]["verdict"], got[3]["path"]) == ("net/", "block", "/de")
    assert (got[4]["rule"], got[5]["rule"], got[6]["rule"]) == ("example.com/de/", None, "org/fr/")
    assert got[7]["verdict"] == "allow" and got[7]["trust"] > 0 == got[7]["distrust"]
    assert got[8]["verdict"] == "block" and got[8]["rule"] is None
    assert (got[9]["host"], got[10]["host"], got[10]["verdict"], got[None]["rule"]) == ("", "", "allow", None)
    assert judge_pages(table).count() == len(pages)
    assert judge_pages(table.limit(0)).count() == 0


def test_hosts_are_blocked_however_many_link_to_the_same_place(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    pages = [("http://few.net/", ""), ("http://many.net/", "")]
    pages += [(f"http://a{i}.info/", link("few.net")) for i in range(5)] + [(f"http://b{i}.info/", link("many.net")) for i in range(500)]
    pages += [("http://list.info/", link("many.net", *(f"c{i}.info" for i in range(30))))]
    got = judge_pages(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()
    assert {r["host"] for r in got if r["verdict"] == "allow"} == {"list.info"}


def test_scores_spread_without_python(spark, plans):
    found = plans(hosts)
    pages = [(1, "http://a.net/", '<a href="http://b.info/">b</a>'), (2, "http://b.info/", "")]
    judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    # Rows handed over from Python show up as an existing RDD, which Python workers write anew for every scan.
    assert found["host-scores"] and not any("ExistingRDD" in plan for plan in found["host-scores"])


def test_scores_match_a_plain_iteration(spark):
    # A chain of twelve links that leads to a blocked host, and a small circle.
    links = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2), ("d", "a", 1)]
    links += [(f"h{i + 1}", f"h{i}", 1) for i in range(12)]
    seeds = {"trust": {"a": 1.0}, "distrust": {"c": 1.0, "h0": 1.0}}
    rows = [(kind, h, m) for kind, by in seeds.items() for h, m in by.items()]
    got = propagate(spark.createDataFrame(links, "source string, target string, links long"),
                    spark.createDataFrame(rows, "kind string, host string, mass double"), tolerance=1e-6).collect()
    share = {s: sum(n for a, _, n in links if a == s) for s, _, _ in links}, {t: sum(n for _, b, n in links if b == t) for _, t, _ in links}
    for kind, seed, back, by_target in [
        ("trust", "trust", False, False), ("credit", "trust", False, True),
        ("distrust", "distrust", True, True), ("blame", "distrust", True, False),
    ]:
        score = {}
        for _ in range(300):
            new = {h: 0.15 * m for h, m in seeds[seed].items()}
            for a, b, n in links:
                part = n / (share[1][b] if by_target else share[0][a])
                source, target = (b, a) if back else (a, b)
                new[target] = new.get(target, 0) + 0.85 * score.get(source, 0) * part
            score = new
        assert {r["host"]: r[kind] for r in got if r[kind]} == pytest.approx({h: s for h, s in score.items() if s}, abs=1e-5)
    blame = {r["host"]: r["blame"] for r in got}
    assert [blame[f"h{i}"] for i in range(13)] == pytest.approx([0.15 * 0.85**i for i in range(13)], abs=1e-5)
