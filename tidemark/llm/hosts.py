"""Judge urls by rules, and hosts without a rule by the company they keep.

Trust spreads from well-known good hosts to the hosts they link to.  Distrust
spreads backwards, from blocked hosts to those that link to them.  Both are
personalised PageRanks over the host graph.  Both are shared out among all hosts that
they reach, so they shrink with the graph.  Verdicts therefore compare blame and credit,
which run the same two ways but don't shrink: a host takes over the blame of those it
links to by their share of its own links, and the credit of those that link to it by
their share of the links it gets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read, staged

# Host and path of each rule, and what it says.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first '://' and the path, query or fragment, in lower case; else ''."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path of a url with '://', up to its query or fragment; else ''."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that covers the host or a parent domain and starts the path, or null."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return (F.concat(F.lit("."), host).endswith(f".{name}")) & path.startswith(slash + rest)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in ordered), F.lit(None).cast("string"))


def host_links(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """Weighted edges ``source``, ``target``, ``links`` between hosts.

    An edge is a link in a page's HTML to another host, or the tie between a host and
    its parent domain, which counts as one link either way.
    """
    linked = pages.select(
        host.alias("source"), F.explode(F.regexp_extract_all(F.coalesce(html_col, F.lit("")), F.lit(LINK), F.lit(1))).alias("target")
    ).select("source", F.translate("target", UPPER, LOWER).alias("target"))
    named = pages.select(host.alias("source")).distinct()
    above = named.withColumn("target", F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1))
    ties = above.unionByName(above.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (
        linked.groupBy("source", "target").agg(F.count("*").alias("links"))
        .unionByName(ties.withColumn("links", F.lit(1).cast("long")))
        .where("source <> '' and target <> '' and source <> target")
        .groupBy("source", "target").agg(F.sum("links").alias("links"))
    )


# Each score, and the seeds that it starts from.
SEEDED_BY = {"trust": "trust", "credit": "trust", "distrust": "distrust", "blame": "distrust"}


def propagate(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, rounds_at_once: int = 8
) -> DataFrame:
    """``host`` with its ``trust``, ``distrust``, ``credit`` and ``blame``.

    ``seeds`` has ``host``, ``kind`` ('trust' or 'distrust') and ``mass``.  Trust and
    credit follow the links; distrust and blame run against them.  The scores
    are written every few rounds, until none changes by more than ``tolerance`` in
    a round.  They are then within ``tolerance * damping / (1 - damping)`` of
    their limits.  Hosts that no score reaches are left out.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("out"))
    into = links.groupBy("target").agg(F.sum("links").alias("into"))
    shares = links.join(out, "source").join(into, "target")
    way = lambda kind, host, target, total: F.struct(
        F.lit(kind).alias("kind"), F.col(host).alias("host"), F.col(target).alias("to"), (F.col("links") / F.col(total)).alias("part")
    )
    ways = F.array(
        way("trust", "source", "target", "out"), way("blame", "target", "source", "out"),
        way("distrust", "target", "source", "into"), way("credit", "source", "target", "into"),
    )
    edges = staged(shares.select(F.explode(ways).alias("way")).select("way.*"), "host-links")
    seeded = F.array_compact(F.array(*(F.when(F.col("kind") == seed, F.lit(kind)) for kind, seed in SEEDED_BY.items())))
    start = seeds.select(F.explode(seeded).alias("kind"), "host", (F.col("mass") * (1 - damping)).alias("score"))
    scores, change = start, 1.0
    while change > tolerance:
        for _ in range(rounds_at_once):
            last = scores
            moved = scores.join(edges, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), (F.col("score") * F.col("part") * damping).alias("score")
            )
            scores = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        both = scores.withColumn("before", F.lit(0.0)).unionByName(
            last.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        )
        scores = staged(both.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), "host-scores")
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
        scores = scores.drop("before")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(*map(of, SEEDED_BY))


def judge_pages(
    pages: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    threshold: float = 0.02,
) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of each page.

    A rule decides first.  Otherwise a host is blocked if its blame reaches
    ``threshold`` and exceeds its credit.  A host seeds trust or distrust if rules
    allow or block more than half of its pages.  Pages without a host are allowed
    unless a rule says otherwise.  Repeated rows each get their own result.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = staged(
        pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("rule")),
        "judged-pages",
    )
    said = reduce(lambda c, r: c.when(F.col("rule") == r[0], r[1]), rules.items(), F.when(F.lit(False), ""))
    share = lambda verdict: F.avg((F.coalesce(said, F.lit("")) == verdict).cast("double"))
    hosts = judged.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = staged(
        hosts.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, mass)")).where("mass > 0.5"),
        "host-seeds",
    )
    scores = propagate(host_links(pages, host, html_col), seeds)
    blocked = (F.col("blame") >= threshold) & (F.col("blame") > F.col("credit"))
    return judged.join(scores, "host", "left").select(
        "id", "host", "path", "rule",
        F.coalesce(said, F.when(blocked, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by rule or by its host's place in the link graph."""
    return judge_pages(read(spark, root, "pages")).withColumnRenamed("id", "page_id")
