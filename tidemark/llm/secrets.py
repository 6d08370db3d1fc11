"""Find credentials in a corpus and tell live ones from widely copied examples.

A key that many owners publish, or that is copied into many repositories, is a
documentation example; one with letters and digits that few have is probably in use.  Candidates are found by
pattern in each text, their hashes are counted by distinct owner and repository
over the whole corpus, and the counts are joined back to every place found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read, staged

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"""([A-Za-z0-9+/_.=-]+)"""
)

# Kind, pattern, group holding the value, shortest value.  The order settles ties.
KINDS = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
    ("key", "[A-Za-z0-9_-]{24,}", 0, 24),
)
BASE_KINDS = ("assign", "access", "hex")

# Any text with a candidate matches this; the others skip the exact patterns.
SUSPECT = "|".join(
    (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "[A-Za-z0-9_-]{20}")
)

MASK = "[SECRET]"


def _found(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Matches of one kind: the text lengths between them, their own lengths and their values' hashes."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")
    return F.struct(
        F.lit(kind).alias("kind"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("lengths"),
        F.transform(
            values,
            lambda v: F.struct(
                F.length(v).alias("size"),
                F.sha2(v, 256).alias("hash"),
                mixed(v).alias("random"),
                (mixed(v) & v.rlike("[A-Z]") & v.rlike("[a-z]")).alias("cased"),
            ),
        ).alias("values"),
    )


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repo_col: str = "doc_id",
    example_owners: int = 3,
    example_repos: int = 10,
) -> DataFrame:
    """One row per document: ``id``, and ``spans`` sorted by start, then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``order`` and
    ``kind``, ``value_size`` (the value is the span's last code points),
    ``owners`` and ``repos`` (distinct ones that hold this value) and ``live``:
    with letters and digits, and held by fewer than ``example_owners`` owners and
    fewer than ``example_repos`` repositories.  Spans of kind ``key`` are kept only when live.

    Null and empty texts have no spans.  Null owners count as one owner.
    Repeated rows each get their own result.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(owner_col).alias("owner"),
            F.col(repo_col).alias("repo"),
            F.when(
                text.rlike(SUSPECT),
                F.array(*(_found(text, kind, pattern, group) for kind, pattern, group, _ in KINDS)),
            ).alias("found"),
        ),
        "secret-candidates",
    )
    order = F.element_at(F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k[0], i))), F.col("kind"))
    shortest = reduce(lambda c, k: c.when(F.col("kind") == k[0], k[3]), KINDS, F.when(F.lit(False), 0))
    matches = (
        scanned.where("found is not null")
        .select("row", "owner", "repo", F.explode("found").alias("f"))
        .select(
            "row", "owner", "repo", "f.kind",
            F.posexplode(F.arrays_zip("f.gaps", "f.lengths", "f.values")).alias("nth", "m"),
        )
        .where("m.lengths is not null")
    )
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    places = (
        matches.withColumn("end", F.sum(F.col("m.gaps") + F.col("m.lengths")).over(so_far))
        .select(
            "row", "owner", "repo", "kind", order.alias("order"), "end",
            (F.col("end") - F.col("m.lengths")).alias("start"), "m.values.*",
        )
        .where((F.col("size") >= shortest) & ((F.col("kind") != "key") | F.col("cased")))
    )
    # Two steps of counting, each combined inside the tasks first, so that a
    # value found in a large part of the corpus is few rows when it is shuffled.
    spread = (
        places.groupBy("hash", "owner", "repo").agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner").agg(F.count("*").alias("repos"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repos").alias("repos"))
    )
    spans = (
        places.join(spread, "hash")
        .withColumn("live", F.col("random") & (F.col("owners") < example_owners) & (F.col("repos") < example_repos))
        .where((F.col("kind") != "key") | F.col("live"))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("start", "order", "end", "kind", F.col("size").alias("value_size"), "owners", "repos", "live")
                )
            ).alias("spans")
        )
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.select("row", "id").join(spans, "row", "left").select("id", F.coalesce("spans", none).alias("spans"))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """The same documents with the value of every live credential replaced by a mask.

    Only texts with a candidate are staged and joined; all others pass through.
    Widely copied examples stay.  A column ``n_chars`` follows the new text.
    """
    suspect = F.coalesce(F.col(text_col).rlike(SUSPECT), F.lit(False))
    packed = staged(
        docs.where(suspect).select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        ),
        "secret-suspects",
    )
    found = find_secrets(
        packed.select("row", F.col(f"doc.`{text_col}`").alias("text"), F.col(f"doc.`{owner_col}`").alias("owner"),
                      F.col(f"doc.`{id_col}`").alias("repo")),
        "row", "text", "owner", "repo",
    ).select(F.col("id").alias("row"), F.filter("spans", lambda s: s["live"]).alias("live"))

    text = F.col(f"doc.`{text_col}`")
    hidden = F.array_sort(
        F.transform("live", lambda s: F.struct((s["end"] - s["value_size"]).alias("start"), s["end"].alias("end")))
    )
    piece = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    # Walk over the hidden ranges; one that overlaps the range before only extends it.
    walked = F.aggregate(
        hidden,
        F.struct(F.lit(0).cast("long").alias("upto"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc["upto"], s["end"]).alias("upto"),
            F.when(
                (s["start"] >= acc["upto"]),
                F.concat(acc["parts"], F.array(piece(acc["upto"], s["start"]), F.lit(MASK))),
            ).otherwise(acc["parts"]).alias("parts"),
        ),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), piece(acc["upto"], F.length(text).cast("long"))),
    )
    new = packed.join(found, "row").withColumn("new", F.when(F.size("live") > 0, walked).otherwise(text))
    replaced = {text_col: F.col("new")}
    if "n_chars" in docs.columns:
        stored = docs.schema["n_chars"].dataType
        replaced["n_chars"] = F.when(F.size("live") > 0, F.length("new").cast(stored)).otherwise(F.col("doc.n_chars"))
    masked = new.select(*(replaced.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
    return docs.where(~suspect).unionByName(masked)


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document: counts by kind, all spans, and how many are live or examples."""
    found = find_secrets(read(spark, root, "documents"))
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        F.col("id").alias("doc_id"),
        *(of_kind(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_example"),
    )
