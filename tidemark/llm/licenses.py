"""Recognise licence texts in documents by voting along diagonals.

Every pair of neighbouring words in a document is looked up among the pairs of
known licence phrases.  A hit at document word ``d`` and phrase word ``p`` votes
for the diagonal ``d - p``, the place where the phrase would start.  An exact
phrase gathers all its votes on one diagonal; a reworded notice spreads them
over neighbouring diagonals, which are merged before the span is verified.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read
from tidemark.llm.license_texts import TEXTS

# Words outside A-Z, a-z, 0-9 and non-ASCII characters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common notices, recognised with small changes too.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "under the terms of the gnu affero general public license as published by the free software foundation": "agpl",
    "made available under the terms of the eclipse public license": "epl",
} | TEXTS

# Votes are kept as bits of longs, one bit for each word pair of a phrase.
BITS = 63

# Long texts allow more: diagonals may be a word further apart for every so many pairs, and
# need a vote for every so many, because common word pairs occur by chance.
PAIRS_PER_WORD = 32


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _length(phrase: str) -> int:
    return len(re.sub(SEPARATORS, " ", phrase.lower()).split())


def _pairs(words: Column) -> Column:
    """The hash of each word with the one after it."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    both = F.zip_with(words, following, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.slice(both, F.lit(1), F.size(following))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of every phrase; also a row that every document matches once."""
    known = [(p, label, True) for p, label in phrases.items()] + [(p, label, False) for p, label in notices.items()]
    for phrase, _, _ in known:
        if _length(phrase) < 2:
            raise ValueError(f"a phrase has two words or more: {phrase!r}")
    rows = F.array(
        *(
            F.struct(
                F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                _words(F.lit(phrase)).alias("words"),
            )
            for i, (phrase, label, exact) in enumerate(known)
        )
    )
    pairs = (
        spark.range(1).select(F.explode(rows).alias("t")).select("t.*")
        .select("template", "label", "exact", (F.size("words") - 1).alias("n_pairs"), F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
    )
    document = spark.range(1).select(
        F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"),
        F.lit(0).alias("n_pairs"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("pair"),
    )
    return pairs.unionByName(document)


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    coverage: float = 0.75,
    shift: int = 2,
) -> DataFrame:
    """One row per document: ``id``, ``n_words`` and ``spans``.

    A span has ``label``, ``start`` (word number from 0), ``exact`` (a phrase whose
    words all stand together) and ``coverage``, the share of the phrase's word
    pairs found.  A notice counts from a coverage of ``coverage``; diagonals at most
    ``shift`` words apart are merged, in whole licence texts also those further apart
    by up to one word in 32.  Phrases and notices may have any length from two words.  Null and empty texts have no words and no
    spans.  Repeated rows each get their own result.  Other columns are ignored.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words")
    )
    # Position 0 is the row for the document itself, so documents without a hit stay.
    pairs = words.select(
        "row", "id", F.size("words").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(0).cast("long")), _pairs(F.col("words")))).alias("place", "pair"),
    )
    longest = max((_length(phrase) for phrase in [*phrases, *notices]), default=0)
    seen = [f"seen_{i}" for i in range(longest // BITS + 1)]
    votes_of = lambda i: F.when(F.floor(F.col("at") / BITS) == i, F.expr(f"shiftleft(1L, at % {BITS})")).otherwise(F.lit(0).cast("long"))
    found = sum((F.bit_count(c) for c in seen[1:]), F.bit_count(seen[0]))
    allowance = (F.col("n_pairs") / PAIRS_PER_WORD).cast("int")
    # The phrases are the caller's literals, one row for each of their words, so they are broadcast.
    votes = (
        pairs.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "pair")
        .where((F.col("place") == 0) == (F.col("template") == -1))
        .groupBy("row", "template", (F.col("place") - 1 - F.col("at")).alias("start"))
        .agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
            F.first("exact").alias("exact"), F.first("n_pairs").alias("n_pairs"),
            *(F.bit_or(votes_of(i)).alias(c) for i, c in enumerate(seen)),
        )
        .where(found >= allowance)
    )
    along = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start", 1, -(2**30)).over(along) > F.greatest(F.lit(shift), allowance))
    spans = (
        votes.withColumn("span", F.sum(apart.cast("int")).over(along))
        .groupBy("row", "template", "span")
        .agg(
            *(F.first(c).alias(c) for c in ("id", "n_words", "label", "exact", "n_pairs")),
            F.min("start").alias("start"), *(F.bit_or(c).alias(c) for c in seen),
        )
        .withColumn("found", found)
        .withColumn("coverage", F.col("found") / F.greatest("n_pairs", F.lit(1)))
    )
    verified = (F.col("template") >= 0) & F.when(F.col("exact"), F.col("found") == F.col("n_pairs")).otherwise(
        F.col("coverage") >= coverage
    )
    return spans.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        F.collect_list(F.when(verified, F.struct("start", "label", "exact", "coverage"))).alias("spans"),
    ).drop("row")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices per document, with the labels found and the best match's coverage."""
    found = find_licenses(read(spark, root, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["start"].cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )
