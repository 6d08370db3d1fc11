"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model adds up one weight per term.  A factorization machine also gives
each term a short vector, and the inner product of two terms' vectors is the
weight of seeing both in one text, so an insult beside the mention of a group
can weigh more than the two apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read, staged, words

BUCKETS = 1 << 22

# Inflected and compound insults share their first letters.
STEMS = (5, 6, 7)


def hashed_terms(text: Column) -> Column:
    """The distinct hash buckets of a text's words and of their first letters."""
    bucket = lambda term: F.xxhash64(term).bitwiseAND(BUCKETS - 1).cast("int")
    each = lambda w: F.array(bucket(w), *(bucket(F.substring(w, 1, n)) for n in STEMS))
    return F.array_distinct(F.flatten(F.transform(F.array_distinct(words(text)), each)))


@dataclass
class FactorizationMachine:
    """A fitted model: sorted term buckets, a weight and a vector for each, and a constant."""

    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 1)))
    constant: float = 0.0

    def logits(self, features: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """Scores before the sigmoid; ``features[i]`` is a term number present in row ``rows[i]``."""
        total = self.constant + np.bincount(rows, self.weights[features], n_rows)
        for v in self.vectors.T:
            once = np.bincount(rows, v[features], n_rows)
            total += 0.5 * (once**2 - np.bincount(rows, v[features] ** 2, n_rows))
        return total

    def probabilities(self, term_lists: pd.Series) -> np.ndarray:
        """One probability for each list of term buckets; unknown buckets say nothing."""
        lengths = np.fromiter((len(t) for t in term_lists), np.int64, len(term_lists))
        rows = np.repeat(np.arange(len(lengths)), lengths)
        found = np.concatenate([np.asarray(t, np.int64) for t in term_lists]) if rows.size else np.zeros(0, np.int64)
        at = np.searchsorted(self.terms, found)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == found[known]
        logits = self.logits(at[known], rows[known], len(lengths))
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit_machine(
    term_lists: list, labels: np.ndarray, terms: np.ndarray, factors: int = 4, steps: int = 400,
    rate: float = 0.05, decay: float = 5e-5, seed: int = 7,
) -> FactorizationMachine:
    """Fit by full-batch Adam on the logistic loss.  Without both labels, only the constant is set."""
    n, positive = len(labels), float(np.sum(labels))
    prior = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    if not 0 < positive < n:
        return FactorizationMachine(constant=prior)
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        np.sort(terms), np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), factors)), prior
    )
    rows = np.repeat(np.arange(n), [len(t) for t in term_lists])
    at = np.searchsorted(model.terms, np.concatenate([np.asarray(t, np.int64) for t in term_lists]))
    moments = np.zeros((2, len(terms), factors + 1))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(model.logits(at, rows, n), -50, 50))) - labels
        each = error[rows]
        slope = np.empty((len(terms), factors + 1))
        slope[:, 0] = np.bincount(at, each, len(terms))
        for k, v in enumerate(model.vectors.T):
            others = np.bincount(rows, v[at], n)[rows] - v[at]
            slope[:, k + 1] = np.bincount(at, each * others, len(terms))
        now = np.column_stack([model.weights, model.vectors])
        slope = slope / n + decay * now
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        now -= rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        model.weights, model.vectors = now[:, 0].copy(), now[:, 1:].copy()
        model.constant -= rate * error.mean()
    return model


def held_out(id_col: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = 20_000, max_terms: int = 2_048, min_rows: int = 3,
) -> FactorizationMachine:
    """Fit a model on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Of their terms, the ``max_terms`` that differ most between the labels become
    features; each must occur in ``min_rows`` documents.  So both the sample and the
    model have a fixed bound, whatever the corpus holds.  Documents that
    ``held_out`` keeps back, null ids and null labels are not used.  Of repeated labels of
    one id the largest counts, and of repeated documents the one whose text sorts first.
    """
    chosen = staged(
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows),
        "toxicity-sample",
    )
    sample = staged(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id").groupBy("id").agg(F.first("label").alias("label"), F.min("text").alias("text"))
        .select("label", hashed_terms(F.col("text")).alias("terms")),
        "toxicity-terms",
    )
    size = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("positive")).first()
    n, positive = size["n"], size["positive"]
    if not 0 < positive < n:
        return fit_machine([], np.repeat([1.0, 0.0], [positive, n - positive]), np.zeros(0, np.int64))
    share = lambda seen, total: (seen + 0.5) / F.lit(total + 1.0)
    with_label, without = F.col("hits"), F.col("rows") - F.col("hits")
    terms = (
        sample.select("label", F.explode("terms").alias("term"))
        .groupBy("term").agg(F.count("*").alias("rows"), F.sum("label").alias("hits"))
        .where(F.col("rows") >= min_rows)
        # How far the shares lie apart, counted in standard errors.
        .withColumn("gap", F.abs(share(with_label, positive) - share(without, n - positive)) / F.sqrt(share(F.col("rows"), n)))
        .orderBy(F.desc("gap"), "term").limit(max_terms)
    )
    kept = np.sort(np.array([r["term"] for r in terms.collect()], np.int64))
    if not kept.size:
        return fit_machine([], np.zeros(0), kept)
    narrow = sample.select("label", F.array_intersect("terms", F.lit(kept.tolist()).cast("array<int>")).alias("terms")).toPandas()
    return fit_machine(narrow["terms"].tolist(), narrow["label"].to_numpy(float), kept)


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """The probability that a text is toxic.  Null and empty texts get the model's constant."""

    @F.pandas_udf("double")
    def score(terms: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(terms))

    known = F.lit(model.terms.tolist()).cast("array<int>") if model.terms.size else F.array().cast("array<int>")
    return score(F.array_intersect(hashed_terms(text), known))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled documents that are not held out."""
    docs = read(spark, root, "documents")
    model = train(docs, read(spark, root, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    return docs.where(toxicity(F.col(text_col), model) < threshold)
