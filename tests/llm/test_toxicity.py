"""Toxicity: held-out accuracy where only pairs of words tell the labels apart."""

from __future__ import annotations

from llm_rows import ODD, document, prose
from pyspark.sql import functions as F

from tidemark.llm.toxicity import drop_toxic, held_out, toxicity, train


def rows(rng):
    """Made up for the tests: a text is toxic only if it has both an insult and a group."""
    docs, labels = [], []
    for i in range(1500):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = prose(rng, 30).split() + ["vermin"] * insult + ["villagers"] * group
        rng.shuffle(words)
        docs.append(document(i, " ".join(words)))
        labels.append((i, int(insult and group)))
    return docs, labels


def test_pairs_of_terms_are_learnt(spark, as_docs, rng):
    docs, labels = rows(rng)
    docs, labels = as_docs(docs + ODD), spark.createDataFrame(labels + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = train(docs, labels)
    scored = docs.withColumn("score", toxicity(F.col("text"), model)).cache()
    kept_back = scored.join(labels, "doc_id").where(held_out(F.col("doc_id")))
    right = kept_back.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right / kept_back.count() > 0.97
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    kept = drop_toxic(docs, model)
    assert kept.schema == docs.schema and kept.where("doc_id is null or doc_id >= 900 and doc_id < 906 and text is null").count() >= 1


def test_repeated_ids_do_not_enlarge_the_sample(spark, as_docs, monkeypatch):
    sizes = []
    monkeypatch.setattr("tidemark.llm.toxicity.fit_machine", lambda lists, labels, terms: sizes.append(len(labels)))
    # Made up for the tests.
    docs = as_docs([document(i % 7 if i < 20 else 3, f"awful text {i}") for i in range(300)])
    train(docs, spark.createDataFrame([(i, i % 2) for i in range(7)] * 2, "doc_id long, toxic int"), max_rows=4, min_rows=1)
    assert sizes == [4]


def test_without_labels_every_document_stays(spark, as_docs):
    model = train(as_docs(ODD), spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.weights.size == 0
    assert train(as_docs([]), spark.createDataFrame([(1, 0)], "doc_id long, toxic int")).constant <= 0
