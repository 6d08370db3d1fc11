"""The cleaning of a text corpus, from raw documents to a training mix.

Each stage takes (spark, docs, root) and returns the documents it keeps.  ``root``
holds the tables that a stage needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from tidemark.llm.corpus import read, staged, temporary_tables


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a model fitted to the labels calls toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read(spark, root, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return decontamination.drop_leaks(docs, read(spark, root, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask live credentials and keep every document."""
    return secrets.redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents by the target weights; ``epoch`` counts a document's repeats."""
    return mixing.mix(mixing.with_domain(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again.

    What a stage wrote besides its result is deleted before the next one starts.
    """
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = staged(stage(spark, docs, root), name.replace(" ", "-"), keep=True)
    return docs
