"""Reading corpus tables, splitting words and writing intermediate tables to shared storage."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import scratch_path
from tidemark.sources.store import remove_staged
from tidemark.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


# Deletes a query's shuffle files when it ends, instead of when the garbage collector finds them.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _Blocks(threading.local):
    """Folders staged in the open ``temporary_tables`` blocks, the innermost last."""

    def __init__(self):
        self.folders: list[list[str]] = []


_blocks = _Blocks()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block when it ends, but for those to ``keep``."""
    _blocks.folders.append([])
    try:
        yield
    finally:
        for folder in _blocks.folders.pop():
            remove_staged(spark, folder)


def staged(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return the written table.

    This cuts the lineage, so later steps neither repeat the work nor depend on
    the executors that did it, and gives Spark a measured size to plan joins with.
    The shuffle files behind the table are deleted, as nothing reads them again.

    The table lasts until the ``temporary_tables`` block around it ends.  With
    ``keep`` it outlives that block, but not the next one outside it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    blocks = _blocks.folders[:-1] if keep else _blocks.folders
    if blocks:
        blocks[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits of any script; a null text has none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(parts, "")
