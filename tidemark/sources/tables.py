"""Read the named tables of a folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its fixed schema; nothing is inferred.

    Parquet column pruning and filter pushdown apply to whatever the caller
    selects and filters afterwards.
    """
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read an hourly observation store (plain or date-partitioned Parquet).

    The explicit schema keeps ``date`` as text even when it is a partition
    column, and puts the columns back in sink order.
    """
    return spark.read.schema(schemas.OBSERVATION).parquet(path).select(*schemas.OBSERVATION_NAMES)
