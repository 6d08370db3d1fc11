"""Writing the hourly observation store as plain Parquet.

Plain Parquet has no transactions, so every rewrite first writes the new
contents in full beside the table, and only then puts them in place.  After
a crash the table is either the old or the new one, or the full copy is
still there to finish the step from.  One writer per store at a time is
assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import config, schemas
from tidemark.schemas import PROVENANCE
from tidemark.sources.tables import read_store


class SchemaChangeError(ValueError):
    """An append would change the stored schema other than by adding nullable columns."""


def require_columns(df: DataFrame, required: list[str] = schemas.OBSERVATION_REQUIRED) -> DataFrame:
    """Fail the write, in the same pass as the data, if a required column is null."""
    checked = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in required:
            c = F.when(
                c.isNull(), F.raise_error(F.lit(f"required column {f.name} is null"))
            ).otherwise(c).cast(f.dataType)
        checked.append(c.alias(f.name))
    return df.select(*checked)


def conform(df: DataFrame, extra: list | None = None) -> DataFrame:
    """Select the stored columns in sink order with their stored types (then ``extra``)."""
    cols = [F.col(n).cast(t).alias(n) for n, t in schemas.OBSERVATION_COLUMNS]
    return df.select(*cols, *(extra or []))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# Lists the columns of a table that ``append`` writes to.  Readers skip names that begin with "_".
SCHEMA_NOTE = "_columns.json"


def _note_schema(spark: SparkSession, path: str, schema: T.StructType | None) -> None:
    """Keep ``schema`` beside the files at ``path``; None says that only the files can tell it."""
    note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{SCHEMA_NOTE}")
    out = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(note, True)
    try:
        out.write(bytearray(schema.json() if schema else "", "utf-8"))
    finally:
        out.close()


def _noted_schema(spark: SparkSession, path: str) -> T.StructType | None:
    jvm, place = spark.sparkContext._jvm, f"{path.rstrip('/')}/{SCHEMA_NOTE}"
    if not path_exists(spark, place):
        return None
    note = jvm.org.apache.hadoop.fs.Path(place)
    source = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(note)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
    return T.StructType.fromJson(json.loads(text)) if text else None


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the Parquet table at ``path``, or None if absent.

    A table that ``append`` has written to has its columns listed beside the
    files, so this takes the same time for any number of files.  Otherwise the
    schemas of all files are merged.
    """
    if not path_exists(spark, path):
        return None
    noted = _noted_schema(spark, path)
    if noted is not None:
        return noted
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def check_schema_evolution(stored: T.StructType, batch: T.StructType) -> list[str]:
    """Columns the batch adds; raise if it changes a type or drops a column."""
    have = {f.name: f for f in stored.fields}
    new = {f.name: f for f in batch.fields}
    dropped = [n for n in have if n not in new]
    if dropped:
        raise SchemaChangeError(f"append would drop columns {dropped}")
    changed = [n for n, f in new.items() if n in have and have[n].dataType != f.dataType]
    if changed:
        raise SchemaChangeError(f"append would change the type of {changed}")
    added = [n for n in new if n not in have]
    required = [n for n in added if not new[n].nullable]
    if required:
        raise SchemaChangeError(f"append would add non-nullable columns {required}")
    return added


def append(spark: SparkSession, batch: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``batch`` to the Parquet table at ``path`` (created when absent).

    The schemas are compared first: the batch may add nullable columns, but
    a changed type or a dropped column fails before anything is written.
    Readers see added columns with ``mergeSchema``.
    """
    stored = stored_schema(spark, path)
    added = check_schema_evolution(stored, batch.schema) if stored is not None else []
    if added:
        # A write that stops half-way may leave files with the new columns or not.
        _note_schema(spark, path, None)
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if added or _noted_schema(spark, path) is None:
        _note_schema(spark, path, T.StructType([*(stored or batch.schema).fields, *(batch.schema[n] for n in added)]))


def write_partitioned_by_date(df: DataFrame, path: str) -> None:
    """Write an observation table partitioned by ``date`` (checked, sink order).

    Rows are rebalanced by date before the write: adaptive execution keeps
    each day in few files, merges small days and splits a large day over
    several tasks instead of writing it from one.  A filter on ``date`` then
    reads only matching folders.
    """
    checked = require_columns(conform(df))
    (
        checked.hint("rebalance", "date")
        .sortWithinPartitions("date", "city", "timestamp")
        .write.mode("overwrite")
        .partitionBy("date")
        .parquet(path)
    )


# Only this type of stored time has smallest and largest values that a filter can skip data by.
TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"
CURVE_BITS = 5


def _cells(spark: SparkSession, values: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, in order, dealt evenly to 2 ** CURVE_BITS cells."""
    ordered = values.select(column).distinct().repartitionByRange(2**CURVE_BITS, column)
    numbered, folder = stage(spark, ordered.withColumn("part", F.spark_partition_id()), "cells")
    config.delete_at_exit(spark, folder)
    parts = (numbered.agg(F.max("part")).first()[0] or 0) + 1
    return numbered.select(column, F.floor(F.col("part") * 2**CURVE_BITS / parts).cast("int").alias(f"{column}_cell"))


def write_clustered(spark: SparkSession, df: DataFrame, path: str, files: int | None = None) -> None:
    """Write an observation table to ``path`` so that a filter on city, on time or on both reads little of it.

    Files follow a Z-order curve over cities and days: each holds a few
    neighbouring cities for a stretch of days.  A reader skips the files, and
    the row groups in them, whose smallest and largest values rule them out.
    ``files`` defaults to the session's number of shuffle partitions.
    """
    rows = require_columns(conform(df)).withColumn("_day", F.to_date("timestamp"))
    placed = rows.join(_cells(spark, df, "city"), "city").join(_cells(spark, rows, "_day"), "_day")
    bits = [
        F.shiftleft(F.shiftright(F.col(cell), i).bitwiseAND(1), 2 * i + shift)
        for i in range(CURVE_BITS) for cell, shift in (("city_cell", 1), ("_day_cell", 0))
    ]
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    curve = placed.withColumn("_curve", sum(bits, F.lit(0))).repartitionByRange(files, "_curve", "city", "timestamp")
    before = spark.conf.get(TIMESTAMP_TYPE)
    spark.conf.set(TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        curve.sortWithinPartitions("_curve", "city", "timestamp").select(*schemas.OBSERVATION_NAMES).write.parquet(path)
    finally:
        spark.conf.set(TIMESTAMP_TYPE, before)


def stage(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh staging folder; return it read back, and the folder.

    This cuts the lineage, so the result no longer depends on the tables
    it was computed from and may overwrite them.
    """
    path = config.scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that ``stage`` created in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"could not rename {source} to {target}")


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put a complete new version in place if ``replace_table`` stopped between its renames."""
    if path_exists(spark, path):
        return
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.next-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(fs.globStatus(pattern) or [], key=lambda marker: marker.getModificationTime())
    if found:
        _rename(spark, found[-1].getPath().getParent().toString(), path)


def replace_table(spark: SparkSession, df: DataFrame, path: str, clustered: bool = False) -> None:
    """Replace the whole table at ``path`` with ``df``, which may be computed from it.

    With ``clustered`` the new version is laid out by ``write_clustered``.

    The new version is written beside the table and renamed into place.  The
    old one stays at ``<path>.replaced-<id>`` for running readers; delete it
    when none is left.
    """
    base, version = path.rstrip("/"), uuid.uuid4().hex[:12]
    if clustered:
        write_clustered(spark, df, f"{base}.next-{version}")
    else:
        require_columns(conform(df)).write.parquet(f"{base}.next-{version}")
    if path_exists(spark, base):
        _rename(spark, base, f"{base}.replaced-{version}")
    _rename(spark, f"{base}.next-{version}", base)


def on_days_of(table: DataFrame, rows: DataFrame, day: str) -> DataFrame:
    """The rows of ``table`` on the days that ``rows`` holds.

    The first and last day become constant filters, so a table partitioned
    by ``day`` is read only between them.
    """
    first, last = rows.agg(F.min(day), F.max(day)).first()
    near = table.where(F.col(day).between(F.lit(first), F.lit(last)))
    return near.join(rows.select(day).distinct(), day, "left_semi")


def replace_partitions(
    spark: SparkSession, df: DataFrame, path: str, by: list[str], staging: str | None = None
) -> None:
    """Overwrite only the partitions (folders of ``by`` values) that ``df`` has rows for.

    Uses dynamic partition overwrite (as a write option, so the session's
    setting is untouched): partitions absent from ``df`` are left untouched.
    ``df`` is staged first so it may be computed from ``path``.  A caller
    that repeats an interrupted step names the same ``staging`` folder: the
    step then goes on from the full copy there, not from a half-written table.
    """
    resumed = staging is not None and is_complete_table(spark, staging)
    folder = staging or config.scratch_path(spark, "partitions")
    if not resumed:
        df.write.mode("overwrite").parquet(folder)
    (
        spark.read.schema(df.schema).parquet(folder)
        .hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )
    if not resumed:
        remove_staged(spark, folder)


def replace_date_partitions(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Overwrite the ``date`` partitions of an observation store that ``df`` covers."""
    replace_partitions(spark, require_columns(conform(df)), path, ["date"])


# A store that upserts go to is partitioned by the UTC day of ``timestamp``,
# part of the merge key, rather than by the stored ``date`` text: every version
# of a (city, hour) then sits in the same folder even when a stored row's
# ``date`` disagrees with its timestamp.  Rows that came from payloads keep
# where they came from, so a later batch ranks them as a one-shot merge would,
# whatever order the payloads landed in.
HOUR_DAY = "hour_day"


def with_hour_day(df: DataFrame) -> DataFrame:
    return df.withColumn(HOUR_DAY, F.date_format("timestamp", "yyyy-MM-dd"))


def has_hour_days(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` is partitioned by the day of its hours."""
    return HOUR_DAY in spark.read.parquet(path).columns


def read_hour_days(spark: SparkSession, path: str) -> DataFrame:
    """A store partitioned by hour day, with its provenance and day columns."""
    columns = [*schemas.OBSERVATION_COLUMNS, *PROVENANCE.items(), (HOUR_DAY, T.StringType())]
    return spark.read.schema(T.StructType([T.StructField(n, t) for n, t in columns])).parquet(path)


def write_hour_days(
    spark: SparkSession, rows: DataFrame, path: str, days_only: bool = False, staging: str | None = None
) -> None:
    """Build the store from ``rows``, or with ``days_only`` replace only the days they cover.

    ``staging`` is as in ``replace_partitions``.
    """
    provenance = [F.col(c).cast(t).alias(c) for c, t in PROVENANCE.items()]
    checked = with_hour_day(require_columns(conform(rows, provenance)))
    with config.small_tasks(spark):
        if days_only:
            replace_partitions(spark, checked, path, [HOUR_DAY], staging)
        else:
            checked.hint("rebalance", HOUR_DAY).write.mode("overwrite").partitionBy(HOUR_DAY).parquet(path)


def load_named(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Append ``batch`` to the catalog table ``table``, created on the first load.

    The name has two or three parts.  A later batch may add nullable columns,
    which older rows read as null; any other change of columns fails before
    anything is written.  A failed load adds no rows.
    """
    if len(table.split(".")) not in (2, 3):
        raise ValueError(f"a table name needs two or three parts: {table}")
    if spark.catalog.tableExists(table):
        stored = spark.table(table).schema
        added = check_schema_evolution(stored, batch.schema)
        if added:
            columns = ", ".join(f"`{n}` {batch.schema[n].dataType.simpleString()}" for n in added)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
    else:
        spark.createDataFrame([], batch.schema).write.format("parquet").saveAsTable(table)
    columns = spark.table(table).columns
    require_columns(batch.select(*columns)).write.insertInto(table)


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write left its success marker at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


__all__ = [
    "HOUR_DAY",
    "SchemaChangeError",
    "append",
    "check_schema_evolution",
    "conform",
    "read_store",
    "finish_replacement",
    "has_hour_days",
    "is_complete_table",
    "load_named",
    "on_days_of",
    "path_exists",
    "read_hour_days",
    "replace_date_partitions",
    "replace_partitions",
    "remove_staged",
    "replace_table",
    "require_columns",
    "stage",
    "with_hour_day",
    "write_clustered",
    "write_hour_days",
    "write_partitioned_by_date",
]
