"""Restartable intake of channel export lines as files land.

Each micro-batch validates its lines, writes the rejects under its batch
id, upserts the valid rows into a daily table partitioned by ``date``
(latest upload wins, then the highest line number), and recomputes the
Monday-to-Sunday weekly totals of the weeks it touched.  Every write
replaces whole partitions with rows derived from the inputs, so a replayed
batch changes nothing and the order in which files land does not matter.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.operators import exports as E
from tidemark.sources import store

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("date", T.DateType()),
        *[
            T.StructField(m, schemas.SPEND if m == "spend" else T.LongType())
            for m in schemas.EXPORT_MEASURES
        ],
        T.StructField("file_path", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("line_number", T.LongType()),
    ]
)
WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("week_start", T.DateType()),
        *[
            T.StructField(m, schemas.SPEND_SUM if m == "spend" else T.LongType())
            for m in schemas.EXPORT_MEASURES
        ],
        T.StructField("days", T.LongType()),
    ]
)


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed export-line files as a stream, read with the fixed line schema."""
    reader = spark.readStream.schema(schemas.EXPORT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _paths(out_root: str) -> dict[str, str]:
    root = out_root.rstrip("/")
    return {"daily": f"{root}/daily", "weekly": f"{root}/weekly", "rejects": f"{root}/rejects"}


def read_daily(spark: SparkSession, out_root: str) -> DataFrame:
    path = _paths(out_root)["daily"]
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(*E.DAILY_COLUMNS)


def read_weekly(spark: SparkSession, out_root: str) -> DataFrame:
    path = _paths(out_root)["weekly"]
    return spark.read.schema(WEEKLY_SCHEMA).parquet(path).select(*WEEKLY_SCHEMA.fieldNames())


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(_paths(out_root)["rejects"]).select(
        "file_path", "uploaded_at", "line_number", "line", "reason"
    )


def monday_weekly_totals(daily: DataFrame) -> DataFrame:
    """Sums per brand, channel and Monday-starting week (null when all null)."""
    week_start = F.to_date(F.date_trunc("week", F.col("date")))
    return daily.groupBy("brand", "channel", week_start.alias("week_start")).agg(
        *[
            F.sum(m).cast(schemas.SPEND_SUM if m == "spend" else "bigint").alias(m)
            for m in schemas.EXPORT_MEASURES
        ],
        F.count("*").alias("days"),
    )


def apply_export_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str) -> None:
    """One micro-batch: quarantine bad lines, upsert daily rows, refresh touched weeks."""
    paths = _paths(out_root)
    keys = ["brand", "channel", "date"]
    split = E.split_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        E.export_rejects(split).write.mode("overwrite").parquet(
            f"{paths['rejects']}/batch_id={batch_id}"
        )
        fresh = E.typed_lines(split).select(*DAILY_SCHEMA.fieldNames())
        # Dynamic partition overwrites leave no success marker, so test for the folder.
        if store.path_exists(spark, paths["daily"]):
            stored = spark.read.schema(DAILY_SCHEMA).parquet(paths["daily"])
            existing = store.on_days_of(stored, fresh, "date")
            candidates = existing.unionByName(fresh)
        else:
            candidates = fresh
        kept = _latest_with_line(candidates, keys)
        store.replace_partitions(
            spark, kept, paths["daily"], ["date"], f"{out_root.rstrip('/')}/staged/batch_id={batch_id}"
        )

        weeks = fresh.select(F.to_date(F.date_trunc("week", F.col("date"))).alias("_w")).distinct()
        week_days = weeks.select(F.explode(F.sequence("_w", F.date_add("_w", 6))).alias("date"))
        daily = store.on_days_of(spark.read.schema(DAILY_SCHEMA).parquet(paths["daily"]), week_days, "date")
        store.replace_partitions(spark, monday_weekly_totals(daily), paths["weekly"], ["week_start"])
    finally:
        split.unpersist()


def start_export_intake(spark: SparkSession, lines: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Upsert typed daily rows and weekly totals as export lines land."""
    return (
        lines.writeStream.foreachBatch(lambda df, i: apply_export_batch(spark, df, i, out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _latest_with_line(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Latest upload per key, then highest line number, keeping ``line_number``."""
    values = [c for c in DAILY_SCHEMA.fieldNames() if c not in keys]
    best = rows.groupBy(*keys).agg(
        F.max(F.struct(F.col("uploaded_at").alias("_u"), F.col("line_number").alias("_l"),
                       F.col("file_path").alias("_p"), *[F.col(c) for c in values])).alias("_b")
    )
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values]).select(
        *DAILY_SCHEMA.fieldNames()
    )
