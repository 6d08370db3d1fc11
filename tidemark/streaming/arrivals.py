"""Streams over landed payloads that remember what is still missing.

``start_any_order_ingest`` takes payloads and run records as two feeds and
loads a payload once both are there.  ``start_load_watch`` notices the cities
whose daily load fails to arrive.

What a stream has to remember lies in tables, one folder per micro-batch.  A
batch reads the folders of earlier batches and writes its own, so a batch
repeated after a crash replaces only itself.  Compared with a join of two
streams in Spark's own state, which would keep every payload for good, only
payloads that wait are kept, and many payloads of one run are spread over
tasks like any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.operators import payloads as P
from tidemark.plans import ingest
from tidemark.sources import store
from tidemark.streaming.weather import _start


def _folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _before(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` wrote to ``path``."""
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)


def run_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed run records as a stream."""
    reader = spark.readStream.schema(schemas.RUN_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_any_order_ingest(
    spark: SparkSession,
    payloads: DataFrame,
    runs: DataFrame,
    weather_codes: DataFrame,
    added_path: str,
    rejects_path: str,
    state_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Load payloads as soon as both they and their run have landed, in whatever order.

    Each accepted payload of a non-dry run adds its rows to ``added_path``
    once, in the batch that brings the later of the two.  Until then its typed
    rows wait under ``state_path``, for as long as it takes.  Rejected payloads
    go to ``rejects_path`` at once.
    """
    run_type, payload_type = schemas.RUN_REQUESTS, schemas.PAYLOADS
    feed = payloads.select(
        F.struct(*payload_type.names).alias("payload"), F.lit(None).cast(run_type).alias("run")
    ).unionByName(
        runs.select(F.lit(None).cast(payload_type).alias("payload"), F.struct(*run_type.names).alias("run"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        new_runs = batch.where(F.col("run").isNotNull()).select("run.*")
        new_runs.write.mode("overwrite").parquet(_folder(f"{state_path}/runs", batch_id))
        new_runs = spark.read.schema(run_type).parquet(_folder(f"{state_path}/runs", batch_id))
        known = _before(spark, f"{state_path}/runs", run_type, batch_id + 1).select(*run_type.names)

        landed = batch.where(F.col("payload").isNotNull()).select("payload.*")
        ledger, folder = store.stage(spark, ingest.load_ledger(landed, weather_codes), "landed")
        ingest.ledger_rejects(ledger).write.mode("overwrite").parquet(_folder(rejects_path, batch_id))
        early = ledger.where(F.col("timestamp").isNotNull()).join(known.select("run_id"), "run_id", "left_anti")
        early.select(*ledger.columns).write.mode("overwrite").parquet(_folder(f"{state_path}/waiting", batch_id))

        added = ingest.ledger_rows(ledger, known)
        if not new_runs.isEmpty():
            waiting = _before(spark, f"{state_path}/waiting", ledger.schema, batch_id)
            added = added.unionByName(ingest.ledger_rows(waiting, new_runs))
        store.require_columns(store.conform(added)).write.mode("overwrite").parquet(_folder(added_path, batch_id))
        store.remove_staged(spark, folder)

    return _start(feed, process, checkpoint)


ALERTS = "city string, event string, alert_date date, last_load_date date"
# The newest load day of each city, and whether its silence since then was reported.
# The row without a city holds the newest day seen in the feed.
WATCH = "city string, last_load_date date, reported boolean"


def load_alerts(seen: DataFrame, today) -> tuple[DataFrame, DataFrame]:
    """Alerts due by ``today``, and what to remember, from cities' load days.

    ``seen`` holds the remembered day of each city and the new ones, with the
    columns of ``WATCH``.  A day is missed if it is before ``today`` and
    brought no load after the city's first.
    """
    days = seen.groupBy("city", "last_load_date").agg(F.max("reported").alias("reported"))
    order = Window.partitionBy("city").orderBy("last_load_date")
    steps = days.withColumn("_next", F.lead("last_load_date").over(order))
    first_missed = F.date_add("last_load_date", 1)
    silent = F.coalesce(F.col("_next"), F.lit(today)) > first_missed
    overdue = steps.where(silent & ~F.col("reported")).select(
        "city", F.lit("overdue").alias("event"), first_missed.alias("alert_date"), "last_load_date"
    )
    recovered = steps.where(silent & F.col("_next").isNotNull()).select(
        "city", F.lit("recovered").alias("event"), F.col("_next").alias("alert_date"), "last_load_date"
    )
    watch = steps.where(F.col("_next").isNull()).select(
        "city", "last_load_date", (F.col("reported") | silent).alias("reported")
    )
    return overdue.unionByName(recovered), watch


def start_load_watch(
    spark: SparkSession,
    payloads: DataFrame,
    runs: DataFrame,
    alerts_path: str,
    state_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Report once when a city's daily load is overdue, and once when it is back.

    A load day is the UTC day on which an accepted payload of a non-dry run was
    fetched.  Payloads arrive in the order of ``fetched_at``.  The clock is the
    newest day in the whole feed, so a silent city is noticed although nothing
    of its own arrives.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        screened = P.screen_payloads(batch).select(
            "run_id", "city", F.to_date("fetched_at").alias("last_load_date"), F.col("reason").isNull().alias("ok")
        )
        live = runs.where(~F.col("dry_run")).select("run_id", F.lit(True).alias("live"))
        new = screened.join(live, "run_id", "left").select(
            F.when(F.col("ok") & F.col("live"), F.col("city")).alias("city"),
            "last_load_date", F.lit(False).alias("reported"),
        ).distinct()
        new, folder = store.stage(spark, new, "load-days")
        known = spark.createDataFrame([], WATCH)
        if batch_id > 0:
            known = spark.read.schema(WATCH).parquet(_folder(state_path, batch_id - 1))
        seen = known.unionByName(new)
        today = seen.agg(F.max("last_load_date")).first()[0]
        alerts, watch = load_alerts(seen.where(F.col("city").isNotNull()), today)
        clock = spark.createDataFrame([(None, today, False)], WATCH)
        alerts.write.mode("overwrite").parquet(_folder(alerts_path, batch_id))
        watch.unionByName(clock).write.mode("overwrite").parquet(_folder(state_path, batch_id))
        store.remove_staged(spark, folder)

    return _start(payloads, process, checkpoint)
