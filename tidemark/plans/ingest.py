"""Weather ingestion jobs: landed payloads -> screened payloads -> observations.

The flow of one scheduled load, as Spark jobs over tables of runs and
payloads: resolve the typed city lists, screen each landed payload (setting
bad ones aside with a reason), flatten accepted payloads into typed hourly
rows, and append the rows of non-dry runs to the observation store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark import config, schemas
from tidemark.functions import coerce_number, parse_hour_text
from tidemark.operators import payloads as P
from tidemark.operators import places
from tidemark.operators import runs as R
from tidemark.sources import store
from tidemark.sources.tables import read_store, read_table

log = logging.getLogger(__name__)

# Rows a dry run shows instead of loading.
PREVIEW_ROWS = 10


class NoAcceptedPayloads(RuntimeError):
    """Every payload of the runs being loaded was set aside; nothing is written."""


def screened_payloads(spark: SparkSession, root: str) -> DataFrame:
    return P.screen_payloads(read_table(spark, root, "payloads"))


def observation_rows(screened: DataFrame, runs: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Observation rows of accepted payloads, with their run's date and flags.

    Carries ``run_id``, ``dry_run``, ``request_id``, ``fetched_at`` and
    ``pos`` next to the 17 stored columns, for ordering and merging.
    """
    accepted = P.accepted_payloads(screened).join(
        runs.select("run_id", "run_date", "dry_run"), "run_id", "inner"
    )
    keep = ["run_id", "run_date", "dry_run", "request_id", "fetched_at", "city"]
    cells = P.explode_hours(accepted, keep)
    kept = P.hours_with_time(cells)
    return P.to_observations(kept, weather_codes, F.col("run_date"))


CARRY = ["run_id", "dry_run", "request_id", "fetched_at", "pos"]


def loadable_rows(screened: DataFrame, runs: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Observation rows of the accepted payloads of non-dry runs."""
    live = runs.where(~F.col("dry_run"))
    return P.observation_columns(observation_rows(screened, live, weather_codes), CARRY)


def load_batch(spark: SparkSession, root: str, screened: DataFrame | None = None) -> DataFrame:
    """Observation rows that a load of every non-dry run would append."""
    screened = screened if screened is not None else screened_payloads(spark, root)
    return loadable_rows(
        screened, read_table(spark, root, "run_requests"), read_table(spark, root, "weather_codes")
    )


def load_batch_with_elevation(spark: SparkSession, root: str) -> DataFrame:
    """The load batch plus ``elevation_m``, the body's elevation (null when absent)."""
    screened = screened_payloads(spark, root)
    rows = observation_rows(
        screened, read_table(spark, root, "run_requests"), read_table(spark, root, "weather_codes")
    )
    rows = rows.withColumn("elevation_m", coerce_number(F.col("_elev")))
    return P.observation_columns(rows.where(~F.col("dry_run")), ["elevation_m"])


def load_ledger(payloads: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Typed rows of every landed payload: one per array position, whether its run is known or not.

    A payload that was set aside, or holds no hours, gives one row without
    ``pos``.  A position whose time is unreadable has no ``timestamp``.
    """
    keep = ["run_id", "request_id", "fetched_at", "city", "reason", "error"]
    cells = P.explode_hours(P.screen_payloads(payloads), keep, keep_empty=True)
    timed = cells.withColumn("timestamp", parse_hour_text(F.col("_time")))
    rows = P.to_observations(timed, weather_codes, F.lit(None).cast("string"))
    return P.observation_columns(rows, [c for c in CARRY if c != "dry_run"] + ["reason", "error"])


def ledger_rejects(ledger: DataFrame) -> DataFrame:
    """The payloads of ``ledger`` that were set aside, with their reason."""
    return P.payload_rejects(ledger)


def ledger_rows(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of ``ledger`` that a load of the non-dry ``runs`` appends, with their provenance."""
    live = runs.where(~F.col("dry_run")).select("run_id", F.col("run_date").alias("pipeline_run_date"), "dry_run")
    kept = ledger.where(F.col("timestamp").isNotNull()).drop("pipeline_run_date")
    return P.observation_columns(kept.join(live, "run_id"), CARRY)


def load_payloads(
    payloads: DataFrame,
    runs: DataFrame,
    weather_codes: DataFrame,
    store_path: str | None,
    quarantine_path: str | None,
    allow_empty: bool = False,
) -> DataFrame:
    """Append the accepted rows of non-dry runs to the store, and the rejects to the quarantine.

    When no payload of a non-dry run was accepted, nothing is written and
    ``NoAcceptedPayloads`` is raised, unless ``allow_empty``.  Without paths,
    nothing is stored either way.

    Each body is parsed once, while its typed rows are written to the shared
    scratch folder.  The guard, the quarantine, the store and the returned
    ledger (see ``load_ledger``) all read those rows.  They go when the
    session ends.
    """
    spark = payloads.sparkSession
    ledger, folder = store.stage(spark, load_ledger(payloads, weather_codes), "load")
    config.delete_at_exit(spark, folder)
    live = runs.where(~F.col("dry_run")).select("run_id")
    accepted = ledger.where(F.col("reason").isNull()).join(live, "run_id", "left_semi")
    if not allow_empty and accepted.isEmpty():
        raise NoAcceptedPayloads("no payload of the runs being loaded was accepted")
    if quarantine_path:
        store.append(spark, ledger_rejects(ledger), quarantine_path)
    if store_path:
        # The counts come from the append itself, not from another pass over the rows.
        loaded = Observation("loaded")
        rows = store.require_columns(store.conform(ledger_rows(ledger, runs)))
        store.append(spark, rows.observe(loaded, F.count("*").alias("rows"), F.max("date").alias("last")), store_path)
        log.info("loaded %d rows, up to %s", loaded.get["rows"], loaded.get["last"])
    return ledger


def ingest_weather_run(
    spark: SparkSession,
    root: str,
    store_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Load every run's landed payloads into the store at ``store_path``; returns the load's ledger.

    Rejected payloads (dry runs included) go to ``quarantine_path`` and never
    stop the load; a load without any accepted payload fails.
    """
    config.use_utc(spark)
    return load_payloads(
        read_table(spark, root, "payloads"),
        read_table(spark, root, "run_requests"),
        read_table(spark, root, "weather_codes"),
        store_path,
        quarantine_path,
    )


# ----------------------------------------------------------------------------
# Jobs of (spark, root) returning one DataFrame each.


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Set aside every landed payload that can't be loaded, with the first reason that applies.

    The rejects are appended to a quarantine table, and returned from there.
    """
    config.use_utc(spark)
    quarantine = config.output_path(spark, "payload_rejects")
    rejects = P.payload_rejects(screened_payloads(spark, root))
    store.append(spark, rejects, quarantine)
    return spark.read.schema(rejects.schema).parquet(quarantine)


def ingest_weather_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the load into a new store under the warehouse and return what it appended."""
    config.use_utc(spark)
    target = config.output_path(spark, "hourly_weather")
    ingest_weather_run(spark, root, target, config.output_path(spark, "payload_rejects"))
    return read_store(spark, target)


def load_receipts(
    spark: SparkSession, root: str, store_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Load all landed payloads and account for it, one receipt per run.

    A run that nothing landed for has counts of 0; a payload without a run is
    neither loaded nor counted.
    """
    ledger = ingest_weather_run(
        spark, root,
        store_path or config.output_path(spark, "hourly_weather"),
        quarantine_path or config.output_path(spark, "payload_rejects"),
    )
    return R.load_receipts(ledger, read_table(spark, root, "run_requests"))


def city_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted payload: hours received, kept, and dropped for a bad time."""
    config.use_utc(spark)
    return R.city_row_counts(screened_payloads(spark, root))


def observation_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted payload: null and junk cells over its kept hours."""
    config.use_utc(spark)
    return R.observation_quality(screened_payloads(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One status line per run."""
    config.use_utc(spark)
    return R.run_summary(
        read_table(spark, root, "run_requests"),
        read_table(spark, root, "locations"),
        screened_payloads(spark, root),
    )


def dry_run_preview(spark: SparkSession, root: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """First ``rows`` observation rows of each dry run, by request and position.

    The ``row_number() <= n`` filter is planned as a group limit that trims
    each partition before the shuffle, so a large dry run never sorts all of
    its rows in one task.
    """
    config.use_utc(spark)
    dry = read_table(spark, root, "run_requests").where(F.col("dry_run"))
    payloads = read_table(spark, root, "payloads").join(dry.select("run_id"), "run_id", "left_semi")
    obs = observation_rows(P.screen_payloads(payloads), dry, read_table(spark, root, "weather_codes"))
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy("request_id", "pos"))
    ranked = obs.withColumn("preview_rank", rank).where(F.col("preview_rank") <= rows)
    return ranked.select(
        "run_id", F.col("preview_rank").cast("int").alias("preview_rank"),
        *P.observation_columns(obs).columns,
    )


def flatten_hourly(spark: SparkSession, root: str) -> DataFrame:
    """One row per array position of every accepted payload, cells as landed text.

    A view of what each feed sent before any cleaning: useful to trace a
    null or dropped hour back to its raw cell.
    """
    config.use_utc(spark)
    keep = ["request_id", "run_id", "city"]
    cells = P.explode_hours(P.accepted_payloads(screened_payloads(spark, root)), keep)
    return cells.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"_{a}").alias(a) for a in schemas.HOURLY_ARRAYS],
    )


def transform_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed observation rows of every accepted payload, dry runs included.

    The 17 stored columns plus the payload's request id, array position, run
    and dry-run flag, so a row can be traced to the response it came from.
    """
    config.use_utc(spark)
    rows = observation_rows(
        screened_payloads(spark, root),
        read_table(spark, root, "run_requests"),
        read_table(spark, root, "weather_codes"),
    )
    return P.observation_columns(rows, ["request_id", "pos", "run_id", "dry_run"]).withColumn(
        "pos", F.col("pos").cast("int")
    )


def request_plan(spark: SparkSession, root: str) -> DataFrame:
    """One fetch request per typed entry that names a known location."""
    config.use_utc(spark)
    return R.request_plan(read_table(spark, root, "run_requests"), read_table(spark, root, "locations"))


def unknown_cities(spark: SparkSession, root: str) -> DataFrame:
    """Typed entries matching no known location."""
    config.use_utc(spark)
    return R.unknown_cities(read_table(spark, root, "run_requests"), read_table(spark, root, "locations"))


def suggest_cities(spark: SparkSession, root: str) -> DataFrame:
    """The closest known places to each typed entry that matches none."""
    return R.suggest_cities(unknown_cities(spark, root), read_table(spark, root, "locations"))


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each request's date range split into chunks of at most seven days."""
    return R.backfill_plan(request_plan(spark, root))


def payload_places(spark: SparkSession, root: str) -> DataFrame:
    """Check every accepted answer against the known places: which is nearest, and is it the wrong one."""
    config.use_utc(spark)
    body = F.col("_parsed")
    answers = P.accepted_payloads(screened_payloads(spark, root)).select(
        "request_id", "city", coerce_number(body["latitude"]).alias("latitude"), coerce_number(body["longitude"]).alias("longitude")
    )
    # Several joins read the answers, so their bodies are parsed for one written table.
    answers, folder = store.stage(spark, answers.where(places.on_globe(F.col("latitude"), F.col("longitude"))), "answers")
    config.delete_at_exit(spark, folder)
    return places.payload_places(answers, read_table(spark, root, "locations"))


def late_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that landed on a later UTC day than their run."""
    config.use_utc(spark)
    return R.late_payloads(read_table(spark, root, "payloads"), read_table(spark, root, "run_requests"))


def validate_locations(spark: SparkSession, root: str) -> DataFrame:
    """Known locations with missing or out-of-range coordinates."""
    return R.validate_locations(read_table(spark, root, "locations"))
