"""The scheduled run end to end: resolve cities, fetch, land, validate, load.

Requests are planned with Spark, one per typed entry that names a known
location.  A service answers them: the weather service over HTTP, called on
the executors, or a table of recorded responses.  The answers are written
to a landing folder before anything reads them, so no retry or second
action calls the service again.  Places whose coordinates are missing or
out of range land as errors without a call.  The landed payloads then go
through the same screening and loading as any others.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import config, schemas
from tidemark.operators import runs as R
from tidemark.plans import ingest
from tidemark.sources import store
from tidemark.sources.fetch import HttpTransport, fetch_payloads, recorded_answers, with_request_ids
from tidemark.sources.tables import read_table

log = logging.getLogger(__name__)

# Session setting naming the weather service's base address.
SERVICE_URL_CONF = "spark.tidemark.weather.url"

# Answers request rows with payload rows.
Service = Callable[[DataFrame], DataFrame]

DEFAULT_RETRY_DATE = "2026-01-15"
DEFAULT_RUN_DATE = "2025-12-31"
DEFAULT_CITIES = "Old Harrowmere, Old Quillanport,Old Vesk Tarn,old saltmarrow"


def configured_service(spark: SparkSession, root: str) -> Service:
    """The service at ``spark.tidemark.weather.url``, else the recorded ``payload_responses``."""
    url = spark.conf.get(SERVICE_URL_CONF, None)
    if url:
        return lambda requests: fetch_payloads(requests, HttpTransport(url))
    responses = read_table(spark, root, "payload_responses")
    return lambda requests: recorded_answers(requests, responses)


def planned_requests(runs: DataFrame, locations: DataFrame) -> DataFrame:
    """The runs' requests, each with a stable id."""
    return with_request_ids(R.request_plan(runs, locations), "run_id", "position")


def fetch_and_land(requests: DataFrame, service: Service, landing_path: str) -> DataFrame:
    """Land one answer or error per request; returns those of this call alone.

    Each call writes its own folder ``fetch=...`` under ``landing_path``, so
    a landing folder can serve many runs.
    """
    spark = requests.sparkSession
    usable = F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    refused = requests.where(~F.coalesce(usable, F.lit(False))).select(
        "request_id", "run_id", "city",
        F.current_timestamp().alias("fetched_at"),
        F.lit(None).cast("string").alias("body"),
        F.lit("bad coordinates: not requested").alias("error"),
    )
    folder = f"{landing_path.rstrip('/')}/fetch={uuid.uuid4().hex}"
    service(requests.where(usable)).unionByName(refused).write.parquet(folder)
    return spark.read.schema(schemas.PAYLOADS).parquet(folder)


def fetch_and_load(
    runs: DataFrame,
    locations: DataFrame,
    weather_codes: DataFrame,
    service: Service,
    landing_path: str,
    store_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Fetch, land, screen and load ``runs``; returns the load's ledger.

    Dry runs are fetched and screened but add nothing to the store.  When no
    other run gets an accepted answer, the load fails and writes nothing.
    """
    landed = fetch_and_land(planned_requests(runs, locations), service, landing_path)
    return ingest.load_payloads(landed, runs, weather_codes, store_path, quarantine_path)


def _loaded(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows that a load appended, as the store holds them."""
    return store.conform(ingest.ledger_rows(ledger, runs))


# ----------------------------------------------------------------------------
# Jobs of (spark, root).  Paths default to new folders under the warehouse.


def fetch_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every planned request and return the landed answers and errors."""
    config.use_utc(spark)
    requests = planned_requests(
        read_table(spark, root, "run_requests"), read_table(spark, root, "locations")
    )
    return fetch_and_land(requests, configured_service(spark, root), config.output_path(spark, "payloads"))


def fetch_and_ingest_weather(
    spark: SparkSession,
    root: str,
    store_path: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """The whole scheduled run of ``run_requests``; returns the rows it appended to the store."""
    config.use_utc(spark)
    runs, codes = read_table(spark, root, "run_requests"), read_table(spark, root, "weather_codes")
    ledger = fetch_and_load(
        runs,
        read_table(spark, root, "locations"),
        codes,
        service or configured_service(spark, root),
        config.output_path(spark, "payloads"),
        store_path or config.output_path(spark, "hourly_weather"),
        config.output_path(spark, "payload_rejects"),
    )
    return _loaded(ledger, runs)


def run_for_cities(
    spark: SparkSession,
    root: str,
    cities: str = DEFAULT_CITIES,
    start_date: str | None = None,
    end_date: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
    dry_run: bool = False,
    store_path: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Run for a comma-separated city list; returns the rows appended to the store.

    Without dates, the seven days to ``run_date`` are loaded.  Entries that
    match no location and cities that failed are logged as warnings.  A run
    fails if no city got an accepted answer.  A dry run returns the rows it
    would have added and stores nothing; what it fetched goes with the session.
    """
    config.use_utc(spark)
    locations, codes = read_table(spark, root, "locations"), read_table(spark, root, "weather_codes")
    run = (1, run_date, cities, start_date, end_date, False, None)
    runs = spark.createDataFrame([run], schemas.RUN_REQUESTS)
    # Both reports hold at most one row per entry of the argument.
    for row in R.unknown_cities(runs, locations).collect():
        log.warning("no location is named %r", row.entry)
    if dry_run:
        landing = config.scratch_path(spark, "payloads")
        config.delete_at_exit(spark, landing)
        store_path = quarantine_path = None
    else:
        landing = config.output_path(spark, "payloads")
        store_path = store_path or config.output_path(spark, "hourly_weather")
        quarantine_path = config.output_path(spark, "payload_rejects")
    service = service or configured_service(spark, root)
    ledger = fetch_and_load(runs, locations, codes, service, landing, store_path, quarantine_path)
    for row in ingest.ledger_rejects(ledger).collect():
        log.warning("%s failed: %s", row.city, row.error or row.reason)
    rows = _loaded(ledger, runs)
    loaded = ledger.where("reason is null").agg(F.count("timestamp"), F.count_distinct("request_id")).first()
    log.info("%d rows of %d cities", *loaded)
    return rows


def retry_failed_cities(
    spark: SparkSession,
    root: str,
    retry_date: str = DEFAULT_RETRY_DATE,
    store_path: str | None = None,
    quarantine_path: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Ask again for the cities that failed in earlier runs; returns the rows appended.

    Rows carry ``retry_date`` as their load date.  Cities that fail again go
    to the quarantine and never stop the others.
    """
    config.use_utc(spark)
    date.fromisoformat(retry_date)
    runs, codes = read_table(spark, root, "run_requests"), read_table(spark, root, "weather_codes")
    requests = R.retry_plan(ingest.screened_payloads(spark, root), runs, read_table(spark, root, "locations"))
    landed = fetch_and_land(
        with_request_ids(requests, "run_id", "city"),
        service or configured_service(spark, root),
        config.output_path(spark, "payloads"),
    )
    retried = runs.withColumn("run_date", F.lit(retry_date))
    ledger = ingest.load_payloads(
        landed, retried, codes,
        store_path or config.output_path(spark, "hourly_weather"),
        quarantine_path or config.output_path(spark, "payload_rejects"),
        allow_empty=True,
    )
    return _loaded(ledger, retried)
