"""Fetch hourly weather for request rows from an HTTP service, on the executors.

Requests are rows of a DataFrame (one per city and run).  They
are spread over ``partitions`` tasks, and each task calls the service for
its rows through a *transport*: a picklable callable that takes the query
parameters and returns ``(body, error)``.  Exactly one of the two is set:
a failure (timeout, HTTP status, network error) becomes an error row and
never fails the task, so one bad city cannot stop the others.

Every action or task retry would call the service again, so callers land
the responses (write them) once, before anything else reads them.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The hourly variables requested for every location.
HOURLY_VARIABLES = [
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "precipitation",
    "windspeed_10m",
    "weathercode",
]
# Seconds to wait for one response.
DEFAULT_TIMEOUT = 15.0
# Concurrent requests inside one task (the calls wait on the network).
DEFAULT_THREADS = 4

RESPONSE_SCHEMA = (
    "request_id bigint, run_id bigint, city string, fetched_at timestamp, body string, error string"
)

Transport = Callable[[dict], tuple]


def request_params(row: dict, variables: list[str] = HOURLY_VARIABLES) -> dict:
    """Query parameters for one request row."""
    return {
        "latitude": row["latitude"],
        "longitude": row["longitude"],
        "start_date": row["start_date"],
        "end_date": row["end_date"],
        "hourly": ",".join(variables),
        "timezone": "UTC",
    }


class HttpTransport:
    """GET ``base_url`` with the parameters; no retry, as a failed city is reported."""

    def __init__(self, base_url: str, timeout: float = DEFAULT_TIMEOUT):
        self.base_url = base_url
        self.timeout = timeout

    def __call__(self, params: dict) -> tuple:
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return None, f"HTTP {exc.code} {exc.reason}"
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            return None, f"request failed: {exc}"


def _fetch_batches(transport: Transport, threads: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def call(row: dict) -> dict:
        try:
            body, error = transport(request_params(row))
        except Exception as exc:  # a transport bug must not fail the other cities
            body, error = None, f"transport error: {exc}"
        return {
            "request_id": row["request_id"],
            "run_id": row["run_id"],
            "city": row["city"],
            "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            "body": body,
            "error": error,
        }

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                rows = list(pool.map(call, batch.to_dict("records")))
                yield pd.DataFrame(rows, columns=["request_id", "run_id", "city", "fetched_at", "body", "error"])

    return run


def with_request_ids(requests: DataFrame, *key: str) -> DataFrame:
    """A stable request id per ``key``, so a re-run lands the same ids."""
    return requests.withColumn("request_id", F.abs(F.xxhash64(*key)))


def recorded_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer requests from recorded responses, to replay a fetch without the service.

    A response belongs to one place and date range.  Like a live call, a
    status other than 200, a missing answer and a range that was never
    recorded give an error row.
    """
    asked = ["latitude", "longitude", "start_date", "end_date"]
    recorded = responses.dropDuplicates(asked).withColumn("_recorded", F.lit(True))
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    error = (
        F.when(F.col("_recorded").isNull(), F.lit("no response on record"))
        .when(F.col("status").isNull(), F.lit("request failed: timed out"))
        .when(~ok, F.concat(F.lit("HTTP "), F.col("status").cast("string")))
    )
    return requests.join(recorded, asked, "left").select(
        "request_id", "run_id", "city", F.current_timestamp().alias("fetched_at"),
        F.when(ok, F.col("body")).alias("body"), error.alias("error"),
    )


def fetch_payloads(
    requests: DataFrame,
    transport: Transport,
    partitions: int | None = None,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """One landed response or error per request row.

    ``requests`` needs request_id, run_id, city, latitude, longitude,
    start_date and end_date.  The rows are spread round-robin over
    ``partitions`` tasks, which bounds how many calls run at once.
    """
    cols = ["request_id", "run_id", "city", "latitude", "longitude", "start_date", "end_date"]
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    return requests.select(*cols).repartition(n).mapInPandas(
        _fetch_batches(transport, threads), RESPONSE_SCHEMA
    )
