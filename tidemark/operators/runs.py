"""Runs and requests: resolve typed city lists, plan fetches, and summarise runs.

A run's ``cities`` text is split into entries with ``posexplode`` so every
entry of every run is one row; resolution is an equi-join to the locations
dimension, which the planner broadcasts while it is small and joins by
sort-merge (with adaptive skew splitting for a much-requested place) once
it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import coerce_number, parse_hour_text, trim_space
from tidemark.operators.payloads import _hourly, accepted_payloads

# Default request window: the run date and the six days before it.
DEFAULT_WINDOW_DAYS = 7
# Longest date range one fetch request may cover.
CHUNK_DAYS = 7


def city_entries(runs: DataFrame) -> DataFrame:
    """One row per comma-separated entry of each run, numbered from 1, trimmed."""
    return runs.select(
        "run_id",
        "run_date",
        "start_date",
        "end_date",
        F.posexplode(F.split(F.col("cities"), ",", -1)).alias("_pos", "_raw"),
    ).select(
        "run_id",
        "run_date",
        "start_date",
        "end_date",
        (F.col("_pos") + 1).cast("int").alias("position"),
        trim_space(F.col("_raw")).alias("entry"),
    )


def _iso(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def date_range(window_days: int = DEFAULT_WINDOW_DAYS) -> list[Column]:
    """A run's own start and end date, else the ``window_days`` days ending on the run date."""
    run_day = F.to_date(F.col("run_date"))
    return [
        F.coalesce(F.col("start_date"), _iso(F.date_sub(run_day, window_days - 1))).alias("start_date"),
        F.coalesce(F.col("end_date"), _iso(run_day)).alias("end_date"),
    ]


def request_plan(runs: DataFrame, locations: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """One fetch request per entry that names a known location exactly.

    Coordinates come from the dimension as they are (even when null or out of
    range); the date range is the run's own, else the ``window_days`` days
    ending on the run date.
    """
    places = locations.select(F.col("city").alias("entry"), "latitude", "longitude")
    return city_entries(runs).join(places, "entry", "inner").select(
        "run_id",
        "position",
        F.col("entry").alias("city"),
        "latitude",
        "longitude",
        *date_range(window_days),
    )


def retry_plan(screened: DataFrame, runs: DataFrame, locations: DataFrame) -> DataFrame:
    """One fetch request per non-dry run and city of which no payload was accepted.

    However often a city failed in a run, it is asked for once.  A city
    without a location of exactly that name has no coordinates to ask for.
    """
    failed = (
        screened.groupBy("run_id", "city")
        .agg(F.bool_and(F.col("reason").isNotNull()).alias("_failed"))
        .where("_failed")
    )
    return (
        failed.join(runs.where(~F.col("dry_run")), "run_id")
        .join(locations.select("city", "latitude", "longitude"), "city")
        .select("run_id", "city", "latitude", "longitude", *date_range())
    )


def unknown_cities(runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Entries that match no known location (case-sensitive); skipped, not failed."""
    known = locations.select(F.col("city").alias("entry"))
    return (
        city_entries(runs)
        .join(known, "entry", "left_anti")
        .select("run_id", "position", "run_date", "entry")
    )


# Typos of up to this many edits are found by the letters that the two names share.
NEAR_EDITS = 2
# Places that one task compares with a name far from all of them.
BLOCK_PLACES = 10_000


def _with_letters_left_out(name: Column) -> Column:
    """``name`` and what is left of it without any one or two of its letters."""

    def shorter(text: Column) -> Column:
        cut = F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
        )
        return F.array_distinct(cut)

    once = shorter(name)
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, shorter))))


def suggest_cities(unknown: DataFrame, locations: DataFrame) -> DataFrame:
    """The closest known places to each entry that matches none, however far they are.

    ``distance`` counts the letters to insert, delete or replace, in lower
    case.  Two names at most ``NEAR_EDITS`` apart are equal once each leaves out
    as many letters, so a join on what is left finds them.  The few entries that
    are far from every place are compared with all of them, in blocks.
    """
    entries = unknown.where("entry <> ''").groupBy("entry").agg(F.count("*").alias("times"))
    typed = entries.select("entry", F.lower("entry").alias("name"))
    places = locations.select("city", F.lower("city").alias("place"))

    def closest(pairs: DataFrame) -> DataFrame:
        near = pairs.withColumn("distance", F.levenshtein("name", "place"))
        order = Window.partitionBy("entry").orderBy("distance")
        return near.withColumn("rank", F.rank().over(order)).where("rank = 1").groupBy("entry").agg(
            F.min("distance").alias("distance"), F.array_sort(F.collect_list("city")).alias("suggestions")
        )

    left_out = lambda df, name: df.withColumn("key", F.explode(_with_letters_left_out(F.col(name))))
    met = left_out(typed, "name").join(left_out(places, "place"), "key").select("entry", "name", "city", "place").distinct()
    near = closest(met).where(F.col("distance") <= NEAR_EDITS)
    blocks = places.agg(F.greatest(F.ceil(F.count("*") / BLOCK_PLACES), F.lit(1)).cast("int").alias("blocks"))
    n_blocks = blocks.first()[0]
    far = typed.join(near, "entry", "left_anti").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    all_places = places.withColumn("block", F.pmod(F.xxhash64("city"), F.lit(n_blocks)).cast("int"))
    found = near.unionByName(closest(far.join(all_places, "block")))
    return entries.join(found, "entry", "left").select(
        "entry", "times", "distance", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions")
    )


def backfill_plan(requests: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Split each request's inclusive date range into chunks of ``chunk_days``."""
    start = F.to_date(F.col("start_date"))
    end = F.to_date(F.col("end_date"))
    n_days = F.datediff(end, start) + 1
    n_chunks = F.ceil(n_days / chunk_days).cast("int")
    chunks = F.when(n_days > 0, F.sequence(F.lit(0), n_chunks - 1)).otherwise(
        F.array().cast("array<int>")
    )
    exploded = requests.select(
        "run_id", "position", "city", start.alias("_start"), end.alias("_end"),
        F.explode(chunks).alias("_k"),
    )
    chunk_start = F.date_add(F.col("_start"), F.col("_k") * chunk_days)
    chunk_end = F.least(F.date_add(chunk_start, chunk_days - 1), F.col("_end"))
    return exploded.select(
        "run_id",
        "position",
        (F.col("_k") + 1).cast("int").alias("chunk"),
        "city",
        _iso(chunk_start).alias("chunk_start"),
        _iso(chunk_end).alias("chunk_end"),
    )


def late_payloads(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Payloads whose UTC landing date is after their run's date."""
    days_late = F.datediff(F.to_date(F.col("fetched_at")), F.to_date(F.col("run_date")))
    return (
        payloads.select("request_id", "run_id", "city", "fetched_at")
        .join(runs.select("run_id", "run_date"), "run_id", "inner")
        .where(days_late > 0)
        .select(
            "request_id", "run_id", "city", "run_date", "fetched_at",
            days_late.cast("int").alias("days_late"),
        )
    )


def validate_locations(locations: DataFrame) -> DataFrame:
    """Known locations with a missing or out-of-range coordinate, listing each problem."""
    lat, lon = F.col("latitude"), F.col("longitude")
    problems = F.filter(
        F.array(
            F.when(lat.isNull(), F.lit("missing_latitude")),
            F.when(lon.isNull(), F.lit("missing_longitude")),
            F.when(~lat.between(-90.0, 90.0), F.lit("latitude_out_of_range")),
            F.when(~lon.between(-180.0, 180.0), F.lit("longitude_out_of_range")),
        ),
        lambda p: p.isNotNull(),
    )
    return locations.select("city", "latitude", "longitude", problems.alias("problems")).where(
        F.size("problems") > 0
    )


def _kept_hours(time_array: Column) -> Column:
    return F.size(F.filter(time_array, lambda t: parse_hour_text(t).isNotNull()))


def city_row_counts(screened: DataFrame) -> DataFrame:
    """Per accepted payload: hours received and hours whose time parses.

    Counted inside each payload row with array functions, so there is no
    explode and no shuffle.
    """
    time_array = _hourly("time")
    return accepted_payloads(screened).select(
        "request_id",
        "run_id",
        "city",
        F.size(time_array).cast("bigint").alias("rows_received"),
        _kept_hours(time_array).cast("bigint").alias("rows_kept"),
    ).withColumn("dropped_times", F.col("rows_received") - F.col("rows_kept"))


def observation_quality(screened: DataFrame) -> DataFrame:
    """Per accepted payload, over kept hours: null measure cells, null codes, junk cells.

    The arrays are zipped and filtered inside each row; no explode, no shuffle.
    """
    names = schemas.HOURLY_ARRAYS
    wide = accepted_payloads(screened).select(
        "request_id", "city", *[_hourly(a).alias(a) for a in names]
    )
    kept = F.filter(
        F.arrays_zip(*[F.col(a) for a in names]),
        lambda c: parse_hour_text(c["time"]).isNotNull(),
    )

    def count(pred) -> Column:
        return F.size(F.filter(F.col("_kept"), pred)).cast("bigint")

    out = wide.select("request_id", "city", kept.alias("_kept"))

    def null_of(src: str):
        return lambda c: coerce_number(c[src]).isNull()

    null_cols = [
        count(null_of(src)).alias(f"null_{short}")
        for short, src in [
            ("temperature", "temperature_2m"),
            ("feels_like", "apparent_temperature"),
            ("humidity", "relative_humidity_2m"),
            ("precipitation", "precipitation"),
            ("windspeed", "windspeed_10m"),
        ]
    ]
    junk = F.aggregate(
        F.col("_kept"),
        F.lit(0).cast("bigint"),
        lambda acc, c: acc
        + sum(
            (c[src].isNotNull() & coerce_number(c[src]).isNull()).cast("bigint")
            for _, src in schemas.MEASURES
        ),
    )
    return out.select(
        "request_id",
        "city",
        F.size("_kept").cast("bigint").alias("rows_kept"),
        *null_cols,
        count(lambda c: c["weathercode"].isNull()).alias("null_code"),
        junk.alias("junk_cells"),
    )


def run_summary(runs: DataFrame, locations: DataFrame, screened: DataFrame) -> DataFrame:
    """One status line per run.

    Entry counts come from the exploded city list, payload counts from one
    aggregation over the screened payloads (partial aggregation keeps a run
    with many payloads cheap); both are joined back to the run table.
    """
    known = locations.select(F.col("city").alias("entry")).withColumn("_known", F.lit(True))
    entry_stats = (
        city_entries(runs)
        .join(known, "entry", "left")
        .groupBy("run_id")
        .agg(F.count_if(F.col("_known").isNull()).alias("unknown_entries"))
    )
    ok = F.col("reason").isNull()
    kept = F.when(ok, _kept_hours(_hourly("time"))).otherwise(0)
    payload_stats = screened.groupBy("run_id").agg(
        F.count_if(ok).alias("payloads_ok"),
        F.count_if(~ok).alias("payloads_failed"),
        F.sum(kept).cast("bigint").alias("rows_kept"),
        F.array_sort(F.collect_list(F.when(~ok, F.col("city")))).alias("failed_cities"),
    )
    zero = F.lit(0).cast("bigint")
    out = (
        runs.select(
            "run_id", "run_date", "dry_run",
            F.size(F.split(F.col("cities"), ",", -1)).cast("bigint").alias("entries"),
        )
        .join(entry_stats, "run_id", "left")
        .join(payload_stats, "run_id", "left")
        .select(
            "run_id", "run_date", "dry_run", "entries",
            F.coalesce("unknown_entries", zero).cast("bigint").alias("unknown_entries"),
            F.coalesce("payloads_ok", zero).cast("bigint").alias("payloads_ok"),
            F.coalesce("payloads_failed", zero).cast("bigint").alias("payloads_failed"),
            F.coalesce("rows_kept", zero).cast("bigint").alias("rows_kept"),
            F.coalesce("failed_cities", F.array().cast("array<string>")).alias("failed_cities"),
        )
    )
    return out.select(
        "run_id", "run_date", "dry_run", "entries", "unknown_entries", "payloads_ok",
        "payloads_failed", "rows_kept", run_status().alias("status"), "failed_cities",
    )


def load_receipts(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """What each run's load received, set aside, dropped and stored.

    ``ledger`` holds one row per array position of a payload, and one for a
    payload without any.  One partial aggregation counts it, so a run with
    many payloads is combined inside each task first.
    """
    payload = F.coalesce(F.col("pos"), F.lit(0)) == 0
    kept = F.col("timestamp").isNotNull()
    nulls = sum(F.col(name).isNull().cast("bigint") for name, _ in schemas.MEASURES)
    counts = {
        "payloads_received": F.count_if(payload),
        "payloads_rejected": F.count_if(payload & F.col("reason").isNotNull()),
        "hours_received": F.count("pos"),
        "hours_dropped": F.count_if(F.col("pos").isNotNull() & ~kept),
        "rows_written": F.count_if(kept),
        "null_values": F.sum(F.when(kept, nulls)),
    }
    per_run = ledger.groupBy("run_id").agg(*[c.alias(name) for name, c in counts.items()])
    per_run = runs.select("run_id", "run_date", "dry_run").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    shown = {name: F.coalesce(F.col(name), zero) for name in counts}
    shown["rows_written"] = F.when(F.col("dry_run"), zero).otherwise(shown["rows_written"])
    return per_run.select("run_id", "run_date", "dry_run", *[c.alias(name) for name, c in shown.items()])


def run_status(ok: str = "payloads_ok", failed: str = "payloads_failed") -> Column:
    """failed when nothing succeeded, partial when something failed, else ok."""
    return (
        F.when(F.col(ok) == 0, F.lit("failed"))
        .when(F.col(failed) > 0, F.lit("partial"))
        .otherwise(F.lit("ok"))
    )
