"""Landed weather payloads: screen each one, then flatten the accepted ones.

A payload is one row; its JSON body is parsed once with an explicit schema.
Two levels of failure are kept apart:

* a bad structure (invalid JSON, no ``hourly`` object, a missing array,
  arrays of unequal length, a non-numeric weather code, an absent
  coordinate key) sets the whole payload aside with a reason;
* a bad cell only nulls that cell, and a bad time only drops that hour.

Everything is a narrow transformation (parse, project, explode), so the
work spreads over however many partitions the payload table has, and no
hot city or run can skew it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidemark import schemas
from tidemark.functions import (
    coerce_number,
    half_even_2dp,
    is_decimal_text,
    parse_hour_text,
    rain_flag,
    weather_code_value,
    wind_category,
)

# Reasons a payload is set aside, in the order they are tested.
REJECT_REASONS = [
    "fetch_failed",
    "invalid_json",
    "missing_hourly",
    "missing_array",
    "unequal_lengths",
    "bad_weather_code",
    "missing_coordinate",
]

_PARSED = "_parsed"

# How a bare NaN or infinity reads once parsed as text; the quoted word has no quotes left.
BARE_NUMBERS = ['"NaN"', '"Infinity"', '"-Infinity"']
# Parsed as text, true and "true" are the same, so the body must tell.
FLAGS = ["true", "false"]
QUOTED_FLAG = r'"weathercode"\s*:\s*\[[^\]]*"(true|false)"'


def _listed(end: str) -> Column:
    """The body as first element of a list that ``end`` closes.

    Text after the body, even a bracket that closes the list early, leaves
    ``end`` somewhere else than in second place.
    """
    return F.concat(F.lit("["), F.col("body"), F.lit(f",{end}]"))


def _hourly(name: str) -> Column:
    return F.col(f"{_PARSED}.hourly").getField(name)


def _reason_when_unparsed() -> Column:
    """Reason for a body that did not fit the schema (rare path, evaluated lazily).

    The schema reads every scalar as text, so a misfit means the body is not
    JSON, ``hourly`` is not an object, or one of the arrays is not an array.
    """
    body = F.col("body")
    hourly_text = F.get_json_object(body, "$.hourly")
    not_array = reduce(
        or_,
        [
            F.json_array_length(F.get_json_object(body, f"$.hourly.{a}")).isNull()
            for a in schemas.HOURLY_ARRAYS
        ],
    )
    second = F.try_variant_get(F.try_parse_json(_listed('"end"')), "$[1]", "string")
    return (
        F.when(~F.equal_null(second, F.lit("end")), F.lit("invalid_json"))
        .when(F.json_object_keys(hourly_text).isNull(), F.lit("missing_hourly"))
        .when(not_array, F.lit("missing_array"))
        .otherwise(F.lit("invalid_json"))
    )


def _reason_when_parsed() -> Column:
    arrays = [_hourly(a) for a in schemas.HOURLY_ARRAYS]
    sizes = [F.size(a) for a in arrays]
    lat = F.col(f"{_PARSED}.latitude")
    lon = F.col(f"{_PARSED}.longitude")
    keys = F.json_object_keys(F.col("body"))
    # The key listing re-reads the body, so it only runs when a coordinate is
    # null; a null value passes, an absent key does not.
    absent_coordinate = F.when(
        lat.isNull() | lon.isNull(),
        ~(F.array_contains(keys, "latitude") & F.array_contains(keys, "longitude")),
    ).otherwise(F.lit(False))
    # Only quoted text can be a bad code; a bare NaN or true is a missing one.
    code, is_flag = _hourly("weathercode"), lambda x: x.isin(*FLAGS)
    bad_code = F.exists(
        code, lambda x: x.isNotNull() & ~is_decimal_text(x) & ~x.isin(*BARE_NUMBERS, *FLAGS)
    ) | F.when(F.exists(code, is_flag), F.col("body").rlike(QUOTED_FLAG)).otherwise(F.lit(False))
    return (
        F.when(F.col(f"{_PARSED}.hourly").isNull(), F.lit("missing_hourly"))
        .when(reduce(or_, [a.isNull() for a in arrays]), F.lit("missing_array"))
        .when(F.greatest(*sizes) != F.least(*sizes), F.lit("unequal_lengths"))
        .when(bad_code, F.lit("bad_weather_code"))
        .when(absent_coordinate, F.lit("missing_coordinate"))
    )


def screen_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each body once and add ``reason`` (null when the payload is accepted).

    The parsed body stays in the hidden ``_parsed`` column for
    ``explode_hours``; persist the result when it feeds several outputs.
    """
    parsed = F.from_json(
        _listed('{"_end": "here"}'),
        ArrayType(schemas.PAYLOAD_BODY),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    failed = F.col("error").isNotNull() | F.col("body").isNull()
    unparsed = F.col(_PARSED).isNull() | F.col(f"{_PARSED}._corrupt_record").isNotNull()
    reason = (
        F.when(failed, F.lit("fetch_failed"))
        .when(unparsed, _reason_when_unparsed())
        .otherwise(_reason_when_parsed())
    )
    # The parse is a one-row generator, so the optimizer cannot copy the
    # from_json call into every expression (and pushed-down filter) that
    # reads the parsed body: each body is parsed exactly once.
    parsed_once = payloads.select("*", F.explode(F.array(parsed)).alias(_PARSED))
    single = (F.size(_PARSED) == 2) & F.get(F.col(_PARSED), F.lit(1)).getField("_end").isNotNull()
    only = F.when(single, F.get(F.col(_PARSED), F.lit(0)))
    return parsed_once.withColumn(_PARSED, only).withColumn("reason", reason)


def payload_rejects(screened: DataFrame) -> DataFrame:
    """Payloads set aside whole, with the first reason that applies."""
    return screened.where(F.col("reason").isNotNull()).select(
        "request_id", "run_id", "city", "reason", "error"
    )


def accepted_payloads(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("reason").isNull())


def explode_hours(payloads: DataFrame, keep: list[str], keep_empty: bool = False) -> DataFrame:
    """One row per array position of each accepted payload.

    With ``keep_empty``, a payload that was set aside or holds no hours gives
    one row without a position.

    Adds ``pos`` (0-based), the seven raw cells as text (``_time``,
    ``_temperature_2m``, ...), and the body's coordinates and elevation as
    text (``_lat``, ``_lon``, ``_elev``); ``keep`` columns of the payload row
    are carried along.
    """
    arrays = [_hourly(a).alias(a) for a in schemas.HOURLY_ARRAYS]
    coords = [
        F.col(f"{_PARSED}.latitude").alias("_lat"),
        F.col(f"{_PARSED}.longitude").alias("_lon"),
        F.col(f"{_PARSED}.elevation").alias("_elev"),
    ]
    wide = payloads.select(*keep, *coords, *arrays, F.col("reason").isNull().alias("_accepted"))
    zipped = F.when(F.col("_accepted"), F.arrays_zip(*[F.col(a) for a in schemas.HOURLY_ARRAYS]))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return wide.select(
        *keep, "_lat", "_lon", "_elev", explode(zipped).alias("pos", "cell")
    ).select(
        *keep,
        "_lat",
        "_lon",
        "_elev",
        "pos",
        *[F.col("cell").getField(a).alias(f"_{a}") for a in schemas.HOURLY_ARRAYS],
    )


def hours_with_time(cells: DataFrame) -> DataFrame:
    """Add ``timestamp`` and keep only positions whose time is a real hour stamp."""
    return cells.withColumn("timestamp", parse_hour_text(F.col("_time"))).where(
        F.col("timestamp").isNotNull()
    )


def to_observations(kept: DataFrame, weather_codes: DataFrame, run_date: Column) -> DataFrame:
    """Typed, derived observation columns for kept positions.

    ``run_date`` is the load's date text, stored as ``pipeline_run_date``.
    The code labels come from a left join to ``weather_codes`` (a small,
    fixed dimension that the planner broadcasts by size).  Carry columns of
    ``kept`` (such as ``request_id`` and ``pos``) stay alongside the 17
    observation columns.
    """
    measures = {dst: coerce_number(F.col(f"_{src}")) for dst, src in schemas.MEASURES}
    typed = kept.select(
        "*",
        coerce_number(F.col("_lat")).alias("latitude"),
        coerce_number(F.col("_lon")).alias("longitude"),
        *[c.alias(n) for n, c in measures.items()],
        weather_code_value(F.col("_weathercode")).alias("weather_code"),
        run_date.alias("pipeline_run_date"),
    )
    labels = weather_codes.select("weather_code", "weather_description")
    derived = typed.join(labels, "weather_code", "left").select(
        "*",
        half_even_2dp(F.col("feels_like_c") - F.col("temperature_c")).alias(
            "thermal_discomfort_delta"
        ),
        F.hour("timestamp").cast("bigint").alias("hour_of_day"),
        F.date_format("timestamp", "yyyy-MM-dd").alias("date"),
        rain_flag(F.col("precipitation_mm")).alias("is_raining"),
        wind_category(F.col("windspeed_kmh")).alias("wind_category"),
    )
    return derived.withColumn(
        "weather_description",
        F.coalesce(F.col("weather_description"), F.lit("Unknown")),
    )


def observation_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project to the 17 stored columns in sink order (plus ``extra``)."""
    return df.select(*schemas.OBSERVATION_NAMES, *(extra or []))
