"""Explicit schemas for every table the library reads or writes.

Nothing is inferred: inputs are read with these schemas and outputs are
conformed to them before a write.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B, TS, DT = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The stored hourly observation table, in sink column order.
OBSERVATION_COLUMNS = [
    ("timestamp", TS),
    ("city", S),
    ("latitude", D),
    ("longitude", D),
    ("temperature_c", D),
    ("feels_like_c", D),
    ("humidity_pct", D),
    ("precipitation_mm", D),
    ("windspeed_kmh", D),
    ("weather_code", L),
    ("weather_description", S),
    ("thermal_discomfort_delta", D),
    ("hour_of_day", L),
    ("date", S),
    ("is_raining", B),
    ("wind_category", S),
    ("pipeline_run_date", S),
]
OBSERVATION = _struct(*OBSERVATION_COLUMNS)
OBSERVATION_NAMES = [n for n, _ in OBSERVATION_COLUMNS]
# Columns that must never be null in the stored table.
OBSERVATION_REQUIRED = ["timestamp", "city"]
# Where an observation came from: its response, and its place in the arrays there.
PROVENANCE = {"fetched_at": TS, "request_id": T.LongType(), "pos": T.IntegerType()}
# The five measures taken from the payload's hourly arrays, with their source arrays.
MEASURES = [
    ("temperature_c", "temperature_2m"),
    ("feels_like_c", "apparent_temperature"),
    ("humidity_pct", "relative_humidity_2m"),
    ("precipitation_mm", "precipitation"),
    ("windspeed_kmh", "windspeed_10m"),
]
# The seven parallel arrays every accepted payload must carry.
HOURLY_ARRAYS = ["time"] + [src for _, src in MEASURES] + ["weathercode"]

LOCATIONS = _struct(("city", S), ("latitude", D), ("longitude", D), ("added_on", DT))
WEATHER_CODES = _struct(("weather_code", L), ("weather_description", S))
RUN_REQUESTS = _struct(
    ("run_id", L),
    ("run_date", S),
    ("cities", S),
    ("start_date", S),
    ("end_date", S),
    ("dry_run", B),
    ("submitted_at", TS),
)
PAYLOADS = _struct(
    ("request_id", L),
    ("run_id", L),
    ("city", S),
    ("fetched_at", TS),
    ("body", S),
    ("error", S),
)

# A landed weather response.  Array cells are read as text because they may
# mix numbers, nulls and junk; one bad cell must not null the whole array.
# Coordinates are text too, so that an odd value never fails the record.
# ``_end`` marks the element that a parse puts behind the body.
PAYLOAD_BODY = T.StructType(
    [
        T.StructField("latitude", S),
        T.StructField("longitude", S),
        T.StructField("elevation", S),
        T.StructField(
            "hourly",
            T.StructType([T.StructField(a, T.ArrayType(S)) for a in HOURLY_ARRAYS]),
        ),
        T.StructField("_end", S),
        T.StructField("_corrupt_record", S),
    ]
)

# Recorded answers of the weather service; ``status`` is null when none came in time.
PAYLOAD_RESPONSES = _struct(
    ("latitude", D),
    ("longitude", D),
    ("start_date", S),
    ("end_date", S),
    ("status", L),
    ("body", S),
)

BRANDS = _struct(("brand", S), ("home_city", S), ("onboarded_on", DT))
BRAND_CHANNELS = _struct(
    ("brand", S),
    ("channel", S),
    ("metric", S),
    ("higher_is_better", B),
    ("alert_drop_pct", D),
)
EXPORT_LINES = _struct(
    ("file_path", S), ("line_number", L), ("line", S), ("uploaded_at", TS)
)
# Measures of a channel export, in header order after the date.
EXPORT_MEASURES = [
    "impressions",
    "clicks",
    "spend",
    "conversions",
    "sends",
    "opens",
    "sessions",
]
EXPORT_COUNT_MEASURES = [m for m in EXPORT_MEASURES if m != "spend"]
SPEND = T.DecimalType(18, 2)
SPEND_SUM = T.DecimalType(28, 2)

TABLE_SCHEMAS = {
    "locations": LOCATIONS,
    "weather_codes": WEATHER_CODES,
    "run_requests": RUN_REQUESTS,
    "payloads": PAYLOADS,
    "payload_responses": PAYLOAD_RESPONSES,
    "hourly_weather": OBSERVATION,
    "brands": BRANDS,
    "brand_channels": BRAND_CHANNELS,
    "export_lines": EXPORT_LINES,
}
