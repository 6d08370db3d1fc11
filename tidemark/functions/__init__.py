"""Column-expression builders.  All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python on the executors."""

from tidemark.functions.numbers import (
    coerce_number,
    exact_mean,
    exact_sum,
    half_even_2dp,
    is_decimal_text,
    mean_of_totals,
    rounded_share_pct,
    stored_total,
    sum_of_totals,
    weather_code_value,
)
from tidemark.functions.text import csv_fields, trim_space
from tidemark.functions.weather import (
    WIND_EDGES,
    WIND_LABELS,
    parse_hour_text,
    rain_flag,
    wind_category,
)

__all__ = [
    "WIND_EDGES",
    "WIND_LABELS",
    "coerce_number",
    "csv_fields",
    "exact_mean",
    "exact_sum",
    "half_even_2dp",
    "is_decimal_text",
    "mean_of_totals",
    "parse_hour_text",
    "rain_flag",
    "rounded_share_pct",
    "stored_total",
    "sum_of_totals",
    "trim_space",
    "weather_code_value",
    "wind_category",
]
