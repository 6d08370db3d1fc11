"""Weather-specific column builders: hour parsing, rain flag, wind category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour stamps in the payload's hourly.time array.
HOUR_PATTERN = "yyyy-MM-dd'T'HH:mm"

# Wind speed categories in km/h: right-closed bins (lower, upper] with these
# upper edges; above the last edge is the final label.  The first bin starts
# just above -1, so -0.5 is still Calm.
WIND_LOWEST = -1.0
WIND_EDGES = [5.0, 19.0, 38.0, 61.0, 88.0]
WIND_LABELS = [
    "Calm",
    "Light breeze",
    "Moderate breeze",
    "Fresh breeze",
    "Strong breeze",
    "Near gale",
]
# Label given to a missing speed or one at or below the lowest edge.
WIND_MISSING = "nan"


def parse_hour_text(c: Column, pattern: str = HOUR_PATTERN) -> Column:
    """Parse an hour stamp as a UTC instant; text that is not a real time is null.

    Requires the session time zone to be UTC (see ``tidemark.config.use_utc``).
    """
    return F.try_to_timestamp(c, F.lit(pattern))


def rain_flag(precipitation: Column) -> Column:
    """Strictly positive precipitation; a missing value is false, never null."""
    return F.coalesce(precipitation > 0, F.lit(False))


def wind_category(
    speed: Column,
    edges: list[float] = WIND_EDGES,
    labels: list[str] = WIND_LABELS,
    lowest: float = WIND_LOWEST,
    missing: str = WIND_MISSING,
) -> Column:
    """Bucket a speed into right-closed bins; missing or too low gives ``missing``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = F.when(speed.isNull() | (speed <= lowest), F.lit(missing))
    for edge, label in zip(edges, labels):
        expr = expr.when(speed <= edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
