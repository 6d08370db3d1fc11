"""Compare Spark results with DuckDB SQL or with rows computed in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "locations", "weather_codes", "run_requests", "payloads", "hourly_weather",
    "brands", "brand_channels", "export_lines",
]


def data_dir() -> str:
    """The folder holding the table sets sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def duck(root: str):
    """A DuckDB connection with one view per table of ``root``, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]):
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql})").fetchall()


def assert_same_rows(actual, expected, digits: int = 6):
    a, e = normalise(actual, digits), normalise(expected, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}"
    )
