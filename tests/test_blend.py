"""Weather against campaigns, checked with DuckDB-side weather and Python-side channel rules."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

import brute_channels as B
from helpers import data_dir
from helpers import assert_same_rows, duck, spark_rows
from tidemark.plans import blend as J
from tidemark.plans.reports import DEDUPE_OBSERVATIONS_SQL


def _brand_days(root):
    con = duck(root)
    lines = [(p, n, l, u.astimezone(dt.timezone.utc).replace(tzinfo=None)) for p, n, l, u in
             con.execute("SELECT file_path, line_number, line, uploaded_at FROM export_lines").fetchall()]
    daily = B.latest(B.valid_lines(lines))
    figures = {}
    for (b, _, d), r in daily.items():
        acc = figures.setdefault((b, d), [None, None])
        for i, m in enumerate(["spend", "conversions"]):
            if r[m] is not None:
                acc[i] = r[m] if acc[i] is None else acc[i] + r[m]
    rain = {(c, dt.date.fromisoformat(d)): float(v) for c, d, v in con.execute(
        f"SELECT city, date, coalesce(sum(precipitation_mm), 0) FROM ({DEDUPE_OBSERVATIONS_SQL}) GROUP BY ALL").fetchall()}
    homes = dict(con.execute("SELECT brand, home_city FROM brands WHERE home_city IS NOT NULL").fetchall())
    return [(b, d, s, c, rain[(homes[b], d)]) for (b, d), (s, c) in figures.items()
            if b in homes and (homes[b], d) in rain]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_weather_vs_campaigns_and_regression(spark, sf):
    root = f"{data_dir()}/{sf}"
    days = _brand_days(root)
    groups = {}
    for b, d, s, c, r in days:
        groups.setdefault((b, r > 0), []).append((s, c))
    expected = []
    for (b, rainy), rs in groups.items():
        sp = [float(s) for s, _ in rs if s is not None]
        cv = [float(c) for _, c in rs if c is not None]
        expected.append((b, rainy, len(rs), sum(sp) / len(sp) if sp else None, sum(cv) / len(cv) if cv else None))
    assert_same_rows(spark_rows(J.weather_vs_campaigns(spark, root)), expected)
    fits = []
    per_brand = {}
    for b, d, s, c, r in days:
        if c is not None:
            per_brand.setdefault(b, []).append((r, float(c)))
    for b, pts in per_brand.items():
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        if len(pts) < 3 or statistics.variance(xs) == 0:
            continue
        slope, intercept = statistics.linear_regression(xs, ys)
        r2 = statistics.correlation(xs, ys) ** 2 if statistics.variance(ys) > 0 else None
        fits.append((b, len(pts), slope, intercept, r2))
    assert_same_rows(spark_rows(J.weather_conversion_regression(spark, root)), fits, digits=6)
