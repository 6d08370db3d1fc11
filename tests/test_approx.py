"""Approximate reports checked against exact answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from helpers import data_dir
from helpers import duck
from tidemark.plans import reports as J


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_percentiles_within_one_percent_of_rank(spark, sf):
    root = f"{data_dir()}/{sf}"
    con = duck(root)
    values = {}
    for city, t in con.execute(
        "SELECT city, temperature_c FROM hourly_weather WHERE temperature_c IS NOT NULL"
    ).fetchall():
        values.setdefault(city, []).append(t)
    got = {r["city"]: r for r in J.temperature_percentiles_approx(spark, root).collect()}
    assert set(got) == set(values)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[city]["n_values"] == n
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            v = got[city][col]
            assert v in vs
            rank = sum(1 for x in vs if x <= v)
            exact_rank = math.ceil(q * n)
            exact = vs[exact_rank - 1]
            assert v == exact or abs(rank - exact_rank) <= 0.01 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_city_hours_within_five_percent(spark, sf):
    root = f"{data_dir()}/{sf}"
    exact = dict(
        duck(root)
        .execute("SELECT city, count(DISTINCT timestamp) FROM hourly_weather GROUP BY city")
        .fetchall()
    )
    got = {r["city"]: r["approx_distinct_hours"] for r in J.approx_city_hours(spark, root).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n
