"""Small hand-built payloads and rows covering the edge cases one by one."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import coerce_number, exact_mean, exact_sum, weather_code_value, wind_category
from tidemark.operators import payloads as P
from tidemark.operators import reports as R
from tidemark.plans.ingest import observation_rows

CODES = [(0, "Clear sky"), (61, "Slight rain"), (3, "Overcast")]


API_NAMES = ["time", "temperature_2m", "apparent_temperature", "relative_humidity_2m", "precipitation",
             "windspeed_10m", "weathercode"]

# Six winter hours made up for the tests, in the order of API_NAMES.
HOURS = [
    ("2031-02-03T22:00", -1.2, -4.0, 81, 0.0, 4.4, 3),
    ("2031-02-03T23:00", -1.9, -5.1, 84, 0.3, 12.5, 61),
    ("2031-02-04T00:00", -2.4, -2.4, 90, 0.7, 40.0, 61),
    ("2031-02-04T01:00", 0.0, 1.5, 77, 0.0, 62.0, 0),
    ("2031-02-04T05:00", 3.3, 3.0, 65, 2.25, 19.0, 99),
    ("2031-02-05T00:00", 7.8, 7.7, 50, 0.0, 0.0, 0),
]


def body(drop=(), latitude=47.25, **arrays) -> str:
    """The made-up hours as a response, with some arrays replaced and some keys left out."""
    hourly = {**dict(zip(API_NAMES, map(list, zip(*HOURS)))), **arrays}
    whole = {"latitude": latitude, "longitude": 8.5, "hourly": {k: v for k, v in hourly.items() if k not in drop}}
    return json.dumps({k: v for k, v in whole.items() if k not in drop})


def observations(spark, bodies, city="London", run_date="2026-05-30"):
    rows = [(i + 1, 1, city, dt.datetime(2026, 5, 30), b, None) for i, b in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, schemas.PAYLOADS)
    runs = spark.createDataFrame([(1, run_date, city, None, None, False, dt.datetime(2026, 5, 30))],
                                 schemas.RUN_REQUESTS)
    codes = spark.createDataFrame(CODES, schemas.WEATHER_CODES)
    screened = P.screen_payloads(payloads)
    return P.observation_columns(observation_rows(screened, runs, codes)), screened


def test_every_value_of_a_clean_feed(spark):
    obs, _ = observations(spark, [body()])
    assert obs.columns == schemas.OBSERVATION_NAMES
    rows = sorted(obs.collect(), key=lambda r: r.timestamp)
    got = [(r.timestamp.strftime("%Y-%m-%dT%H:%M"), r.temperature_c, r.feels_like_c, r.humidity_pct, r.precipitation_mm,
            r.windspeed_kmh, r.weather_code) for r in rows]
    assert got == HOURS
    assert [r.thermal_discomfort_delta for r in rows] == [-2.8, -3.2, 0.0, 1.5, -0.3, -0.1]
    assert [(r.date[-2:], r.hour_of_day, r.is_raining) for r in rows] == [
        ("03", 22, False), ("03", 23, True), ("04", 0, True), ("04", 1, False), ("04", 5, True), ("05", 0, False)]
    assert {(r.city, r.latitude, r.longitude, r.pipeline_run_date) for r in rows} == {("London", 47.25, 8.5, "2026-05-30")}
    wind = {r.wind_category: (r.hour_count, r.pct_of_hours) for r in R.wind_distribution(obs).collect()}
    assert wind == {"Calm": (2, 33.3), "Light breeze": (2, 33.3), "Fresh breeze": (1, 16.7), "Strong breeze": (1, 16.7)}
    wet = [(r.date, r.total_rain_mm, r.rainy_hours_count) for r in R.wettest_days(obs).collect()]
    assert wet == [("2031-02-04", 2.95, 2), ("2031-02-03", 0.3, 1)]
    conditions = {r.weather_description: r.hour_count for r in R.condition_counts(obs).collect()}
    assert conditions == {"Clear sky": 2, "Slight rain": 2, "Overcast": 1, "Unknown": 1}


def test_junk_nulls_only_its_own_cell(spark):
    # Junk cells made up for the test.
    obs, _ = observations(spark, [body(temperature_2m=[None, "mild?", -2.4, 0.0, "NaN", 7.8])])
    rows = sorted(obs.collect(), key=lambda r: r.timestamp)
    assert [r.temperature_c for r in rows] == [None, None, -2.4, 0.0, None, 7.8]
    assert [r.thermal_discomfort_delta is None for r in rows] == [True, True, False, False, True, False]
    days = {r.date[-2:]: (r.avg_temp_c, r.min_temp_c, r.max_temp_c, r.total_rain_mm, r.rainy_hours)
            for r in R.daily_summary(obs, as_of="2031-02-04").collect()}
    assert days == {"03": (None, None, None, 0.3, 1), "04": (-1.2, -2.4, 0.0, 3.0, 2), "05": (7.8, 7.8, 7.8, 0.0, 0)}


def test_readings_are_rounded_once_after_adding_up(spark):
    values = [("rain", 0.004), ("rain", 0.004), ("rain", 0.004), ("warm", 1.049), ("warm", 1.049), ("warm", 1.049), ("huge", 1e30)]
    df = spark.createDataFrame(values, "k string, x double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum(F.col("x"), 2).alias("s"), exact_mean(F.col("x"), 1).alias("m")).collect()}
    assert got == {"rain": (0.01, 0.0), "warm": (3.15, 1.0), "huge": (1e30, 1e30)}


# Deliberately broken bodies, made up for the test: each reject reason, then
# some that must pass (a null coordinate, codes as text or as bare words).
@pytest.mark.parametrize(
    "text,reason",
    [
        (body(drop=["hourly"]), "missing_hourly"),
        (body()[:90], "invalid_json"),
        (body() + " and more", "invalid_json"),
        (body() + body(), "invalid_json"),
        (body() + "," + body(), "invalid_json"),
        ("", "invalid_json"),
        (body(weathercode=[3, 61, "rain", 0, 0, 0]), "bad_weather_code"),
        (body(weathercode=[3, 61, "NaN", 0, 0, 0]), "bad_weather_code"),
        (body(drop=["precipitation"]), "missing_array"),
        (body(windspeed_10m=[1, 2]), "unequal_lengths"),
        (body(drop=["longitude"]), "missing_coordinate"),
        (body(latitude=None), None),
        (body(weathercode=[3, "61.0", None, 0, 0, 0]), None),
        (body(weathercode=[3, float("nan"), True, 0, 0, 0]), None),
        (" " + body() + "\n", None),
    ],
)
def test_reject_reasons(spark, text, reason):
    _, screened = observations(spark, [text])
    assert screened.select("reason").first()[0] == reason


def test_cell_rules(spark):
    # Junk cells made up for the test.
    df = spark.createDataFrame(
        [(v,) for v in [None, "bad", "NaN", "1d", "", "--", "12.5", "-3", "61.9", "56", "1e2"]], "s string")
    got = {r.s: (r.n, r.c) for r in df.select(
        "s", coerce_number(F.col("s")).alias("n"), weather_code_value(F.col("s")).alias("c")).collect()}
    assert got[None] == (None, -1) and got["bad"] == (None, -1) and got["NaN"] == (None, -1)
    assert got["1d"] == (None, -1) and got[""] == (None, -1) and got["--"] == (None, -1)
    assert got["12.5"] == (12.5, 12) and got["-3"] == (-3.0, -3)
    assert got["61.9"] == (61.9, 61) and got["56"] == (56.0, 56) and got["1e2"] == (100.0, 100)


@pytest.mark.parametrize(
    "speed,label",
    [(-0.5, "Calm"), (0.0, "Calm"), (5.0, "Calm"), (5.1, "Light breeze"), (19.0, "Light breeze"),
     (38.0, "Moderate breeze"), (61.0, "Fresh breeze"), (88.0, "Strong breeze"), (88.1, "Near gale"),
     (None, "nan"), (-1.0, "nan")],
)
def test_wind_bins_are_right_closed(spark, speed, label):
    df = spark.createDataFrame([(speed,)], "v double")
    assert df.select(wind_category(F.col("v"))).first()[0] == label


def test_exact_mean_rounds_half_away_from_zero(spark):
    # Means of exactly x.x5 and -x.x5 and a long repeating mean.
    df = spark.createDataFrame(
        [("a", 0.1), ("a", 0.2), ("b", -0.1), ("b", -0.2), ("c", 0.1), ("c", 0.1), ("c", 0.2), ("d", None)],
        "k string, x double")
    got = {r.k: r.m for r in df.groupBy("k").agg(exact_mean(F.col("x"), 1).alias("m")).collect()}
    assert got == {"a": 0.2, "b": -0.2, "c": 0.1, "d": None}


def test_q1_window_is_eight_days_plus_future(spark):
    base = {n: None for n in schemas.OBSERVATION_NAMES}
    rows = []
    for d in ["2026-05-23", "2026-05-24", "2026-05-31", "2026-06-01"]:
        r = dict(base, timestamp=dt.datetime.fromisoformat(d), city="X", date=d, temperature_c=1.0,
                 precipitation_mm=0.004, is_raining=True, hour_of_day=0, weather_code=0,
                 weather_description="Clear sky", wind_category="Calm", pipeline_run_date=d)
        rows.append(tuple(r[n] for n in schemas.OBSERVATION_NAMES))
    obs = spark.createDataFrame(rows, schemas.OBSERVATION)
    q1 = {r.date: (r.rainy_hours, r.total_rain_mm) for r in R.daily_summary(obs, as_of="2026-05-31").collect()}
    assert set(q1) == {"2026-05-24", "2026-05-31", "2026-06-01"}
    assert q1["2026-05-31"] == (1, 0.0)
    assert R.wettest_days(obs).count() == 0
