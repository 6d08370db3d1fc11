"""Invariants: row counts, doubling on repeated appends, shares, partitioning independence."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from helpers import assert_same_rows, spark_rows
from test_fixtures import API_NAMES, HOURS, body, observations
from tidemark.operators import reports as R
from tidemark.plans import ingest
from tidemark.plans import reports as J
from tidemark.sources.tables import read_store


@pytest.mark.parametrize("hours", [5, 6, 10, 24, 48])
def test_one_row_per_hour(spark, hours):
    arrays = dict(zip(API_NAMES, map(list, zip(*(HOURS * 8)[:hours]))))
    obs, _ = observations(spark, [body(**arrays)])
    assert obs.count() == hours
    assert obs.where(F.col("wind_category").isNull()).count() == 0


def test_appending_the_same_batch_twice_doubles_counts(spark, scratch):
    root = f"{data_dir()}/sf0.01"
    store_path = os.path.join(scratch, f"twice-{uuid.uuid4().hex[:8]}")
    quarantine = os.path.join(scratch, f"rej-{uuid.uuid4().hex[:8]}")
    ingest.ingest_weather_run(spark, root, store_path, quarantine)
    once = {(r.city, r.date): (r.rainy_hours, r.total_rain_mm)
            for r in R.daily_summary(read_store(spark, store_path), "2025-12-31").collect()}
    ingest.ingest_weather_run(spark, root, store_path, quarantine)
    twice = {(r.city, r.date): (r.rainy_hours, r.total_rain_mm)
             for r in R.daily_summary(read_store(spark, store_path), "2025-12-31").collect()}
    assert once.keys() == twice.keys() and once
    for k, (hours, rain) in once.items():
        assert twice[k][0] == 2 * hours
        assert rain is None or abs(twice[k][1] - 2 * rain) <= 0.1 + 1e-9


def test_wind_shares_sum_to_about_100(spark):
    rows = J.wind_distribution(spark, f"{data_dir()}/sf0.01").collect()
    totals = {}
    for r in rows:
        totals[r.city] = totals.get(r.city, 0) + r.pct_of_hours
    assert totals and all(abs(t - 100) <= 0.05 * 7 for t in totals.values())


@pytest.mark.parametrize("job", [J.daily_summary, J.dedupe_observations, J.stored_table_audit,
                                 J.rain_episodes, ingest.run_summary])
def test_results_do_not_depend_on_partitioning(spark, job):
    root = f"{data_dir()}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


def test_accepted_plus_rejected_is_every_payload(spark):
    root = f"{data_dir()}/sf0.01"
    total = spark.read.parquet(f"{root}/payloads.parquet").count()
    rejected = ingest.payload_rejects(spark, root).count()
    accepted = ingest.city_row_counts(spark, root).count()
    assert accepted + rejected == total
