"""Loads that are accounted for, arrive in any order, fail to arrive, or keep a summary current."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from brute import ARRAYS, hour, number, screen
from helpers import assert_same_rows, data_dir, spark_rows
from tidemark import schemas
from tidemark.operators import payloads as P
from tidemark.plans import ingest
from tidemark.sources.store import conform
from tidemark.sources.tables import read_store, read_table

BODY = json.dumps({"latitude": 1.5, "longitude": 2.5, "hourly": {a: [] for a in ARRAYS}})


def payloads(spark, bodies):
    rows = [(i, 1, "Oslo", dt.datetime(2026, 1, 1), b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def test_text_after_the_document_is_invalid_json(spark):
    # Made-up damage: each body but the first two goes on after its document.
    bodies = [BODY, f" {BODY}\n", f"{BODY}]", f"{BODY}] junk", f"{BODY}],[1", f"{BODY},{BODY}", f"{BODY} x", "", " ",
              '{"hourly": 3}] junk', '{"hourly": 3}']
    screened = P.screen_payloads(payloads(spark, bodies))
    got = [r.reason for r in screened.select("request_id", "reason").orderBy("request_id").collect()]
    assert got == [None, None] + ["invalid_json"] * 8 + ["missing_hourly"]


def test_a_number_with_a_line_break_and_huge_readings_stop_nothing(spark):
    from tidemark.functions import coerce_number, exact_mean, exact_sum, mean_of_totals, stored_total, sum_of_totals

    texts = spark.createDataFrame([("12\n",), ("12",), ("1e3",)], "t string")
    assert [r[0] for r in texts.select(coerce_number(F.col("t"))).collect()] == [None, 12.0, 1000.0]
    values = [("a", 9e19), ("a", 9e19), ("b", 1e300), ("b", 1.0), ("c", 0.25), ("c", None), ("d", None)]
    df = spark.createDataFrame(values, "k string, x double").repartition(3)
    x = F.col("x")
    whole = {r.k: (r.m, r.s) for r in df.groupBy("k").agg(exact_mean(x, 1).alias("m"), exact_sum(x, 1).alias("s")).collect()}
    assert whole == {"a": (9e19, 1.8e20), "b": (5e299, 1e300), "c": (0.3, 0.3), "d": (None, None)}
    parts = df.groupBy("k", F.spark_partition_id()).agg(stored_total(x).alias("p"))
    p = F.col("p")
    added = parts.groupBy("k").agg(mean_of_totals(p, 1).alias("m"), sum_of_totals(p, 1).alias("s")).collect()
    assert {r.k: (r.m, r.s) for r in added} == whole


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_receipts_match_a_plain_count(spark, scratch, sf):
    root, path = f"{data_dir()}/{sf}", f"{scratch}/receipts-{uuid.uuid4().hex[:8]}"
    expected = {r.run_id: [r.run_date, r.dry_run, 0, 0, 0, 0, 0, 0] for r in read_table(spark, root, "run_requests").collect()}
    for p in read_table(spark, root, "payloads").collect():
        if p.run_id not in expected:
            continue
        counts = expected[p.run_id]
        counts[2] += 1
        if screen(p.body, p.error):
            counts[3] += 1
            continue
        hourly = json.loads(p.body)["hourly"]
        kept = [i for i, t in enumerate(hourly["time"]) if hour(t)]
        counts[4] += len(hourly["time"])
        counts[5] += len(hourly["time"]) - len(kept)
        counts[6] += 0 if counts[1] else len(kept)
        counts[7] += sum(number(hourly[a][i]) is None for a in ARRAYS[1:-1] for i in kept)
    receipts = ingest.load_receipts(spark, root, path)
    assert {r[0]: list(r[1:]) for r in receipts.collect()} == expected
    assert sum(c[6] for c in expected.values()) == read_store(spark, path).count()
    text = receipts._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in text


def landings(spark, df, folder, order, parts):
    """Write ``df`` as ``parts`` files that a stream reads one after another, sorted by ``order``."""
    os.makedirs(folder, exist_ok=True)
    rows = df.orderBy(order).toArrow()
    import pyarrow.parquet as pq

    size = -(-rows.num_rows // parts) or 1
    for i in range(parts):
        pq.write_table(rows.slice(i * size, size), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def plain_alerts(spark, root):
    live = {r.run_id for r in read_table(spark, root, "run_requests").collect() if not r.dry_run}
    rows = read_table(spark, root, "payloads").collect()
    today = max(r.fetched_at.date() for r in rows)
    days = {}
    for r in rows:
        if r.run_id in live and screen(r.body, r.error) is None:
            days.setdefault(r.city, set()).add(r.fetched_at.date())
    alerts, one = [], dt.timedelta(days=1)
    for city, loaded in days.items():
        last, day = min(loaded), min(loaded) + one
        missing = False
        while day <= today:
            if day in loaded:
                if missing:
                    alerts.append((city, "recovered", day, last))
                last, missing = day, False
            elif day < today and not missing:
                alerts.append((city, "overdue", day, last))
                missing = True
            day += one
    return alerts
