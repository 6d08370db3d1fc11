"""Nearest places, the effect of rain and quarterly reviews against plain versions."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pytest

from brute import number, screen
from helpers import assert_same_rows, data_dir, spark_rows
from tidemark.plans import blend, channels, ingest
from tidemark.sources.tables import read_table


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def on_globe(lat, lon):
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def plain_places(answers, locations):
    places = {c: (lat, lon) for c, lat, lon in locations if on_globe(lat, lon)}
    for request, city, lat, lon in answers:
        far = {c: km((lat, lon), p) for c, p in places.items()}
        ties = [c for c, d in far.items() if d < min(far.values()) + 0.001]
        near = city if city in ties else min(ties, default=None)
        yield (request, city, lat, lon, far.get(city), near, far.get(near), None if near is None else near != city)


def test_places_of_the_landed_answers(spark):
    root, answers = f"{data_dir()}/sf0.01", []
    for p in read_table(spark, root, "payloads").collect():
        if screen(p.body, p.error) is None:
            body = json.loads(p.body)
            spot = number(body["latitude"]), number(body["longitude"])
            if on_globe(*spot):
                answers.append((p.request_id, p.city, *spot))
    locations = [(r.city, r.latitude, r.longitude) for r in read_table(spark, root, "locations").collect()]
    assert_same_rows(spark_rows(ingest.payload_places(spark, root)), list(plain_places(answers, locations)), digits=5)


def test_rain_effect_has_the_stated_interval(spark):
    root = f"{data_dir()}/sf0.01"
    got = {r.brand: r for r in blend.rain_effect(spark, root).collect()}
    days = {}
    for r in blend.brand_days(spark, root).repartition(7).collect():
        if r.conversions is not None:
            days.setdefault(r.brand, ([], []))[r.rain_mm > 0].append(float(r.conversions))
    days = {b: d for b, d in days.items() if min(map(len, d)) >= 3}
    assert set(got) == set(days) and got
    rng = np.random.default_rng(9)
    for brand, (dry, wet) in days.items():
        r = got[brand]
        assert (r.rainy_days, r.dry_days) == (len(wet), len(dry))
        assert r.difference == pytest.approx(np.mean(wet) - np.mean(dry))
        means = []
        for values in (wet, dry):
            weights = rng.poisson(1, (100_000, len(values)))
            means.append(weights @ np.array(values) / np.maximum(weights.sum(axis=1), 1e-300))
        one, four, ninety_six, ninety_nine = np.percentile(means[0] - means[1], [1, 4, 96, 99])
        assert one <= r.low <= four and ninety_six <= r.high <= ninety_nine
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert {r.brand: r for r in blend.rain_effect(spark, root).collect()} == got
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_quarter_review_adds_up(spark):
    root = f"{data_dir()}/sf0.01"
    daily = {}
    for r in channels.parse_channel_exports(spark, root).collect():
        quarter = "now" if r.date.isoformat() >= "2025-10-01" else "before" if r.date.isoformat() >= "2025-07-01" else None
        if quarter and r.date.isoformat() <= "2025-12-31":
            daily.setdefault((r.brand, r.channel, quarter), []).append(r)
    cards = Counter((r.brand, r.channel, r.status) for r in channels.snapshot_backfill(spark, root).collect()
                    if "2025-10-01" <= str(r.as_of) <= "2025-12-31")
    ratios = {"ctr": ("clicks", "impressions"), "open_rate": ("opens", "sends"), "cost_per_click": ("spend", "clicks")}

    def total(rows, measure):
        known = [getattr(r, measure) for r in rows if getattr(r, measure) is not None]
        return float(sum(known)) if known else None

    def value(rows, metric):
        top, bottom = (total(rows, m) for m in ratios.get(metric, (metric, metric)))
        if metric not in ratios:
            return top
        return top / bottom if top is not None and bottom else None

    expected = []
    for c in read_table(spark, root, "brand_channels").collect():
        now, before = (daily.get((c.brand, c.channel, q), []) for q in ("now", "before"))
        a, b = value(now, c.metric), value(before, c.metric)
        counts = [cards[c.brand, c.channel, s] for s in ("On track", "Watch", "Underperforming", "No data", None)]
        assert sum(counts) == 13
        change = (a - b) / b * 100 if a is not None and b else None
        expected.append((c.brand, c.channel, c.metric, a, b, change, len(now), len(before), *counts))
    assert_same_rows(spark_rows(channels.quarter_review(spark, root)), expected)
