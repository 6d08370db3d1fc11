"""Weather ingest jobs against the plain-Python rules in ``brute``."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import brute
from helpers import data_dir
from helpers import assert_same_rows, duck, spark_rows
from tidemark.plans import ingest as J

SFS = ["sf0.01", "odd"]


def _tables(root):
    con = duck(root)
    payloads = con.execute(
        "SELECT request_id, run_id, city, fetched_at, body, error FROM payloads").fetchall()
    runs = {r[0]: r for r in con.execute(
        "SELECT run_id, run_date, cities, start_date, end_date, dry_run FROM run_requests").fetchall()}
    labels = dict(con.execute("SELECT weather_code, weather_description FROM weather_codes").fetchall())
    locations = {r[0]: r for r in con.execute(
        "SELECT city, latitude, longitude FROM locations").fetchall()}
    return payloads, runs, labels, locations


@pytest.mark.parametrize("sf", SFS)
def test_payload_rejects(spark, sf):
    root = f"{data_dir()}/{sf}"
    payloads, *_ = _tables(root)
    expected = [(p[0], p[1], p[2], brute.screen(p[4], p[5]), p[5]) for p in payloads
                if brute.screen(p[4], p[5])]
    assert_same_rows(spark_rows(J.payload_rejects(spark, root)), expected)


@pytest.mark.parametrize("sf", SFS)
def test_load_batch_and_counts(spark, sf):
    root = f"{data_dir()}/{sf}"
    payloads, runs, labels, _ = _tables(root)
    batch, counts, quality = [], [], []
    for rid, run_id, city, _, body, error in payloads:
        if brute.screen(body, error):
            continue
        run_date, dry = runs[run_id][1], runs[run_id][5]
        obs = brute.observations(body, city, run_date, labels)
        received = len(json.loads(body)["hourly"]["time"])
        counts.append((rid, run_id, city, received, len(obs), received - len(obs)))
        h = json.loads(body)["hourly"]
        kept = [i for i, _ in obs]
        nulls = [sum(1 for i in kept if brute.number(h[m][i]) is None) for m in brute.MEASURES]
        junk = sum(1 for i in kept for m in brute.MEASURES
                   if h[m][i] is not None and brute.number(h[m][i]) is None)
        quality.append((rid, city, len(kept), *nulls,
                        sum(1 for i in kept if h["weathercode"][i] is None), junk))
        if not dry:
            batch.extend(row for _, row in obs)
    cols = J.P.observation_columns(J.load_batch(spark, root)).columns
    got = J.load_batch(spark, root).select(*cols)
    assert_same_rows(spark_rows(got), batch)
    assert_same_rows(spark_rows(J.city_row_counts(spark, root)), counts)
    assert_same_rows(spark_rows(J.observation_quality(spark, root)), quality)


@pytest.mark.parametrize("sf", SFS)
def test_run_summary(spark, sf):
    root = f"{data_dir()}/{sf}"
    payloads, runs, labels, locations = _tables(root)
    expected = []
    for run_id, run_date, cities, _, _, dry in runs.values():
        entries = cities.split(",")
        unknown = sum(1 for e in entries if e.strip(" \t\r\n") not in locations)
        mine = [p for p in payloads if p[1] == run_id]
        failed = sorted(p[2] for p in mine if brute.screen(p[4], p[5]))
        ok = [p for p in mine if not brute.screen(p[4], p[5])]
        rows = sum(len(brute.observations(p[4], p[2], run_date, labels)) for p in ok)
        status = "failed" if not ok else ("partial" if failed else "ok")
        expected.append((run_id, run_date, dry, len(entries), unknown, len(ok), len(failed),
                         rows, status, failed))
    assert_same_rows(spark_rows(J.run_summary(spark, root)), expected)


@pytest.mark.parametrize("sf", SFS)
def test_dry_run_preview(spark, sf):
    root = f"{data_dir()}/{sf}"
    payloads, runs, labels, _ = _tables(root)
    expected = []
    for run_id, run in runs.items():
        if not run[5]:
            continue
        rows = []
        for p in sorted(payloads, key=lambda p: p[0]):
            if p[1] == run_id and not brute.screen(p[4], p[5]):
                rows.extend(r for _, r in brute.observations(p[4], p[2], run[1], labels))
        expected.extend((run_id, k + 1, *r) for k, r in enumerate(rows[:10]))
    assert_same_rows(spark_rows(J.dry_run_preview(spark, root)), expected)


@pytest.mark.parametrize("sf", SFS)
def test_request_plan_unknown_and_chunks(spark, sf):
    root = f"{data_dir()}/{sf}"
    _, runs, _, locations = _tables(root)
    plan, unknown, chunks = [], [], []
    for run_id, run_date, cities, start, end, _ in runs.values():
        day = dt.date.fromisoformat(run_date)
        s = start or (day - dt.timedelta(days=6)).isoformat()
        e = end or day.isoformat()
        for pos, raw in enumerate(cities.split(","), start=1):
            entry = raw.strip(" \t\r\n")
            if entry in locations:
                _, lat, lon = locations[entry]
                plan.append((run_id, pos, entry, lat, lon, s, e))
                d0, d1 = dt.date.fromisoformat(s), dt.date.fromisoformat(e)
                k, cur = 1, d0
                while cur <= d1:
                    last = min(cur + dt.timedelta(days=6), d1)
                    chunks.append((run_id, pos, k, entry, cur.isoformat(), last.isoformat()))
                    k, cur = k + 1, last + dt.timedelta(days=1)
            else:
                unknown.append((run_id, pos, run_date, entry))
    assert_same_rows(spark_rows(J.request_plan(spark, root)), plan)
    assert_same_rows(spark_rows(J.unknown_cities(spark, root)), unknown)
    assert_same_rows(spark_rows(J.backfill_plan(spark, root)), chunks)


@pytest.mark.parametrize("sf", SFS)
def test_late_payloads_and_locations(spark, sf):
    root = f"{data_dir()}/{sf}"
    con = duck(root)
    late = con.execute("""
        SELECT p.request_id, p.run_id, p.city, r.run_date, p.fetched_at,
               (p.fetched_at::DATE - r.run_date::DATE)::INT
        FROM payloads p JOIN run_requests r USING (run_id)
        WHERE p.fetched_at::DATE > r.run_date::DATE""").fetchall()
    assert_same_rows(spark_rows(J.late_payloads(spark, root)), late)
    bad = []
    for city, lat, lon in con.execute("SELECT city, latitude, longitude FROM locations").fetchall():
        problems = [p for p, hit in [
            ("missing_latitude", lat is None), ("missing_longitude", lon is None),
            ("latitude_out_of_range", lat is not None and not -90 <= lat <= 90),
            ("longitude_out_of_range", lon is not None and not -180 <= lon <= 180)] if hit]
        if problems:
            bad.append((city, lat, lon, problems))
    assert_same_rows(spark_rows(J.validate_locations(spark, root)), bad)


def _as_numbers(cells):
    """Cells after the first four as numbers where they are, as 5.0 and 5.00 are the same cell."""
    def value(cell):
        try:
            return json.loads(cell)
        except (TypeError, ValueError):
            return cell
    return (*cells[:4], *map(value, cells[4:]))


@pytest.mark.parametrize("sf", SFS)
def test_flatten_and_transform_views(spark, sf):
    root = f"{data_dir()}/{sf}"
    payloads, runs, labels, _ = _tables(root)
    cells, rows = [], []
    for rid, run_id, city, _, body, error in payloads:
        if brute.screen(body, error):
            continue
        h = json.loads(body)["hourly"]
        for i in range(len(h["time"])):
            cells.append((rid, run_id, city, i, *[
                None if h[a][i] is None else (h[a][i] if isinstance(h[a][i], str) else json.dumps(h[a][i]))
                for a in brute.ARRAYS]))
        for pos, row in brute.observations(body, city, runs[run_id][1], labels):
            rows.append((*row, rid, pos, run_id, runs[run_id][5]))
    assert_same_rows(map(_as_numbers, spark_rows(J.flatten_hourly(spark, root))), map(_as_numbers, cells))
    assert_same_rows(spark_rows(J.transform_observations(spark, root)), rows)


def test_ingest_writes_the_batch_and_quarantine(spark):
    root = f"{data_dir()}/sf0.01"
    got = J.ingest_weather_run_job(spark, root)
    batch = J.P.observation_columns(J.load_batch(spark, root))
    assert_same_rows(spark_rows(got), spark_rows(batch))
    assert got.where("is_raining IS NULL OR isnan(temperature_c) OR isnan(precipitation_mm)").count() == 0


def test_load_with_no_accepted_payload_fails_and_writes_nothing(spark, scratch):
    import os
    import uuid

    from tidemark import schemas

    root = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")
    when = dt.datetime(2026, 5, 30, 6, 0)
    spark.createDataFrame([(7, "2026-05-30", "London", None, None, False, when)],
                          schemas.RUN_REQUESTS).write.parquet(f"{root}/run_requests.parquet")
    spark.createDataFrame([(0, "Clear sky")], schemas.WEATHER_CODES).write.parquet(
        f"{root}/weather_codes.parquet")
    # Made up for the test: one timeout and one body without hourly data.
    spark.createDataFrame(
        [(1, 7, "London", when, None, "timeout"), (2, 7, "London", when, '{"latitude": 1}', None)],
        schemas.PAYLOADS).write.parquet(f"{root}/payloads.parquet")
    store_path, rejects = os.path.join(root, "store"), os.path.join(root, "rejects")
    with pytest.raises(J.NoAcceptedPayloads):
        J.ingest_weather_run(spark, root, store_path, rejects)
    assert not os.path.exists(store_path) and not os.path.exists(rejects)
