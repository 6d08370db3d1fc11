"""Channel jobs against the plain-Python rules in ``brute_channels``."""

from __future__ import annotations

import datetime as dt
import statistics
import uuid

import pytest

import brute_channels as B
from helpers import data_dir
from helpers import assert_same_rows, duck, spark_rows
from tidemark import schemas
from tidemark.plans import channels as J

SFS = ["sf0.01", "odd"]
AS_OF = dt.date(2025, 12, 29)


def _inputs(root):
    con = duck(root)
    lines = con.execute("SELECT file_path, line_number, line, uploaded_at FROM export_lines").fetchall()
    lines = [(p, n, l, u.astimezone(dt.timezone.utc).replace(tzinfo=None)) for p, n, l, u in lines]
    config = con.execute(
        "SELECT brand, channel, metric, higher_is_better, alert_drop_pct FROM brand_channels").fetchall()
    return lines, config


@pytest.mark.parametrize("sf", SFS)
def test_parse_and_rejects(spark, sf):
    root = f"{data_dir()}/{sf}"
    lines, _ = _inputs(root)
    rejects = []
    for p, n, l, u in lines:
        j = B.check_line(p, n, l)
        if j is not None and j[0] is not None:
            rejects.append((p, u, n, l, j[0]))
    assert_same_rows(spark_rows(J.export_rejects(spark, root)), rejects)
    daily = B.latest(B.valid_lines(lines))
    expected = [tuple(r[c] for c in ["brand", "channel", "date", *B.MEASURES, "file_path", "uploaded_at"])
                for r in daily.values()]
    assert_same_rows(spark_rows(J.parse_channel_exports(spark, root)), expected)


@pytest.mark.parametrize("sf", SFS)
def test_weekly_metrics_and_status(spark, sf):
    root = f"{data_dir()}/{sf}"
    lines, config = _inputs(root)
    daily = B.latest(B.valid_lines(lines))
    wk = B.weekly(daily, AS_OF)
    expected = [(b, c, w, AS_OF + dt.timedelta(days=7 * w), *[t[m] for m in B.MEASURES], t["days"])
                for (b, c, w), t in wk.items()]
    assert_same_rows(spark_rows(J.weekly_channel_totals(spark, root)), expected)
    pm = [(b, c, w, m, hib, B.metric(t, m)) for b, c, m, hib, _ in config
          for (b2, c2, w), t in wk.items() if (b2, c2) == (b, c)]
    assert_same_rows(spark_rows(J.primary_metric(spark, root)), pm)
    st = B.status_rows(daily, config, AS_OF)
    assert_same_rows(
        spark_rows(J.channel_status(spark, root)),
        [(b, c, r["metric"], r["value"], r["prior"], r["delta"], r["adjusted"], r["status"], r["direction"])
         for (b, c), r in st.items()])
    alerts = [(b, c, r["metric"], r["delta"], r["adjusted"], r["alert"]) for (b, c), r in st.items()
              if r["alert"] is not None and r["adjusted"] is not None and r["adjusted"] < -r["alert"]]
    assert_same_rows(spark_rows(J.drop_alerts(spark, root)), alerts)


@pytest.mark.parametrize("sf", SFS)
def test_highlights_and_freshness(spark, sf):
    root = f"{data_dir()}/{sf}"
    lines, config = _inputs(root)
    daily = B.latest(B.valid_lines(lines))
    card_rows = B.cards(daily, config, AS_OF)
    focus = {(r[1], r[2]): r[6] for r in card_rows if r[10]}
    got_focus = {(r["brand"], r["channel"]): r["delta_pct"] for r in J.focus_highlight(spark, root).collect()}
    assert got_focus.keys() == focus.keys()
    watch = {(r[1], r[2]) for r in card_rows if r[11]}
    assert {(r["brand"], r["channel"]) for r in J.channel_to_watch(spark, root).collect()} == watch
    missing = []
    for b, c, *_ in config:
        days = [d for (b2, c2, d) in daily if (b2, c2) == (b, c) and d < AS_OF]
        has = any(AS_OF - dt.timedelta(days=7) <= d for d in days)
        missing.append((b, c, has, max(days) if days else None))
    assert_same_rows(spark_rows(J.missing_channels(spark, root)), missing)
    fresh = []
    for b in {k[0] for k in daily}:
        ds = [d for (b2, _, d) in daily if b2 == b and d < AS_OF]
        if not ds:
            continue
        last_upload = max(u for p, _, _, u in lines if p.split("/")[0] == b)
        end = max(ds)
        fresh.append((b, end, last_upload, end + dt.timedelta(days=8), (AS_OF - end).days > 7))
    assert_same_rows(spark_rows(J.data_freshness(spark, root)), fresh)


@pytest.mark.parametrize("sf", SFS)
def test_trend_mover_health_comparison(spark, sf):
    root = f"{data_dir()}/{sf}"
    lines, config = _inputs(root)
    daily = B.latest(B.valid_lines(lines))
    wk = B.weekly(daily, AS_OF)
    trend, health, movers, comparison = [], [], {}, {}
    st = B.status_rows(daily, config, AS_OF)
    for b, c, m, hib, _ in config:
        vals = {w: B.metric(t, m) for (b2, c2, w), t in wk.items() if (b2, c2) == (b, c)}
        for w in range(-4, 0):
            if w not in vals:
                continue
            window = [vals[x] for x in range(w - 3, w + 1) if x in vals and vals[x] is not None]
            mean = sum(window) / len(window) if window else None
            trend.append((b, c, w, vals[w], mean, B.pct(vals[w], mean)))
        norm = [vals[w] for w in range(-9, -1) if w in vals and vals[w] is not None]
        nm = statistics.fmean(norm) if len(norm) >= 3 else None
        sd = statistics.stdev(norm) if len(norm) >= 3 else None
        v = vals.get(-1)
        s = 1 if hib else -1
        h = None if None in (v, nm, sd) else ("above" if s * (v - nm) > sd else ("below" if s * (v - nm) < -sd else "at"))
        health.append((b, c, v, nm, sd, h))
        d = {w: B.pct(vals.get(w), vals.get(w - 1)) for w in range(-10, 0)}
        ds = [d[w] for w in range(-9, -1) if d[w] is not None]
        vol = statistics.stdev(ds) if len(ds) >= 3 else None
        vol = vol if vol and vol > 0 else None
        if vol is not None and d[-1] is not None:
            score = abs(d[-1]) / vol
            k = (-score, c)
            if b not in movers or k < movers[b][0]:
                movers[b] = (k, (b, c, d[-1], vol, score))
    assert_same_rows(spark_rows(J.four_week_trend(spark, root)), trend)
    assert_same_rows(spark_rows(J.channel_health(spark, root)), health)
    assert_same_rows(spark_rows(J.normalised_mover(spark, root)), [v for _, v in movers.values()])
    for (b, c), r in st.items():
        comparison.setdefault(c, []).append((b, r["adjusted"]))
    expected = []
    for c, rs in comparison.items():
        withd = [(a, b) for b, a in rs if a is not None]
        best = min(((-a, b) for a, b in withd), default=(None, None))[1]
        worst = min(((a, b) for a, b in withd), default=(None, None))[1]
        mean = sum(a for a, _ in withd) / len(withd) if withd else None
        expected.append((c, len(rs), len(withd), mean, best, worst))
    assert_same_rows(spark_rows(J.brand_comparison(spark, root)), expected)


@pytest.mark.parametrize("sf", SFS)
def test_snapshot_and_backfill_match_per_date_recompute(spark, sf):
    root = f"{data_dir()}/{sf}"
    lines, config = _inputs(root)
    valid = B.valid_lines(lines)
    expected_now = B.cards(B.latest(valid), config, AS_OF)
    assert_same_rows(spark_rows(J.channel_weekly_snapshot(spark, root)), expected_now)
    expected = []
    day = dt.date(2025, 7, 14)
    while day <= AS_OF:
        seen = [r for r in valid if r["uploaded_at"] < dt.datetime.combine(day + dt.timedelta(days=1), dt.time())]
        expected.extend(B.cards(B.latest(seen), config, day))
        day += dt.timedelta(days=7)
    assert_same_rows(spark_rows(J.snapshot_backfill(spark, root)), expected)


@pytest.mark.parametrize("sf", SFS)
def test_directory_restatements_late(spark, sf):
    root = f"{data_dir()}/{sf}"
    lines, config = _inputs(root)
    con = duck(root)
    valid = B.valid_lines(lines)
    daily = B.latest(valid)
    directory = []
    for b, home in con.execute("SELECT brand, home_city FROM brands").fetchall():
        conf = sorted({c for b2, c, *_ in config if b2 == b})
        exp = sorted({c for (b2, c, _) in daily if b2 == b})
        ds = [d for (b2, _, d) in daily if b2 == b]
        directory.append((b, home, conf, exp, min(ds) if ds else None, max(ds) if ds else None))
    assert_same_rows(spark_rows(J.brand_directory(spark, root)), directory)
    groups = {}
    for r in valid:
        groups.setdefault((r["brand"], r["channel"], r["date"]), []).append(r)
    rest = []
    for k, rs in groups.items():
        versions = {tuple(r[m] for m in B.MEASURES) for r in rs}
        if len(rs) >= 2 and len(versions) > 1:
            rest.append((*k, len(rs), len(versions), min(r["uploaded_at"] for r in rs),
                         max(r["uploaded_at"] for r in rs)))
    assert_same_rows(spark_rows(J.export_restatements(spark, root)), rest)
    late = []
    for p, u in {(p, u) for p, _, _, u in lines}:
        b, c, name = p.split("/")
        named = dt.date.fromisoformat(name[:-4])
        if u.date() > named:
            late.append((p, u, b, c, named, (u.date() - named).days))
    assert_same_rows(spark_rows(J.late_uploads(spark, root)), late)


def test_cards_keep_history_and_rerun_replaces_one_date(spark, scratch):
    import os
    import uuid

    root = f"{data_dir()}/sf0.01"
    path = os.path.join(scratch, f"cards-{uuid.uuid4().hex[:8]}")
    J.channel_weekly_snapshot(spark, root, "2025-12-22", path)
    J.channel_weekly_snapshot(spark, root, "2025-12-29", path)
    first = spark_rows(J.read_cards(spark, path))
    J.channel_weekly_snapshot(spark, root, "2025-12-22", path)
    again = spark_rows(J.read_cards(spark, path))
    assert {r[0] for r in again} == {dt.date(2025, 12, 22), dt.date(2025, 12, 29)}
    assert_same_rows(again, first)



@pytest.mark.parametrize("sf", SFS)
def test_channel_anomalies(spark, sf):
    root = f"{data_dir()}/{sf}"
    lines, config = _inputs(root)
    daily = B.latest(B.valid_lines(lines))
    expected = []
    for b, c, m, *_ in config:
        days = {d: B.metric(r, m) for (b2, c2, d), r in daily.items() if (b2, c2) == (b, c)}
        for d, v in days.items():
            prior = [x for e, x in days.items() if 1 <= (d - e).days <= 28 and x is not None]
            if v is None or len(prior) < 7:
                continue
            sd = statistics.stdev(prior)
            if sd <= 0:
                continue
            z = (v - statistics.fmean(prior)) / sd
            if abs(z) > 3:
                expected.append((b, c, d, m, v, statistics.fmean(prior), sd, z, "high" if z > 0 else "low"))
    assert_same_rows(spark_rows(J.channel_anomalies(spark, root)), expected, digits=5)


def test_brand_page_shows_the_brands_cards(spark):
    root = f"{data_dir()}/sf0.01"
    cards = {(r.brand, r.channel): r for r in J.channel_weekly_snapshot(spark, root).collect()}
    refresh = {r.brand: r.next_refresh for r in J.data_freshness(spark, root).collect()}
    labels = {(r.brand, r.channel): r.label for r in J.focus_highlight(spark, root).collect()}
    shared = ["metric", "value", "prior_value", "delta_pct", "status", "direction", "is_focus", "is_watch",
              "data_as_of", "is_stale"]
    for brand in {b for b, _ in cards}:
        page = J.brand_dashboard(spark, root, brand).collect()
        assert sorted(r.channel for r in page) == sorted(c for b, c in cards if b == brand)
        for r in page:
            card = cards[brand, r.channel]
            assert [r[c] for c in shared] == [card[c] for c in shared]
            assert r.next_refresh == refresh.get(brand)
            assert r.focus_label == labels.get((brand, r.channel))
            assert r.notice == (None if card.has_data else f"No data for {r.channel} this week")
    assert J.brand_dashboard(spark, root, "no such brand").count() == 0


def test_changed_answers_are_the_cards_that_differ_today(spark):
    root = f"{data_dir()}/sf0.01"
    changed = {(r.as_of, r.brand, r.channel): r for r in J.changed_answers(spark, root).collect()}
    then = {(r.as_of, r.brand, r.channel): r for r in J.snapshot_backfill(spark, root).collect()}
    answers = ["status", "is_focus", "is_watch"]
    for as_of in ["2025-07-14", "2025-10-27", "2025-12-29"]:
        for now in J.channel_weekly_snapshot(spark, root, as_of).collect():
            key = (now.as_of, now.brand, now.channel)
            old = then[key]
            assert (key in changed) == any(old[c] != now[c] for c in answers)
            if key in changed:
                assert [changed[key][f"old_{c}"] for c in answers] == [old[c] for c in answers]
                assert [changed[key][f"new_{c}"] for c in answers] == [now[c] for c in answers]


def test_invalid_lines_are_quarantined_beside_the_valid_ones(spark, scratch):
    root, path = f"{data_dir()}/odd", f"{scratch}/export-quarantine"
    J.accepted_lines(spark, root, path)
    assert_same_rows(spark_rows(spark.read.parquet(path)), spark_rows(J.export_rejects(spark, root)))


def test_backfilled_cards_are_returned_without_opening_every_folder(spark, scratch):
    root, path = (f"{scratch}/{n}-{uuid.uuid4().hex[:8]}" for n in ["exports", "cards"])
    uploaded = dt.datetime(2025, 7, 14, 9)
    # Two brands with one line each, made up for the test.
    tables = {
        "export_lines": [(f"{b}/seo/2025-07-14.csv", 2, "2025-07-10,10,5,,,,1,", uploaded) for b in ["Alder", "Birch"]],
        "brand_channels": [(b, "seo", "clicks", True, None) for b in ["Alder", "Birch"]],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    cards = J.snapshot_backfill(spark, root, path=path)
    folders = cards.select("as_of", "brand").distinct().count()
    assert len(cards.inputFiles()) < folders
    written = J.read_cards(spark, path)
    assert len(written.inputFiles()) == folders
    assert_same_rows(spark_rows(written), spark_rows(cards))
    # Another backfill to the same place returns the earlier cards too.
    later = J.snapshot_backfill(spark, root, start="2026-01-05", end="2026-01-05", path=path)
    assert later.select("as_of").distinct().count() == cards.select("as_of").distinct().count() + 1
