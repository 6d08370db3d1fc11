"""Plain-Python versions of the channel-export rules, independent of Spark."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
import statistics
from decimal import Decimal

MEASURES = ["impressions", "clicks", "spend", "conversions", "sends", "opens", "sessions"]
COUNT = re.compile(r"^[0-9]+$")
SPEND = re.compile(r"^[0-9]+(\.[0-9]{1,2})?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
RATIOS = {"ctr": ("clicks", "impressions"), "open_rate": ("opens", "sends"),
          "cost_per_click": ("spend", "clicks")}


def check_line(file_path, line_number, line):
    """None for header/empty lines, else (reason or None, fields)."""
    text = line[:-1] if line.endswith("\r") else line
    if line_number == 1 or text == "":
        return None
    fields = next(csv.reader([text]))
    if len(fields) != 8:
        return "field_count", fields
    try:
        ok = bool(DATE.match(fields[0])) and dt.date.fromisoformat(fields[0])
    except ValueError:
        ok = False
    if not ok:
        return "bad_date", fields
    for m, v in zip(MEASURES, fields[1:]):
        if v != "" and not (SPEND if m == "spend" else COUNT).match(v):
            return "bad_number", fields
    return None, fields


def valid_lines(lines):
    """Typed valid lines: dicts with brand, channel, date, measures, file_path, uploaded_at, line_number."""
    out = []
    for file_path, line_number, line, uploaded_at in lines:
        j = check_line(file_path, line_number, line)
        if j is None or j[0] is not None:
            continue
        f = j[1]
        brand, channel, _ = file_path.split("/")
        row = {"brand": brand, "channel": channel, "date": dt.date.fromisoformat(f[0]),
               "file_path": file_path, "uploaded_at": uploaded_at, "line_number": line_number}
        for m, v in zip(MEASURES, f[1:]):
            row[m] = None if v == "" else (Decimal(v) if m == "spend" else int(v))
        out.append(row)
    return out


def latest(valid):
    best = {}
    for r in valid:
        k = (r["brand"], r["channel"], r["date"])
        if k not in best or (r["uploaded_at"], r["line_number"]) > (best[k]["uploaded_at"], best[k]["line_number"]):
            best[k] = r
    return best


def weekly(daily, as_of):
    out = {}
    for (b, c, d), r in daily.items():
        w = math.floor((d - as_of).days / 7)
        if w >= 0:
            continue
        acc = out.setdefault((b, c, w), {m: None for m in MEASURES} | {"days": 0})
        acc["days"] += 1
        for m in MEASURES:
            if r[m] is not None:
                acc[m] = r[m] if acc[m] is None else acc[m] + r[m]
    return out


def metric(totals, name):
    if name in RATIOS:
        n, d = RATIOS[name]
        if totals[n] is None or totals[d] is None or float(totals[d]) == 0:
            return None
        return float(totals[n]) / float(totals[d])
    v = totals.get(name)
    return None if v is None else float(v)


def pct(v, p):
    if v is None or p is None or p == 0:
        return None
    return (v - p) / p * 100.0


def status_rows(daily, config, as_of):
    """channel_status rows keyed by (brand, channel)."""
    wk = weekly(daily, as_of)
    out = {}
    for b, c, m, hib, alert in config:
        v = metric(wk[(b, c, -1)], m) if (b, c, -1) in wk else None
        p = metric(wk[(b, c, -2)], m) if (b, c, -2) in wk else None
        d = pct(v, p)
        adj = None if d is None else (d if hib else -d)
        if (b, c, -1) not in wk:
            st = "No data"
        elif d is None:
            st = None
        else:
            st = "On track" if adj > 10 else ("Underperforming" if adj < -10 else "Watch")
        direction = None if d is None else ("up" if d > 0 else ("down" if d < -10 else "flat"))
        out[(b, c)] = dict(metric=m, value=v, prior=p, delta=d, adjusted=adj, status=st,
                           direction=direction, has_data=(b, c, -1) in wk, alert=alert)
    return out


def cards(daily, config, as_of):
    st = status_rows(daily, config, as_of)
    focus, watch = {}, {}
    for (b, c), r in st.items():
        if r["delta"] is not None:
            k = (-abs(r["delta"]), c)
            if b not in focus or k < focus[b][0]:
                focus[b] = (k, c)
        if r["adjusted"] is not None and r["adjusted"] < -10:
            k = (r["adjusted"], c)
            if b not in watch or k < watch[b][0]:
                watch[b] = (k, c)
    ends = {}
    for (b, c, d) in daily:
        if d < as_of:
            ends[b] = max(ends.get(b, d), d)
    out = []
    for (b, c), r in st.items():
        end = ends.get(b)
        out.append((as_of, b, c, r["metric"], r["value"], r["prior"], r["delta"], r["status"],
                    r["direction"], r["has_data"], b in focus and focus[b][1] == c,
                    b in watch and watch[b][1] == c, end,
                    None if end is None else (as_of - end).days > 7))
    return out


def sample_sd(xs):
    return statistics.stdev(xs) if len(xs) >= 2 else None
