"""Plain-Python versions of the ingest rules, written independently of Spark.

They walk every payload row by row, so they only suit small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ARRAYS = ["time", "temperature_2m", "apparent_temperature", "relative_humidity_2m",
          "precipitation", "windspeed_10m", "weathercode"]
MEASURES = ["temperature_2m", "apparent_temperature", "relative_humidity_2m",
            "precipitation", "windspeed_10m"]
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
HOUR = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")


def screen(body, error):
    if error is not None or body is None:
        return "fetch_failed"
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid_json"
    hourly = doc.get("hourly") if isinstance(doc, dict) else None
    if not isinstance(hourly, dict):
        return "missing_hourly"
    if any(not isinstance(hourly.get(a), list) for a in ARRAYS):
        return "missing_array"
    if len({len(hourly[a]) for a in ARRAYS}) > 1:
        return "unequal_lengths"
    if any(isinstance(x, str) and not DEC.match(x) for x in hourly["weathercode"]):
        return "bad_weather_code"
    if "latitude" not in doc or "longitude" not in doc:
        return "missing_coordinate"
    return None


def number(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return None if math.isnan(x) else float(x)
    if isinstance(x, str) and DEC.match(x):
        return float(x)
    return None


def hour(x):
    if not isinstance(x, str) or not HOUR.match(x):
        return None
    try:
        return dt.datetime.strptime(x, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def code(x):
    v = number(x)
    return -1 if v is None else int(v)


def wind(v):
    if v is None or v <= -1:
        return "nan"
    for edge, label in [(5, "Calm"), (19, "Light breeze"), (38, "Moderate breeze"),
                        (61, "Fresh breeze"), (88, "Strong breeze")]:
        if v <= edge:
            return label
    return "Near gale"


def observations(body, city, run_date, labels):
    """(pos, row) for every kept position, row in sink order."""
    doc = json.loads(body)
    h = doc["hourly"]
    lat, lon = number(doc.get("latitude")), number(doc.get("longitude"))
    out = []
    for i, t in enumerate(h["time"]):
        ts = hour(t)
        if ts is None:
            continue
        temp, feels, hum, rain, speed = (number(h[m][i]) for m in MEASURES)
        c = code(h["weathercode"][i])
        delta = None if temp is None or feels is None else round((feels - temp) * 100) / 100 + 0.0
        out.append((i, (ts, city, lat, lon, temp, feels, hum, rain, speed, c,
                        labels.get(c, "Unknown"), delta, ts.hour, ts.strftime("%Y-%m-%d"),
                        bool(rain is not None and rain > 0), wind(speed), run_date)))
    return out
