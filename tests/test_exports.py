"""Export lines that are hard to split, made up for the tests."""

from __future__ import annotations

import datetime as dt

from tidemark import schemas
from tidemark.operators import exports as E

WHEN = dt.datetime(2025, 9, 1)


def split(spark, lines, path="Acme/email/2025-09-01.csv"):
    rows = [(path, i + 2, line, WHEN) for i, line in enumerate(lines)]
    return E.split_lines(spark.createDataFrame(rows, schemas.EXPORT_LINES))


def test_odd_fields_are_set_aside(spark):
    lines = {
        # A thousands comma is no part of a plain integer.
        '2025-08-25,"1,234",2,3.50,,,,': "bad_number",
        '2025-08-25,"100"%,2,3.50,,,,': "bad_number",
        '2025-08-25,"100,2,3.50,,,,': "bad_number",
        "2025-08-25," + "9" * 20 + ",2,3.50,,,,": "bad_number",
        "2025-08-25,1,2," + "9" * 17 + ".00,,,,": "bad_number",
        '2025-08-25,"' + "x" * 100_000 + '",2,3.50,,,,': "bad_number",
        '2025-08-25,"' + '""' * 100_000 + '",2,3.50,,,,': "bad_number",
        "2025-08-25,1,2": "field_count",
    }
    got = {r["line"]: r["reason"] for r in split(spark, list(lines)).collect()}
    assert got == lines


def test_short_paths_name_no_upload_date(spark):
    rows = split(spark, ["2025-08-25,1,2,3.50,,,,"], "readme.csv").collect()
    assert [(r["brand"], r["channel"], r["upload_date"]) for r in rows] == [("readme.csv", None, None)]
    lines = spark.createDataFrame([("readme.csv", 1, "x", WHEN)], schemas.EXPORT_LINES)
    assert E.late_uploads(lines).count() == 0
