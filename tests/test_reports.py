"""Store reports against their DuckDB SQL, at two scale factors and on odd data."""

from __future__ import annotations

import pytest

from helpers import data_dir
from helpers import assert_same_rows, duck, duck_rows, spark_rows
from tidemark.plans import reports as J

CASES = [
    ("daily_summary", J.DAILY_SUMMARY_SQL),
    ("hourly_profile", J.HOURLY_PROFILE_SQL),
    ("wind_distribution", J.WIND_DISTRIBUTION_SQL),
    ("wettest_days", J.WETTEST_DAYS_SQL),
    ("condition_counts", J.CONDITION_COUNTS_SQL),
    ("most_common_condition", J.MOST_COMMON_CONDITION_SQL),
    ("unknown_weather_codes", J.UNKNOWN_WEATHER_CODES_SQL),
    ("weather_freshness", J.WEATHER_FRESHNESS_SQL),
    ("dedupe_observations", J.DEDUPE_OBSERVATIONS_SQL),
    ("daily_summary_deduped", J.DAILY_SUMMARY_DEDUPED_SQL),
    ("rain_episodes", J.RAIN_EPISODES_SQL),
    ("coverage_gaps", J.COVERAGE_GAPS_SQL),
    ("load_audit", J.LOAD_AUDIT_SQL),
    ("stored_table_audit", J.STORED_TABLE_AUDIT_SQL),
    ("revised_observations", J.REVISED_OBSERVATIONS_SQL),
    ("monthly_city_climate", J.MONTHLY_CITY_CLIMATE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf, name, sql):
    root = f"{data_dir()}/{sf}"
    df = getattr(J, name)(spark, root)
    expected = duck_rows(duck(root), sql, df.columns)
    assert_same_rows(spark_rows(df), expected)


# Columns that each report is sorted by, and whether the largest come first.
ORDERS = {
    "daily_summary": [("city", False), ("date", True)],
    "hourly_profile": [("city", False), ("hour_of_day", False)],
    "wind_distribution": [("city", False), ("hour_count", True), ("wind_category", False)],
    "wettest_days": [("total_rain_mm", True), ("city", False), ("date", False)],
    "condition_counts": [("city", False), ("hour_count", True), ("weather_description", False)],
}


@pytest.mark.parametrize("name", ORDERS)
def test_report_order(spark, name):
    rows = getattr(J, name)(spark, f"{data_dir()}/odd").collect()
    expected = rows
    for column, largest_first in reversed(ORDERS[name]):
        expected = sorted(expected, key=lambda r: (r[column] is not None, r[column]), reverse=largest_first)
    assert len(rows) > 1 and rows == expected
