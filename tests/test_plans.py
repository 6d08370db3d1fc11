"""Physical-plan checks: work stays in the JVM, filters reach the scan, limits
and aggregations happen before the shuffle."""

from __future__ import annotations

import pytest

from helpers import data_dir
from tidemark.operators.payloads import payload_rejects
from tidemark.plans import blend, channels, ingest, reports

READ_ONLY_JOBS = [
    *[getattr(ingest, n) for n in [
        "payload_rejects", "city_row_counts", "observation_quality", "run_summary", "dry_run_preview",
        "request_plan", "unknown_cities", "backfill_plan", "late_payloads", "validate_locations",
        "flatten_hourly", "transform_observations"]],
    *[getattr(reports, n) for n in [
        "daily_summary", "hourly_profile", "wind_distribution", "wettest_days", "condition_counts",
        "most_common_condition", "temperature_percentiles_approx", "approx_city_hours",
        "unknown_weather_codes", "weather_freshness", "dedupe_observations", "daily_summary_deduped",
        "rain_episodes", "coverage_gaps", "load_audit", "stored_table_audit", "revised_observations",
        "monthly_city_climate"]],
    *[getattr(channels, n) for n in [
        "parse_channel_exports", "export_rejects", "weekly_channel_totals", "primary_metric",
        "week_over_week", "channel_status", "focus_highlight", "channel_to_watch", "missing_channels",
        "data_freshness", "four_week_trend", "normalised_mover", "drop_alerts", "brand_comparison",
        "channel_health", "brand_directory", "export_restatements", "late_uploads", "channel_anomalies"]],
    blend.weather_vs_campaigns,
    blend.weather_conversion_regression,
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    text = plan(job(spark, f"{data_dir()}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in text]


def test_recent_window_reaches_the_scan(spark):
    text = plan(reports.daily_summary(spark, f"{data_dir()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-12-24)]" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "pipeline_run_date" not in scan and "weather_description" not in scan


def test_top_k_and_group_limit(spark):
    root = f"{data_dir()}/sf0.001"
    assert "TakeOrderedAndProject(limit=10" in plan(reports.wettest_days(spark, root))
    preview = plan(ingest.dry_run_preview(spark, root))
    before_shuffle = preview.split("Exchange hashpartitioning(run_id")[1]
    assert "WindowGroupLimit" in before_shuffle


def test_dedupe_aggregates_before_the_shuffle(spark):
    text = plan(reports.dedupe_observations(spark, f"{data_dir()}/sf0.001"))
    assert "partial_min(struct(" in text and text.count("Exchange hashpartitioning") == 1
    assert "Window" not in text


def test_payloads_parsed_once(spark):
    rejects = payload_rejects(ingest.screened_payloads(spark, f"{data_dir()}/sf0.001"))
    text = rejects._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json") == 1
