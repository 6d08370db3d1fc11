"""Week-over-week channel analytics: weekly totals, primary metrics, deltas,
statuses, highlights, alerts and per-brand cards.

Every frame carries an ``as_of`` report-date column and every grouping
includes it, so the same operators compute one report date or a whole
calendar of past report dates in a single Spark job.  Weeks are counted back
from ``as_of``: week -1 is ``as_of - 7`` to ``as_of - 1``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.exports import latest_rows

# Percentage change beyond which a channel is On track or Underperforming.
STATUS_THRESHOLD = 10.0
# A brand's data is stale when it ends more than this many days before as_of.
STALE_DAYS = 7
# Days after the last data date when the next weekly refresh is expected.
REFRESH_DAYS = 8
# Metrics computed as ratios of weekly sums: numerator, denominator.
RATIO_METRICS = {
    "ctr": ("clicks", "impressions"),
    "open_rate": ("opens", "sends"),
    "cost_per_click": ("spend", "clicks"),
}
TREND_WEEKS = 4
NORM_WEEKS = (-9, -2)
MIN_NORM_VALUES = 3

BCA = ["as_of", "brand", "channel"]


def report_dates(start: str, end: str | None = None, step_days: int = 7) -> Column:
    """Array column of report dates from ``start`` to ``end`` every ``step_days``."""
    first = F.to_date(F.lit(start))
    last = F.to_date(F.lit(end or start))
    return F.sequence(first, last, F.expr(f"INTERVAL {step_days} DAYS"))


def at_report_date(daily: DataFrame, as_of: str) -> DataFrame:
    """Daily rows seen from one report date (every row, ``as_of`` attached)."""
    return daily.withColumn("as_of", F.to_date(F.lit(as_of)))


def config_at(config: DataFrame, dates: Column) -> DataFrame:
    """One configured brand-channel row per report date (exploded from a parameter list)."""
    return config.select("*", F.explode(dates).alias("as_of"))


def week_index(date: Column = None, as_of: Column = None) -> Column:
    date = F.col("date") if date is None else date
    as_of = F.col("as_of") if as_of is None else as_of
    return F.floor(F.datediff(date, as_of) / 7).cast("int")


def weekly_channel_totals(daily: DataFrame) -> DataFrame:
    """Sums per brand, channel and week before ``as_of`` (null when all inputs null)."""
    rows = daily.withColumn("week", week_index()).where(F.col("week") < 0)
    sums = [F.sum(m).alias(m) for m in schemas.EXPORT_MEASURES]
    return rows.groupBy(*BCA, "week").agg(*sums, F.count("*").alias("days")).select(
        *BCA,
        "week",
        F.date_add(F.col("as_of"), F.col("week") * 7).alias("week_start"),
        *[F.col(m).cast(schemas.SPEND_SUM if m == "spend" else "bigint").alias(m)
          for m in schemas.EXPORT_MEASURES],
        F.col("days").cast("bigint").alias("days"),
    )


def _ratio(num: str, den: str) -> Column:
    d = F.col(den).cast("double")
    return F.when(d != 0, F.col(num).cast("double") / d)


def metric_value(metric: Column = None) -> Column:
    """The primary metric of a weekly row: a ratio of sums or a plain sum."""
    metric = F.col("metric") if metric is None else metric
    expr = None
    for name, (num, den) in RATIO_METRICS.items():
        expr = (F.when if expr is None else expr.when)(metric == name, _ratio(num, den))
    for m in schemas.EXPORT_MEASURES:
        expr = expr.when(metric == m, F.col(m).cast("double"))
    return expr


def primary_metric(weekly: DataFrame, config: DataFrame) -> DataFrame:
    """Each configured brand-channel's primary metric for every week with data."""
    cfg = config.select("brand", "channel", "metric", "higher_is_better")
    return weekly.join(cfg, ["brand", "channel"], "inner").select(
        *BCA, "week", "metric", "higher_is_better", metric_value().alias("value")
    )


def pct_change(value: Column, prior: Column) -> Column:
    """(value - prior) / prior x 100; null when either is null or prior is 0."""
    return F.when(prior != 0, (value - prior) / prior * 100.0)


def week_over_week(metrics: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Per configured row and report date: week -1 value, week -2 value, change.

    A week without data stays null; an earlier week never stands in for it.
    """
    pivot = (
        metrics.where(F.col("week").isin(-1, -2))
        .groupBy(*BCA)
        .agg(
            F.max(F.when(F.col("week") == -1, F.col("value"))).alias("value"),
            F.max(F.when(F.col("week") == -2, F.col("value"))).alias("prior_value"),
        )
    )
    return config_rows.select(*BCA, "metric", "higher_is_better").join(pivot, BCA, "left").withColumn(
        "delta_pct", pct_change(F.col("value"), F.col("prior_value"))
    )


def last_week_flags(weekly: DataFrame) -> DataFrame:
    """(as_of, brand, channel) pairs with a week -1 total: the pair has data."""
    return weekly.where(F.col("week") == -1).select(*BCA).distinct().withColumn(
        "has_data", F.lit(True)
    )


def channel_status(wow: DataFrame, weekly: DataFrame, threshold: float = STATUS_THRESHOLD) -> DataFrame:
    """On track / Watch / Underperforming from the change, signed by polarity.

    'No data' when the pair has no week -1 total; null when the change is
    unknown.  Exactly +/-threshold is Watch.
    """
    delta = F.col("delta_pct")
    adjusted = F.when(F.col("higher_is_better"), delta).otherwise(-delta)
    status = (
        F.when(F.col("has_data").isNull(), F.lit("No data"))
        .when(delta.isNull(), F.lit(None).cast("string"))
        .when(F.col("adjusted_delta_pct") > threshold, F.lit("On track"))
        .when(F.col("adjusted_delta_pct") < -threshold, F.lit("Underperforming"))
        .otherwise(F.lit("Watch"))
    )
    direction = (
        F.when(delta.isNull(), F.lit(None).cast("string"))
        .when(delta > 0, F.lit("up"))
        .when(delta < -threshold, F.lit("down"))
        .otherwise(F.lit("flat"))
    )
    return (
        wow.join(last_week_flags(weekly), BCA, "left")
        .withColumn("adjusted_delta_pct", adjusted)
        .withColumn("status", status)
        .withColumn("direction", direction)
        .withColumn("has_data", F.coalesce(F.col("has_data"), F.lit(False)))
    )


def change_label(channel: Column, delta_pct: Column) -> Column:
    """A short sentence that says how far a channel moved last week."""
    moved = F.format_string(
        "%s %s %.1f%% last week",
        channel,
        F.when(delta_pct > 0, F.lit("rose")).otherwise(F.lit("fell")),
        F.abs(delta_pct),
    )
    return F.when(delta_pct == 0, F.format_string("%s did not change last week", channel)).otherwise(moved)


def focus_highlight(wow: DataFrame) -> DataFrame:
    """Per brand, the channel with the largest absolute change (ties: smallest name)."""
    best = (
        wow.where(F.col("delta_pct").isNotNull())
        .groupBy("as_of", "brand")
        .agg(
            F.min(
                F.struct(
                    (-F.abs(F.col("delta_pct"))).alias("k"),
                    F.col("channel").alias("channel"),
                    F.col("delta_pct").alias("delta_pct"),
                )
            ).alias("b")
        )
    )
    d = F.col("b.delta_pct")
    label = change_label(F.col("b.channel"), d)
    return best.select(
        "as_of", "brand", F.col("b.channel").alias("channel"), d.alias("delta_pct"), label.alias("label")
    )


def channel_to_watch(status: DataFrame, threshold: float = STATUS_THRESHOLD) -> DataFrame:
    """Per brand, at most one channel that worsened past the threshold (the worst)."""
    worst = (
        status.where(F.col("adjusted_delta_pct") < -threshold)
        .groupBy("as_of", "brand")
        .agg(
            F.min(
                F.struct(
                    F.col("adjusted_delta_pct").alias("adjusted_delta_pct"),
                    F.col("channel").alias("channel"),
                    F.col("metric").alias("metric"),
                    F.col("delta_pct").alias("delta_pct"),
                )
            ).alias("w")
        )
    )
    return worst.select(
        "as_of", "brand", "w.channel", "w.metric", "w.delta_pct", "w.adjusted_delta_pct"
    )


def missing_channels(daily: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Per configured row: whether last week has data, and the latest date before as_of."""
    d, a = F.col("date"), F.col("as_of")
    per_pair = daily.groupBy(*BCA).agg(
        F.max((d >= F.date_sub(a, 7)) & (d < a)).alias("has_data"),
        F.max(F.when(d < a, d)).alias("last_date"),
    )
    return config_rows.select(*BCA).join(per_pair, BCA, "left").select(
        *BCA, F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data"), "last_date"
    )


def data_freshness(daily: DataFrame, lines: DataFrame) -> DataFrame:
    """Per brand with data before as_of: data end, last upload, next refresh, staleness.

    ``lines`` are all raw export lines (valid or not) with ``brand`` and
    ``as_of`` columns; the last upload is their latest ``uploaded_at``.
    """
    ends = (
        daily.where(F.col("date") < F.col("as_of"))
        .groupBy("as_of", "brand")
        .agg(F.max("date").alias("data_as_of"))
    )
    uploads = lines.groupBy("as_of", "brand").agg(F.max("uploaded_at").alias("last_upload"))
    return ends.join(uploads, ["as_of", "brand"], "left").select(
        "as_of",
        "brand",
        "data_as_of",
        "last_upload",
        F.date_add("data_as_of", REFRESH_DAYS).alias("next_refresh"),
        (F.datediff("as_of", "data_as_of") > STALE_DAYS).alias("is_stale"),
    )


def four_week_trend(metrics: DataFrame, weeks: int = TREND_WEEKS) -> DataFrame:
    """Weeks -weeks..-1: each value against its trailing ``weeks``-week mean.

    The window runs per brand-channel over its weekly rows only (one row per
    week), ordered by week number, so missing weeks are simply absent.
    """
    w = Window.partitionBy(*BCA).orderBy("week").rangeBetween(-(weeks - 1), 0)
    trend = metrics.withColumn("trailing_mean", F.avg("value").over(w))
    return trend.where(F.col("week").between(-weeks, -1)).select(
        *BCA,
        "week",
        "value",
        "trailing_mean",
        pct_change(F.col("value"), F.col("trailing_mean")).alias("vs_norm_pct"),
    )


def weekly_changes(metrics: DataFrame) -> DataFrame:
    """d_w = change of the metric from week w-1 to week w, per brand-channel."""
    prev = metrics.select(
        *BCA, (F.col("week") + 1).alias("week"), F.col("value").alias("_prev")
    )
    return metrics.join(prev, [*BCA, "week"], "left").withColumn(
        "d", pct_change(F.col("value"), F.col("_prev"))
    )


def normalised_mover(metrics: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Per brand, the channel whose last change is largest against its own volatility."""
    lo, hi = NORM_WEEKS
    d = weekly_changes(metrics)
    norm = F.when(F.col("week").between(lo, hi), F.col("d"))
    per_channel = d.groupBy(*BCA).agg(
        F.stddev_samp(norm).alias("_sd"),
        F.count(norm).alias("_n"),
        F.max(F.when(F.col("week") == -1, F.col("d"))).alias("delta_pct"),
    )
    volatility = F.when((F.col("_n") >= MIN_NORM_VALUES) & (F.col("_sd") > 0), F.col("_sd"))
    scored = (
        config_rows.select(*BCA)
        .join(per_channel, BCA, "inner")
        .withColumn("volatility", volatility)
        .withColumn("score", F.abs(F.col("delta_pct")) / F.col("volatility"))
        .where(F.col("score").isNotNull())
    )
    best = scored.groupBy("as_of", "brand").agg(
        F.min(
            F.struct(
                (-F.col("score")).alias("k"),
                F.col("channel").alias("channel"),
                F.col("delta_pct").alias("delta_pct"),
                F.col("volatility").alias("volatility"),
                F.col("score").alias("score"),
            )
        ).alias("b")
    )
    return best.select("as_of", "brand", "b.channel", "b.delta_pct", "b.volatility", "b.score")


def channel_health(metrics: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Last week above, at or below the recent norm (mean +/- one sample deviation)."""
    lo, hi = NORM_WEEKS
    in_norm = F.when(F.col("week").between(lo, hi), F.col("value"))
    stats = metrics.groupBy(*BCA).agg(
        F.max(F.when(F.col("week") == -1, F.col("value"))).alias("value"),
        F.avg(in_norm).alias("_mean"),
        F.stddev_samp(in_norm).alias("_sd"),
        F.count(in_norm).alias("_n"),
    )
    enough = F.col("_n") >= MIN_NORM_VALUES
    rows = config_rows.select(*BCA, "higher_is_better").join(stats, BCA, "left").select(
        *BCA,
        "higher_is_better",
        "value",
        F.when(enough, F.col("_mean")).alias("norm_mean"),
        F.when(enough, F.col("_sd")).alias("norm_sd"),
    )
    s = F.when(F.col("higher_is_better"), F.lit(1.0)).otherwise(F.lit(-1.0))
    gap = s * (F.col("value") - F.col("norm_mean"))
    health = (
        F.when(
            F.col("value").isNull() | F.col("norm_mean").isNull() | F.col("norm_sd").isNull(),
            F.lit(None).cast("string"),
        )
        .when(gap > F.col("norm_sd"), F.lit("above"))
        .when(gap < -F.col("norm_sd"), F.lit("below"))
        .otherwise(F.lit("at"))
    )
    return rows.select(*BCA, "value", "norm_mean", "norm_sd", health.alias("health"))


def drop_alerts(status: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Configured channels whose signed change fell past the brand's own threshold."""
    thresholds = config_rows.select(*BCA, "alert_drop_pct").where(
        F.col("alert_drop_pct").isNotNull()
    )
    return (
        status.join(thresholds, BCA, "inner")
        .where(F.col("adjusted_delta_pct") < -F.col("alert_drop_pct"))
        .select(*BCA, "metric", "delta_pct", "adjusted_delta_pct", "alert_drop_pct")
    )


def brand_comparison(status: DataFrame) -> DataFrame:
    """Per channel: brands configured, brands with a change, mean change, best and worst."""
    adj = F.col("adjusted_delta_pct")
    present = adj.isNotNull()
    return status.groupBy("as_of", "channel").agg(
        F.count("*").alias("brands"),
        F.count(adj).alias("brands_with_delta"),
        F.avg(adj).alias("mean_adjusted_delta_pct"),
        F.min(F.when(present, F.struct((-adj).alias("k"), F.col("brand").alias("b")))).getField("b").alias(
            "best_brand"
        ),
        F.min(F.when(present, F.struct(adj.alias("k"), F.col("brand").alias("b")))).getField("b").alias(
            "worst_brand"
        ),
    )


def brand_directory(brands: DataFrame, config: DataFrame, daily: DataFrame) -> DataFrame:
    """Brands with configured and exporting channels and the span of their data."""
    empty = F.array().cast("array<string>")
    configured = config.groupBy("brand").agg(
        F.array_sort(F.collect_set("channel")).alias("configured_channels")
    )
    exporting = daily.groupBy("brand").agg(
        F.array_sort(F.collect_set("channel")).alias("exporting_channels"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return (
        brands.select("brand", "home_city")
        .join(configured, "brand", "left")
        .join(exporting, "brand", "left")
        .select(
            "brand",
            "home_city",
            F.coalesce("configured_channels", empty).alias("configured_channels"),
            F.coalesce("exporting_channels", empty).alias("exporting_channels"),
            "first_date",
            "last_date",
        )
    )


ANOMALY_WINDOW_DAYS = 28
ANOMALY_MIN_DAYS = 7
ANOMALY_Z = 3.0


def channel_anomalies(
    daily: DataFrame,
    config: DataFrame,
    window_days: int = ANOMALY_WINDOW_DAYS,
    min_days: int = ANOMALY_MIN_DAYS,
    threshold: float = ANOMALY_Z,
) -> DataFrame:
    """Days whose primary metric falls outside the channel's own recent range.

    For each configured brand-channel and day, the day's metric (a ratio of
    the day's figures or a plain figure) is compared with the mean and
    sample deviation of the previous ``window_days`` days (the day itself
    excluded, at least ``min_days`` values).  Rows with ``|z| > threshold``
    are returned; ``direction`` is high or low.  The window runs per
    brand-channel over one row per day, so its size is bounded by the
    calendar, not by the number of uploads.
    """
    cfg = config.select("brand", "channel", "metric")
    values = daily.join(cfg, ["brand", "channel"], "inner").select(
        "brand", "channel", "date", "metric", metric_value().alias("value"),
        F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")).alias("_day"),
    )
    w = Window.partitionBy("brand", "channel").orderBy("_day").rangeBetween(-window_days, -1)
    stats = values.select(
        "*",
        F.avg("value").over(w).alias("norm_mean"),
        F.stddev_samp("value").over(w).alias("norm_sd"),
        F.count("value").over(w).alias("_n"),
    )
    z = F.when(
        (F.col("_n") >= min_days) & (F.col("norm_sd") > 0) & F.col("value").isNotNull(),
        (F.col("value") - F.col("norm_mean")) / F.col("norm_sd"),
    )
    return (
        stats.withColumn("z_score", z)
        .where(F.abs(F.col("z_score")) > threshold)
        .select(
            "brand", "channel", "date", "metric", "value", "norm_mean", "norm_sd", "z_score",
            F.when(F.col("z_score") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
        )
    )


# ----------------------------------------------------------------------------
# Cards for a calendar of report dates.


def _calendar_index(date: Column, start: Column, step_days: int) -> Column:
    return F.datediff(date, start) / step_days


def lines_for_report_dates(
    typed: DataFrame,
    start: str,
    end: str,
    step_days: int = 7,
    weeks: int = 2,
    visible_only: bool = True,
) -> DataFrame:
    """Attach to each valid line the report dates whose last ``weeks`` weeks contain it.

    A report date ``a`` sees day ``d`` when ``a - 7*weeks <= d <= a - 1`` and,
    with ``visible_only``, the line was uploaded by the end of day ``a``.
    Each line goes to at most ``ceil(7*weeks/step_days)`` report dates, so
    the fan-out is bounded by the window, not by the length of the calendar.
    """
    s = F.to_date(F.lit(start))
    n_dates = F.datediff(F.to_date(F.lit(end)), s) / step_days
    k_lo = F.greatest(F.ceil(_calendar_index(F.date_add(F.col("date"), 1), s, step_days)), F.lit(0))
    k_hi = F.least(
        F.floor(_calendar_index(F.date_add(F.col("date"), 7 * weeks), s, step_days)),
        F.floor(n_dates),
    )
    ks = F.when(k_lo <= k_hi, F.sequence(k_lo.cast("int"), k_hi.cast("int"))).otherwise(
        F.array().cast("array<int>")
    )
    out = typed.select("*", F.explode(ks).alias("_k")).withColumn(
        "as_of", F.date_add(s, F.col("_k") * step_days)
    )
    if visible_only:
        out = out.where(F.to_date("uploaded_at") <= F.col("as_of"))
    return out.drop("_k")


def data_end_by_report_date(
    typed: DataFrame, brands: DataFrame, start: str, end: str, step_days: int = 7, visible_only: bool = True
) -> DataFrame:
    """Latest data date before each report date, per brand, as a running maximum.

    A line first counts at the first report date after its day (and, with
    ``visible_only``, on or after its upload day).  The per-brand maximum of
    each first report date is carried forward over the calendar, a window
    over at most one row per brand and report date.
    """
    s = F.to_date(F.lit(start))
    k_max = F.floor(F.datediff(F.to_date(F.lit(end)), s) / step_days).cast("int")
    first_day = F.date_add(F.col("date"), 1)
    if visible_only:
        first_day = F.greatest(first_day, F.to_date("uploaded_at"))
    k0 = F.greatest(F.ceil(_calendar_index(first_day, s, step_days)).cast("int"), F.lit(0))
    firsts = (
        typed.select("brand", "date", k0.alias("_k"))
        .where(F.col("_k") <= k_max)
        .groupBy("brand", "_k")
        .agg(F.max("date").alias("_max"))
    )
    grid = brands.select("brand").distinct().select(
        "brand", F.explode(F.sequence(F.lit(0), k_max)).alias("_k")
    )
    running = F.max("_max").over(
        Window.partitionBy("brand").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        grid.join(firsts, ["brand", "_k"], "left")
        .withColumn("data_as_of", running)
        .select(
            F.date_add(s, F.col("_k") * step_days).alias("as_of"),
            "brand",
            "data_as_of",
            (F.datediff(F.date_add(s, F.col("_k") * step_days), F.col("data_as_of")) > STALE_DAYS).alias(
                "is_stale"
            ),
        )
        .where(F.col("data_as_of").isNotNull())
    )


SNAPSHOT_COLUMNS = [
    "as_of", "brand", "channel", "metric", "value", "prior_value", "delta_pct", "status",
    "direction", "has_data", "is_focus", "is_watch", "data_as_of", "is_stale",
]


def channel_cards(
    typed: DataFrame,
    config: DataFrame,
    start: str,
    end: str | None = None,
    step_days: int = 7,
    visible_only: bool = True,
) -> DataFrame:
    """One card per configured brand-channel and report date.

    ``typed`` holds every valid export line (all versions).  For each report
    date the latest-upload rule is applied to the lines that date can see,
    then status, highlight, watch and freshness are joined onto the
    configured rows.
    """
    end = end or start
    dates = report_dates(start, end, step_days)
    cfg = config_at(config, dates)
    seen = lines_for_report_dates(typed, start, end, step_days, 2, visible_only)
    daily = latest_rows(seen, ["as_of", "brand", "channel", "date"])
    weekly = weekly_channel_totals(daily)
    wow = week_over_week(primary_metric(weekly, config), cfg)
    status = channel_status(wow, weekly)
    focus = focus_highlight(wow).select("as_of", "brand", F.col("channel").alias("_focus"))
    watch = channel_to_watch(status).select("as_of", "brand", F.col("channel").alias("_watch"))
    fresh = data_end_by_report_date(typed, config, start, end, step_days, visible_only)
    return (
        status.join(focus, ["as_of", "brand"], "left")
        .join(watch, ["as_of", "brand"], "left")
        .join(fresh, ["as_of", "brand"], "left")
        .withColumn("is_focus", F.coalesce(F.col("_focus") == F.col("channel"), F.lit(False)))
        .withColumn("is_watch", F.coalesce(F.col("_watch") == F.col("channel"), F.lit(False)))
        .select(*SNAPSHOT_COLUMNS)
    )


def brand_page(cards: DataFrame) -> DataFrame:
    """The cards of one brand and report date with their week, labels and notices."""
    channel = F.col("channel")
    return cards.select(
        "channel",
        F.date_sub("as_of", 7).alias("week_start"),
        F.date_sub("as_of", 1).alias("week_end"),
        "metric", "value", "prior_value", "delta_pct", "status", "direction", "is_focus", "is_watch",
        F.when(F.col("is_focus"), change_label(channel, F.col("delta_pct"))).alias("focus_label"),
        F.when(~F.col("has_data"), F.concat(F.lit("No data for "), channel, F.lit(" this week"))).alias("notice"),
        "data_as_of",
        F.date_add("data_as_of", REFRESH_DAYS).alias("next_refresh"),
        "is_stale",
    )


def changed_answers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cards whose status, focus or watch mark differs between two versions."""
    key = ["as_of", "brand", "channel"]
    answers = ["status", "delta_pct", "is_focus", "is_watch"]
    before = old.select(*key, *[F.col(c).alias(f"old_{c}") for c in answers])
    after = new.select(*key, *[F.col(c).alias(f"new_{c}") for c in answers])
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in ["status", "is_focus", "is_watch"]]
    pairs = [f"{version}_{c}" for c in answers for version in ("old", "new")]
    return before.join(after, key).where(~(same[0] & same[1] & same[2])).select(*key, *pairs)


def conversion_drivers(weekly: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Split the last week's change in conversions into reach, click rate and conversion rate.

    Conversions are reach x clicks per person reached x conversions per click.
    Each factor's part is its relative change, in logarithms, times the
    logarithmic mean of both weeks' conversions, so the parts add up to the change.
    """
    measures = ["conversions", "impressions", "sends", "clicks"]
    of = lambda measure, week: F.max(F.when(F.col("week") == week, F.col(measure)))
    weeks = weekly.where(F.col("week").isin(-1, -2)).groupBy(*BCA).agg(
        *[of(m, -1).alias(m) for m in measures], *[of(m, -2).alias(f"prior_{m}") for m in measures]
    )
    rows = config_rows.select(*BCA).join(weeks, BCA, "left")
    shown = F.col("impressions").isNotNull() & F.col("prior_impressions").isNotNull()
    reach, prior_reach = (F.when(shown, F.col(f"{p}impressions")).otherwise(F.col(f"{p}sends")) for p in ("", "prior_"))
    rows = rows.select(
        "*", reach.alias("reach"), prior_reach.alias("prior_reach"),
        (F.col("conversions") - F.col("prior_conversions")).alias("change"),
    )
    factors = ["reach", "clicks", "conversions"]
    known = reduce(and_, [F.coalesce(F.col(f"{p}{f}") > 0, F.lit(False)) for f in factors for p in ("", "prior_")])
    grown = {f: F.log(F.col(f) / F.col(f"prior_{f}")) for f in factors}
    mean = F.when(F.col("change") == 0, F.col("conversions").cast("double")).otherwise(F.col("change") / grown["conversions"])
    parts = {
        "reach": grown["reach"],
        "click_rate": grown["clicks"] - grown["reach"],
        "conversion_rate": grown["conversions"] - grown["clicks"],
    }
    rows = rows.select("*", *[F.when(known, mean * part).alias(f"from_{name}") for name, part in parts.items()])
    along = [F.col(f"from_{name}") * F.signum("change") for name in parts]
    main = F.when(F.col("change") == 0, F.lit(None).cast("string"))
    for name, part in zip(parts, along):
        main = main.when(part >= F.greatest(*along), F.lit(name))
    return rows.select(
        "brand", "channel", "conversions", "prior_conversions", "change", *[f"from_{name}" for name in parts],
        main.alias("main_driver"),
    )


# What a quarter counts its weekly cards as, by their status.
CARD_COUNTS = {"on_track": "On track", "watch": "Watch", "underperforming": "Underperforming", "no_data": "No data"}


def quarter_review(daily: DataFrame, cards: DataFrame, config: DataFrame, start: str) -> DataFrame:
    """Each configured channel's metric in the quarter from ``start`` against the one before.

    Ratios are taken from sums over the whole quarter.  ``cards`` are the
    weekly cards of the quarter, counted by status; one without a status is undecided.
    """
    first = F.to_date(F.lit(start))
    quarter = F.when(F.col("date").between(first, F.date_sub(F.add_months(first, 3), 1)), "now").when(
        (F.col("date") >= F.add_months(first, -3)) & (F.col("date") < first), "before"
    )
    key = ["brand", "channel"]
    sums = daily.withColumn("quarter", quarter).where(F.col("quarter").isNotNull()).groupBy(*key, "quarter").agg(
        *[F.sum(m).alias(m) for m in schemas.EXPORT_MEASURES], F.count("*").alias("days")
    )
    metrics = sums.join(config.select(*key, "metric"), key).select(*key, "quarter", "days", metric_value().alias("value"))
    of = lambda name, quarter: F.max(F.when(F.col("quarter") == quarter, F.col(name)))
    both = metrics.groupBy(*key).agg(
        of("value", "now").alias("value"), of("value", "before").alias("prior_value"),
        of("days", "now").alias("days"), of("days", "before").alias("prior_days"),
    )
    counts = cards.groupBy(*key).agg(
        *[F.count_if(F.col("status") == status).alias(name) for name, status in CARD_COUNTS.items()],
        F.count_if(F.col("status").isNull()).alias("undecided"),
    )
    zero = lambda name: F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)
    return config.select(*key, "metric").join(both, key, "left").join(counts, key, "left").select(
        *key, "metric", "value", "prior_value", pct_change(F.col("value"), F.col("prior_value")).alias("delta_pct"),
        *map(zero, ["days", "prior_days", *CARD_COUNTS, "undecided"]),
    )


# Weeks that a level must last, and the price of a shift in units of the usual weekly variance.
LEVEL_WEEKS = 3
SHIFT_PRICE = 3.0
LEVEL_SHIFTS = (
    "brand string, channel string, week int, week_start date, level_before double, level_after double, change_pct double"
)


def level_cuts(values: np.ndarray) -> tuple[int, ...]:
    """Where to cut a series into levels of at least ``LEVEL_WEEKS`` values, at the lowest cost.

    The cost is the squared distance of the values from their level's mean
    plus, for each cut, ``SHIFT_PRICE`` times the variance between neighbours
    times the logarithm of the length.  At equal cost fewer, then earlier cuts win.
    The best cutting of each beginning is found from those of shorter ones.
    """
    n = len(values)
    if n < 2 * LEVEL_WEEKS:
        return ()
    scale = np.abs(values).max() or 1.0
    x = (values - values.mean()) / scale
    price = SHIFT_PRICE * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (-price, -1, ())}
    for end in range(LEVEL_WEEKS, n + 1):
        options = []
        for start in range(0, end - LEVEL_WEEKS + 1):
            if start in best:
                cost, cuts, places = best[start]
                spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
                options.append((cost + price + max(spread, 0.0), cuts + 1, (*places, start) if start else ()))
        least = min(options)[0]
        best[end] = min((o for o in options if o[0] <= least + 1e-12 * n), key=lambda o: o[1:])
    return best[n][2]


def channel_level_shifts(metrics: DataFrame) -> DataFrame:
    """The weeks in which the level of a channel's metric changed for good.

    A channel's series has one value a week, so one task takes it whole.
    """

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week")
        values = series["value"].to_numpy(float)
        cuts = level_cuts(values)
        borders = [0, *cuts, len(values)]
        levels = [values[a:b].mean() for a, b in zip(borders, borders[1:])] if cuts else []
        at = series.iloc[list(cuts)]
        out = at[["brand", "channel", "week", "week_start"]].copy()
        out["level_before"], out["level_after"] = levels[:-1], levels[1:]
        out["change_pct"] = [(b - a) / a * 100 if a else None for a, b in zip(levels, levels[1:])]
        return out

    weeks = metrics.where(F.col("value").isNotNull()).select(
        "brand", "channel", F.col("week").cast("int").alias("week"),
        F.date_add(F.col("as_of"), F.col("week") * 7).alias("week_start"), "value",
    )
    return weeks.groupBy("brand", "channel").applyInPandas(shifts, LEVEL_SHIFTS)
