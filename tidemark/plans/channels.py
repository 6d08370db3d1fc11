"""Channel analytics jobs: raw export lines to weekly metrics, statuses and cards.

Every job reads ``export_lines`` (and ``brand_channels`` where it needs the
configuration) with explicit schemas, applies the same parsing and
latest-upload rule, and reports as of a report date (default 2025-12-29).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import config as cfgmod
from tidemark.operators import channels as C
from tidemark.operators import exports as E
from tidemark.sources import store
from tidemark.sources.tables import read_table

DEFAULT_AS_OF = "2025-12-29"
DEFAULT_BRAND = "Mapleleaf"
BACKFILL_START = "2025-07-14"
BACKFILL_END = "2025-12-29"


def _lines(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """The export lines, or those of one brand, whose name starts their path."""
    cfgmod.use_utc(spark)
    lines = read_table(spark, root, "export_lines")
    return lines if brand is None else lines.where(F.col("file_path").startswith(f"{brand}/"))


def _typed(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    return E.typed_lines(E.split_lines(_lines(spark, root, brand)))


def _daily(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    return E.latest_rows(_typed(spark, root, brand))


def _config(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    channels = read_table(spark, root, "brand_channels")
    return channels if brand is None else channels.where(F.col("brand") == brand)


def accepted_lines(
    spark: SparkSession, root: str, quarantine_path: str | None = None, brand: str | None = None
) -> DataFrame:
    """Set invalid export lines aside in a quarantine table; returns the valid ones, typed.

    Lines are split once and written to the shared scratch folder, from where
    both the quarantine and any number of later steps read them.
    """
    checked = E.checked_lines(E.split_lines(_lines(spark, root, brand)))
    path = cfgmod.scratch_path(spark, "export-lines")
    checked.write.partitionBy("valid").parquet(path)
    staged = spark.read.schema(checked.schema).parquet(path)
    store.append(
        spark,
        E.export_rejects(staged.where(~F.col("valid"))),
        quarantine_path or cfgmod.output_path(spark, "export_rejects"),
    )
    return staged.where("valid").select(*E.TYPED_COLUMNS)


class _Report:
    """The shared inputs of one report date, built lazily from the tables."""

    def __init__(self, spark: SparkSession, root: str, as_of: str, brand: str | None = None):
        self.as_of = as_of
        self.daily = C.at_report_date(_daily(spark, root, brand), as_of)
        self.config = _config(spark, root, brand)
        self.config_rows = C.config_at(self.config, C.report_dates(as_of))
        self.weekly = C.weekly_channel_totals(self.daily)
        self.metrics = C.primary_metric(self.weekly, self.config)
        self.wow = C.week_over_week(self.metrics, self.config_rows)
        self.status = C.channel_status(self.wow, self.weekly)


def parse_channel_exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily rows per brand, channel and date, latest upload kept; invalid lines are quarantined."""
    return E.latest_rows(accepted_lines(spark, root))


def export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every data line that fails validation, with the reason."""
    return E.export_rejects(E.split_lines(_lines(spark, root)))


def export_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Days whose figures differ between valid uploads."""
    return E.export_restatements(_typed(spark, root))


def late_uploads(spark: SparkSession, root: str) -> DataFrame:
    """File versions uploaded after the day their name promises."""
    cfgmod.use_utc(spark)
    return E.late_uploads(read_table(spark, root, "export_lines"))


def weekly_channel_totals(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Measure sums per brand, channel and week counted back from ``as_of``."""
    return _Report(spark, root, as_of, brand).weekly.drop("as_of")


def primary_metric(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Each configured brand-channel's primary metric per week."""
    return _Report(spark, root, as_of, brand).metrics.drop("as_of")


def week_over_week(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Last week's primary metric against the week before."""
    r = _Report(spark, root, as_of, brand)
    return r.wow.select("brand", "channel", "metric", "value", "prior_value", "delta_pct")


def channel_status(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """On track, Watch, Underperforming or No data per configured brand-channel."""
    return _Report(spark, root, as_of, brand).status.select(
        "brand", "channel", "metric", "value", "prior_value", "delta_pct",
        "adjusted_delta_pct", "status", "direction",
    )


def focus_highlight(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Per brand, the channel that moved most last week, with a label."""
    return C.focus_highlight(_Report(spark, root, as_of, brand).wow).drop("as_of")


def channel_to_watch(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Per brand, at most one channel that worsened sharply."""
    return C.channel_to_watch(_Report(spark, root, as_of, brand).status).drop("as_of")


def missing_channels(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Configured channels with no data last week, said explicitly."""
    r = _Report(spark, root, as_of, brand)
    return C.missing_channels(r.daily, r.config_rows).drop("as_of")


def data_freshness(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Per brand: data end, last upload, next refresh and staleness."""
    r = _Report(spark, root, as_of, brand)
    lines = _lines(spark, root, brand).select(
        E.path_parts()[0], "uploaded_at", F.to_date(F.lit(as_of)).alias("as_of")
    )
    return C.data_freshness(r.daily, lines).drop("as_of")


def four_week_trend(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Weeks -4..-1 against their trailing four-week mean."""
    return C.four_week_trend(_Report(spark, root, as_of, brand).metrics).drop("as_of")


def normalised_mover(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Per brand, the largest last move relative to the channel's own volatility."""
    r = _Report(spark, root, as_of, brand)
    return C.normalised_mover(r.metrics, r.config_rows).drop("as_of")


def channel_health(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Last week above, at or below the recent norm."""
    r = _Report(spark, root, as_of, brand)
    return C.channel_health(r.metrics, r.config_rows).drop("as_of")


def channel_level_shifts(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """The weeks in which a channel's usual level changed for good."""
    return C.channel_level_shifts(_Report(spark, root, as_of, brand).metrics)


def conversion_change_drivers(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Why each channel's conversions rose or fell last week."""
    report = _Report(spark, root, as_of, brand)
    return C.conversion_drivers(report.weekly, report.config_rows)


def drop_alerts(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Configured channels that fell past the brand's own alert threshold."""
    r = _Report(spark, root, as_of, brand)
    return C.drop_alerts(r.status, r.config_rows).drop("as_of")


def brand_comparison(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, brand: str | None = None
) -> DataFrame:
    """Brands side by side per channel."""
    return C.brand_comparison(_Report(spark, root, as_of, brand).status).drop("as_of")


def channel_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose primary metric falls outside the channel's trailing 28-day range."""
    return C.channel_anomalies(_daily(spark, root), _config(spark, root))


def brand_directory(spark: SparkSession, root: str) -> DataFrame:
    """Brands with configured and exporting channels and their data span."""
    return C.brand_directory(read_table(spark, root, "brands"), _config(spark, root), _daily(spark, root))


# ----------------------------------------------------------------------------
# Cards written per report date and brand.

CARD_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("brand", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("prior_value", T.DoubleType()),
        T.StructField("delta_pct", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("has_data", T.BooleanType()),
        T.StructField("is_focus", T.BooleanType()),
        T.StructField("is_watch", T.BooleanType()),
        T.StructField("data_as_of", T.DateType()),
        T.StructField("is_stale", T.BooleanType()),
    ]
)


def write_cards(spark: SparkSession, cards: DataFrame, path: str) -> None:
    """Write cards partitioned by report date and brand, keeping other dates.

    Dynamic partition overwrite replaces only the (as_of, brand) folders
    present in ``cards``, so earlier report dates stay as history and
    re-running one date replaces just that date.
    """
    # Cards are a few rows per (as_of, brand); spreading the groups over all
    # cores keeps many small folders from being written by a single task.
    cores = spark.sparkContext.defaultParallelism
    (
        cards.select(*C.SNAPSHOT_COLUMNS)
        .repartition(cores, "as_of", "brand")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of", "brand")
        .parquet(path)
    )


def read_cards(spark: SparkSession, path: str) -> DataFrame:
    """The cards at ``path``.

    There is a folder for each report date and brand.  They are listed by a few
    tasks that take many folders each; Spark's default is a task for each folder.
    """
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    with cfgmod.settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}):
        cards = spark.read.schema(CARD_SCHEMA).parquet(path)
    return cards.select(*C.SNAPSHOT_COLUMNS)


def channel_weekly_snapshot(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, path: str | None = None
) -> DataFrame:
    """The weekly channel job: cards for one report date, written per date and brand.

    Every upload counts, as in the single-date reports.  Returns the cards
    of ``as_of`` read back from ``path`` (a new warehouse folder by default).
    """
    path = path or cfgmod.output_path(spark, "channel_cards")
    cards = C.channel_cards(accepted_lines(spark, root), _config(spark, root), as_of, visible_only=False)
    write_cards(spark, cards, path)
    return read_cards(spark, path).where(F.col("as_of") == F.to_date(F.lit(as_of)))


def snapshot_backfill(
    spark: SparkSession,
    root: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    path: str | None = None,
) -> DataFrame:
    """Cards for every Monday from ``start`` to ``end``, each seeing only lines
    uploaded by the end of its own day, computed in one job and written per
    date and brand.

    Returns all cards at ``path``.  If it is new, these are the cards just
    computed, and they are read from the few files they were staged in: opening
    a file for each date and brand again takes longer than computing them.
    """
    path = path or cfgmod.output_path(spark, "channel_cards")
    new = not store.path_exists(spark, path)
    cards = C.channel_cards(accepted_lines(spark, root), _config(spark, root), start, end)
    staged, folder = store.stage(spark, cards, "cards")
    cfgmod.delete_at_exit(spark, folder)
    write_cards(spark, staged, path)
    return staged if new else read_cards(spark, path)


def quarter_review(spark: SparkSession, root: str, start: str = "2025-10-01") -> DataFrame:
    """How each channel did in the quarter from ``start``, against the one before and by its weekly cards."""
    first = date.fromisoformat(start)
    monday = first + timedelta(days=-first.weekday() % 7)
    last = (first.replace(day=1) + timedelta(days=95)).replace(day=1) - timedelta(days=1)
    lines, channels = accepted_lines(spark, root), _config(spark, root)
    cards = C.channel_cards(lines, channels, monday.isoformat(), last.isoformat())
    return C.quarter_review(E.latest_rows(lines), cards, channels, start)


def brand_dashboard(
    spark: SparkSession, root: str, brand: str = DEFAULT_BRAND, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The weekly page of one brand: a card per channel, marks, notices and data freshness.

    Only this brand's export lines are read.  An unknown brand has no rows.
    """
    lines = accepted_lines(spark, root, brand=brand)
    return C.brand_page(C.channel_cards(lines, _config(spark, root, brand), as_of, visible_only=False))


def changed_answers(
    spark: SparkSession, root: str, start: str = BACKFILL_START, end: str = BACKFILL_END
) -> DataFrame:
    """Past cards whose answer would differ today, because data came late or was restated."""
    lines, channels = accepted_lines(spark, root), _config(spark, root)
    seen_then = C.channel_cards(lines, channels, start, end, visible_only=True)
    seen_now = C.channel_cards(lines, channels, start, end, visible_only=False)
    return C.changed_answers(seen_then, seen_now)
