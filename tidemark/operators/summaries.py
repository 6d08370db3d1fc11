"""Small stored summaries of the observation store that later questions are answered from.

A summary holds parts that can be added up: exact totals and counts per city
and day.  A load then replaces the parts of the days it touches, and no
question reads the stored hours again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import mean_of_totals, stored_total, sum_of_totals
from tidemark.sources.store import HOUR_DAY

TOTAL = "struct<exact: decimal(38,18), plain: double, n: bigint>"
DAILY_PARTS = (
    f"city string, date string, temperature {TOTAL}, min_temp_c double, max_temp_c double, rain {TOTAL}, "
    f"rainy_hours bigint, hours bigint, {HOUR_DAY} string"
)


def daily_parts(observations: DataFrame) -> DataFrame:
    """Totals per city, ``date`` and day of the hour, over rows that hold each city and hour once.

    A stored ``date`` may disagree with its hour; the day of the hour tells
    which parts a load replaces.
    """
    return observations.groupBy("city", "date", HOUR_DAY).agg(
        stored_total(F.col("temperature_c")).alias("temperature"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        stored_total(F.col("precipitation_mm")).alias("rain"),
        F.count_if("is_raining").alias("rainy_hours"),
        F.count("*").alias("hours"),
    )


def read_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """The daily summary per city and date from the parts stored at ``path``."""
    return spark.read.schema(DAILY_PARTS).parquet(path).groupBy("city", "date").agg(
        mean_of_totals(F.col("temperature"), 1).alias("avg_temp_c"),
        F.round(F.min("min_temp_c"), 1).alias("min_temp_c"),
        F.round(F.max("max_temp_c"), 1).alias("max_temp_c"),
        sum_of_totals(F.col("rain"), 1).alias("total_rain_mm"),
        F.sum("rainy_hours").alias("rainy_hours"),
        F.sum("hours").alias("hours"),
    )


# Size of the percentile sketches: ranks are off by about a quarter of a percent.
RANK_SIZE = 1000
# Size of the distinct-hours sketches, as a power of two: counts are off by about one percent.
HOURS_SIZE = 14


def temperature_sketches(observations: DataFrame) -> DataFrame:
    """Per city and date: the number of temperatures, and sketches of their spread and of the hours stored.

    Sketches of several days can be merged, and no row of the store is needed for it.
    """
    temperature = F.when(~F.isnan("temperature_c"), F.col("temperature_c"))
    return observations.groupBy("city", "date").agg(
        F.count(temperature).alias("n_values"),
        F.kll_sketch_agg_double(temperature, F.lit(RANK_SIZE)).alias("temperatures"),
        F.hll_sketch_agg(F.unix_micros("timestamp"), F.lit(HOURS_SIZE)).alias("hours"),
    )


def temperature_by_period(sketches: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """Per period and city: percentiles of temperature and about how many hours are stored.

    ``periods`` are pairs of dates, ends included, and may overlap.  Each
    sketch is handed to the periods that hold its date and merged there, first
    inside each task.  A city without any temperature in a period has no row.
    """
    within = [
        F.when(F.col("date").between(start, end), F.struct(F.lit(start).alias("start_date"), F.lit(end).alias("end_date")))
        for start, end in periods
    ]
    merged = (
        sketches.select("*", F.explode(F.array_compact(F.array(*within))).alias("period"))
        .groupBy("period.start_date", "period.end_date", "city")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.kll_merge_agg_double("temperatures", F.lit(RANK_SIZE)).alias("temperatures"),
            F.hll_sketch_estimate(F.hll_union_agg("hours")).alias("approx_hours"),
        )
        .where("n_values > 0")
    )
    shares = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return merged.select(
        "start_date", "end_date", "city", "n_values",
        *[F.kll_sketch_get_quantile_double("temperatures", F.lit(q)).alias(name) for name, q in shares.items()],
        "approx_hours",
    )
