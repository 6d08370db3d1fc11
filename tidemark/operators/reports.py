"""Reports over the hourly observation store.

Each report is a grouped aggregate with partial (map-side) aggregation, so a
city holding a large share of the rows is combined inside every task before
anything is shuffled.  Means, sums and shares are rounded exactly (see
``tidemark.functions.numbers``), so results do not depend on how Spark
splits the work.  Reports that are shown in an order return sorted frames;
the sort runs on the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import exact_mean, exact_sum, rounded_share_pct

# Report date used when none is given.
DEFAULT_AS_OF = "2025-12-31"
# The recent window: dates on or after as_of minus this many days (eight days in all).
RECENT_DAYS = 7
# Number of city-days the wettest-days report keeps.
WETTEST_TOP = 10
# Percentiles of the temperature distribution report.
PERCENTILES = [0.1, 0.5, 0.9]
# Accuracy of the percentile sketch: rank error at most about 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-hours sketch.
DISTINCT_RSD = 0.01


def _daily_measures():
    return [
        exact_mean(F.col("temperature_c"), 1).alias("avg_temp_c"),
        F.round(F.min("temperature_c"), 1).alias("min_temp_c"),
        F.round(F.max("temperature_c"), 1).alias("max_temp_c"),
        exact_sum(F.col("precipitation_mm"), 1).alias("total_rain_mm"),
        F.count_if(F.col("is_raining")).cast("bigint").alias("rainy_hours"),
    ]


def daily_summary(obs: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    """Per city and date, over dates on or after ``as_of - days`` (text comparison).

    The cutoff is a constant string, so it reaches the Parquet scan as a
    pushed filter (and prunes ``date`` partitions of a partitioned store).
    """
    cutoff = F.date_format(F.date_sub(F.to_date(F.lit(as_of)), days), "yyyy-MM-dd")
    return (
        obs.where(F.col("date") >= cutoff)
        .groupBy("city", "date")
        .agg(*_daily_measures())
        .orderBy(F.col("city").asc(), F.col("date").desc())
    )


def hourly_profile(obs: DataFrame) -> DataFrame:
    """Per city and UTC hour of day: mean temperature and mean feels-like delta."""
    return (
        obs.groupBy("city", "hour_of_day")
        .agg(
            exact_mean(F.col("temperature_c"), 1).alias("avg_temp_c"),
            exact_mean(F.col("thermal_discomfort_delta"), 2).alias("avg_feels_like_delta"),
        )
        .orderBy("city", "hour_of_day")
    )


def wind_distribution(obs: DataFrame) -> DataFrame:
    """Hours per city and wind category, and their share of the city's hours.

    The city total is a window over the already-aggregated counts (a few
    rows per city), not a second pass over the store.
    """
    counts = obs.groupBy("city", "wind_category").agg(F.count("*").alias("hour_count"))
    total = F.sum("hour_count").over(Window.partitionBy("city"))
    return counts.select(
        "city",
        "wind_category",
        "hour_count",
        rounded_share_pct(F.col("hour_count"), total, 1).alias("pct_of_hours"),
    ).orderBy(F.col("city"), F.col("hour_count").desc(), F.col("wind_category"))


def wettest_days(obs: DataFrame, top: int = WETTEST_TOP) -> DataFrame:
    """The ``top`` city-days by total rain (rounded to 2 decimals, above zero).

    Planned as a top-k (TakeOrderedAndProject): each task keeps its own
    best ``top`` rows, so nothing is globally sorted.
    """
    return (
        obs.groupBy("city", "date")
        .agg(
            exact_sum(F.col("precipitation_mm"), 2).alias("total_rain_mm"),
            F.count_if(F.col("is_raining")).cast("bigint").alias("rainy_hours_count"),
        )
        .where(F.col("total_rain_mm") > 0)
        .orderBy(F.col("total_rain_mm").desc(), F.col("city"), F.col("date"))
        .limit(top)
    )


def condition_counts(obs: DataFrame) -> DataFrame:
    """Hours per city and weather description (every group)."""
    return (
        obs.groupBy("city", "weather_description")
        .agg(F.count("*").alias("hour_count"))
        .orderBy(F.col("city"), F.col("hour_count").desc(), F.col("weather_description"))
    )


def most_common_condition(obs: DataFrame) -> DataFrame:
    """Per city, the most frequent description (ties to the smallest) and its share."""
    counts = obs.groupBy("city", "weather_description").agg(F.count("*").alias("n"))
    best = counts.groupBy("city").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("weather_description").alias("d"))).alias(
            "best"
        ),
        F.sum("n").alias("total"),
    )
    hour_count = -F.col("best.neg")
    return best.select(
        "city",
        F.col("best.d").alias("weather_description"),
        hour_count.cast("bigint").alias("hour_count"),
        rounded_share_pct(hour_count, F.col("total"), 1).alias("share_pct"),
    ).orderBy("city")


def temperature_percentiles_approx(
    obs: DataFrame,
    percentiles: list[float] = PERCENTILES,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Approximate temperature percentiles per city, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per city in every task and
    merges the summaries, so its memory does not grow with the city's rows.
    """
    t = F.col("temperature_c")
    agg = obs.where(t.isNotNull()).groupBy("city").agg(
        F.count(t).alias("n_values"),
        F.percentile_approx(t, percentiles, accuracy).alias("p"),
    )
    names = [f"p{int(round(q * 100))}" for q in percentiles]
    return agg.select(
        "city", "n_values", *[F.col("p")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_city_hours(obs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct hours per city (HyperLogLog; repeats do not count)."""
    return obs.groupBy("city").agg(
        F.approx_count_distinct("timestamp", rsd).cast("bigint").alias("approx_distinct_hours")
    )


def unknown_weather_codes(obs: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Stored codes without a label (the -1 marker included) and their spread."""
    labelled = weather_codes.select("weather_code")
    return (
        obs.select("weather_code", "city", "date")
        .join(labelled, "weather_code", "left_anti")
        .groupBy("weather_code")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("city").alias("cities"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def weather_freshness(obs: DataFrame, locations: DataFrame, as_of: str = DEFAULT_AS_OF, stale_hours: int = 24) -> DataFrame:
    """Per known location: latest stored hour, hours behind ``as_of`` 23:00 UTC, staleness."""
    latest = obs.groupBy("city").agg(F.max("timestamp").alias("last_ts"))
    last_hour = F.to_timestamp(F.lit(f"{as_of} 23:00:00"))
    behind = (F.unix_seconds(last_hour) - F.unix_seconds(F.col("last_ts"))) / 3600
    return (
        locations.select("city")
        .join(latest, "city", "left")
        .select(
            "city",
            "last_ts",
            F.floor(behind).cast("bigint").alias("hours_behind"),
        )
        .withColumn(
            "is_stale", F.col("last_ts").isNull() | (F.col("hours_behind") > stale_hours)
        )
    )
