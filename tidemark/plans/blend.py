"""Weather against campaigns: each brand's daily figures beside the weather
in its home city.

Both sides are reduced to one row per (place, day) before they meet, so the
join is between two small daily tables rather than between raw lines and
hourly rows.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import config
from tidemark.operators import history as H
from tidemark.plans.channels import _daily
from tidemark.sources.tables import read_table

MIN_FIT_DAYS = 3


def brand_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend and conversions per brand, joined to its home city's rain.

    Uses the days where the brand (with a home city) has figures and its
    home city has at least one stored hour; ``rain_mm`` is that day's
    total (0 when every hour's value is missing).
    """
    config.use_utc(spark)
    figures = _daily(spark, root).groupBy("brand", "date").agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )
    homes = read_table(spark, root, "brands").where(F.col("home_city").isNotNull()).select(
        "brand", "home_city"
    )
    # Only these cities' hours are asked for, so the others need no deduplication.
    stored = read_table(spark, root, "hourly_weather").join(homes.select(F.col("home_city").alias("city")), "city", "left_semi")
    weather = (
        H.dedupe_observations(stored)
        .groupBy("city", "date")
        .agg(F.coalesce(F.sum("precipitation_mm"), F.lit(0.0)).alias("rain_mm"))
        .select(F.col("city").alias("home_city"), F.to_date("date").alias("date"), "rain_mm")
    )
    return figures.join(homes, "brand", "inner").join(weather, ["home_city", "date"], "inner")


def weather_vs_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: days, mean spend and mean conversions on rainy and on dry days."""
    days = brand_days(spark, root)
    return days.groupBy("brand", (F.col("rain_mm") > 0).alias("rainy")).agg(
        F.count("*").alias("days"),
        F.avg(F.col("spend").cast("double")).alias("avg_spend"),
        F.avg(F.col("conversions").cast("double")).alias("avg_conversions"),
    )


def weather_conversion_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: least-squares line of daily conversions on daily home-city rain.

    Built from mergeable moments (covariance, variances, correlation), so
    each task folds its own days before the per-brand merge.
    """
    days = brand_days(spark, root).where(F.col("conversions").isNotNull())
    x, y = F.col("rain_mm"), F.col("conversions").cast("double")
    fit = days.groupBy("brand").agg(
        F.count("*").alias("n_days"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
        F.covar_samp(x, y).alias("_cxy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, F.pow(F.col("_cxy"), 2) / (F.col("_vx") * F.col("_vy")))
    return fit.where((F.col("n_days") >= MIN_FIT_DAYS) & (F.col("_vx") > 0)).select(
        "brand",
        "n_days",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
    )


# Days of each kind that a brand needs, and how often its days are drawn anew.
MIN_KIND_DAYS = 3
REPLICATES = 4000
RAIN_EFFECT = "brand string, rainy_days long, dry_days long, difference double, low double, high double"


def poisson_weights(seeds: np.ndarray, replicates: int = REPLICATES) -> np.ndarray:
    """A Poisson weight with mean 1 for each seed and replicate, the same for a seed wherever it is drawn."""
    steps = np.cumsum([np.exp(-1.0) / factorial(k) for k in range(12)])
    uniform = np.stack([np.random.default_rng(int(seed) & (2**64 - 1)).random(replicates) for seed in seeds])
    return np.searchsorted(steps, uniform)


def _brand_effect(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values(["date", "conversions"])
    rainy, conversions = days["rainy"].to_numpy(bool), days["conversions"].to_numpy(float)
    if min(rainy.sum(), (~rainy).sum()) < MIN_KIND_DAYS:
        return pd.DataFrame([], columns=[c.split()[0] for c in RAIN_EFFECT.split(", ")])
    weights = poisson_weights(days["seed"].to_numpy())
    with np.errstate(invalid="ignore"):
        wet, dry = ((conversions[kind] @ weights[kind]) / weights[kind].sum(axis=0) for kind in (rainy, ~rainy))
    low, high = np.nanpercentile(wet - dry, [2.5, 97.5])
    return pd.DataFrame([{
        "brand": days["brand"].iloc[0], "rainy_days": rainy.sum(), "dry_days": (~rainy).sum(),
        "difference": conversions[rainy].mean() - conversions[~rainy].mean(), "low": low, "high": high,
    }])


def rain_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: how many more conversions rainy days bring than dry ones, with a 95% interval.

    The interval comes from a bootstrap in which each day has a Poisson weight
    drawn from a seed of its own, so neither partitions nor other brands change
    it.  A brand has one row per day, so one task takes it whole.
    """
    days = brand_days(spark, root).where(F.col("conversions").isNotNull()).select(
        "brand", "date", (F.col("rain_mm") > 0).alias("rainy"), F.col("conversions").cast("double").alias("conversions"),
        F.xxhash64("brand", "date").alias("seed"),
    )
    return days.groupBy("brand").applyInPandas(_brand_effect, RAIN_EFFECT)
