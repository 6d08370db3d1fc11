"""Report jobs over the stored hourly observation table.

Each job reads ``hourly_weather`` with its explicit schema and returns one
report.  The ``*_SQL`` constants state the same reports in DuckDB's dialect
over views named like the tables; the tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import config
from tidemark.operators import history as H
from tidemark.operators import reports as R
from tidemark.operators import summaries as M
from tidemark.sources import store
from tidemark.sources.tables import read_table


def _store(spark: SparkSession, root: str) -> DataFrame:
    config.use_utc(spark)
    return read_table(spark, root, "hourly_weather")


def daily_summary(spark: SparkSession, root: str, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Per city and day over the eight days up to ``as_of`` (and any later day)."""
    return R.daily_summary(_store(spark, root), as_of)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per city and UTC hour: mean temperature and mean feels-like delta."""
    return R.hourly_profile(_store(spark, root))


def wind_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per city: hours in each wind category and their share."""
    return R.wind_distribution(_store(spark, root))


def wettest_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten wettest city-days."""
    return R.wettest_days(_store(spark, root))


def condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hours per city and weather description."""
    return R.condition_counts(_store(spark, root))


def most_common_condition(spark: SparkSession, root: str) -> DataFrame:
    """Per city, its most frequent weather description and share."""
    return R.most_common_condition(_store(spark, root))


def temperature_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per city."""
    return R.temperature_percentiles_approx(_store(spark, root))


def approx_city_hours(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stored hours per city."""
    return R.approx_city_hours(_store(spark, root))


def unknown_weather_codes(spark: SparkSession, root: str) -> DataFrame:
    """Stored codes with no label and how widespread they are."""
    return R.unknown_weather_codes(_store(spark, root), read_table(spark, root, "weather_codes"))


def weather_freshness(spark: SparkSession, root: str, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Per known location: how current its stored weather is."""
    return R.weather_freshness(_store(spark, root), read_table(spark, root, "locations"), as_of)


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """The store reduced to one row per city and hour, latest load first."""
    return H.dedupe_observations(_store(spark, root))


def daily_summary_deduped(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-city summary over all dates after deduplication."""
    return H.daily_summary_deduped(_store(spark, root))


def rain_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Continuous rain spells per city."""
    return H.rain_episodes(_store(spark, root))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of missing hours in each city's stored series."""
    return H.coverage_gaps(_store(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Load days with their row counts, empty days flagged."""
    return H.load_audit(_store(spark, root))


def stored_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per city: how much the store repeats and contradicts itself."""
    return H.stored_table_audit(_store(spark, root))


def revised_observations(spark: SparkSession, root: str) -> DataFrame:
    """City-hours whose temperature was restated by a later load."""
    return H.revised_observations(_store(spark, root))


def monthly_city_climate(spark: SparkSession, root: str) -> DataFrame:
    """Per city and month: temperatures, rain and rainy share, after deduplication."""
    return H.monthly_city_climate(_store(spark, root))


DEFAULT_PERIODS = [("2025-07-01", "2025-12-31"), ("2025-10-01", "2025-12-31"), ("2025-12-25", "2025-12-31")]


def temperature_by_period(
    spark: SparkSession, root: str, periods: list[tuple[str, str]] = DEFAULT_PERIODS, sketches_path: str | None = None
) -> DataFrame:
    """Percentiles of temperature and hours stored, per city and period of dates.

    The store is summarised once, at ``sketches_path``; a later call with the
    same path answers other periods from there.
    """
    path = sketches_path or config.output_path(spark, "temperature_sketches")
    if not store.is_complete_table(spark, path):
        M.temperature_sketches(_store(spark, root)).write.parquet(path)
    return M.temperature_by_period(spark.read.parquet(path), periods)


# ----------------------------------------------------------------------------
# The same reports in DuckDB SQL.  Rounding half away from zero "as if exact"
# is written with integer arithmetic on values scaled to hundredths.

_EXACT_MEAN_1 = """CASE WHEN count({x}) > 0 THEN
    sign(sum(round({x} * 100)::HUGEINT)) * ((2 * abs(sum(round({x} * 100)::HUGEINT)) * 10 + 100 * count({x})) // (200 * count({x}))) / 10.0 END"""
_EXACT_MEAN_2 = """CASE WHEN count({x}) > 0 THEN
    sign(sum(round({x} * 100)::HUGEINT)) * ((2 * abs(sum(round({x} * 100)::HUGEINT)) * 100 + 100 * count({x})) // (200 * count({x}))) / 100.0 END"""
_SUM_1 = "round(sum({x}::DECIMAL(38,2)), 1)::DOUBLE"
_SUM_2 = "sum({x}::DECIMAL(38,2))::DOUBLE"

DAILY_SUMMARY_SQL = f"""
SELECT city, date,
       {_EXACT_MEAN_1.format(x='temperature_c')} AS avg_temp_c,
       round(min(temperature_c), 1) AS min_temp_c,
       round(max(temperature_c), 1) AS max_temp_c,
       {_SUM_1.format(x='precipitation_mm')} AS total_rain_mm,
       count_if(is_raining)::BIGINT AS rainy_hours
FROM hourly_weather
WHERE date >= strftime(DATE '2025-12-31' - INTERVAL 7 DAY, '%Y-%m-%d')
GROUP BY city, date
"""

HOURLY_PROFILE_SQL = f"""
SELECT city, hour_of_day,
       {_EXACT_MEAN_1.format(x='temperature_c')} AS avg_temp_c,
       {_EXACT_MEAN_2.format(x='thermal_discomfort_delta')} AS avg_feels_like_delta
FROM hourly_weather GROUP BY city, hour_of_day
"""

WIND_DISTRIBUTION_SQL = """
SELECT city, wind_category, count(*)::BIGINT AS hour_count,
       ((2000 * count(*) + sum(count(*)) OVER (PARTITION BY city))
         // (2 * sum(count(*)) OVER (PARTITION BY city))) / 10.0 AS pct_of_hours
FROM hourly_weather GROUP BY city, wind_category
"""

WETTEST_DAYS_SQL = f"""
SELECT city, date, {_SUM_2.format(x='precipitation_mm')} AS total_rain_mm,
       count_if(is_raining)::BIGINT AS rainy_hours_count
FROM hourly_weather GROUP BY city, date
HAVING sum(precipitation_mm::DECIMAL(38,2)) > 0
ORDER BY total_rain_mm DESC, city, date LIMIT 10
"""

CONDITION_COUNTS_SQL = """
SELECT city, weather_description, count(*)::BIGINT AS hour_count
FROM hourly_weather GROUP BY city, weather_description
"""

MOST_COMMON_CONDITION_SQL = """
WITH c AS (SELECT city, weather_description, count(*) AS n FROM hourly_weather GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, weather_description) AS rk,
                  sum(n) OVER (PARTITION BY city) AS total FROM c)
SELECT city, weather_description, n::BIGINT AS hour_count,
       ((2000 * n + total) // (2 * total)) / 10.0 AS share_pct
FROM r WHERE rk = 1
"""

UNKNOWN_WEATHER_CODES_SQL = """
SELECT weather_code, count(*)::BIGINT AS rows, count(DISTINCT city)::BIGINT AS cities,
       min(date) AS first_date, max(date) AS last_date
FROM hourly_weather WHERE weather_code NOT IN (SELECT weather_code FROM weather_codes)
GROUP BY weather_code
"""

WEATHER_FRESHNESS_SQL = """
WITH last AS (SELECT city, max(timestamp) AS last_ts FROM hourly_weather GROUP BY city)
SELECT l.city, last.last_ts,
       floor(epoch(TIMESTAMPTZ '2025-12-31 23:00:00+00' - last.last_ts) / 3600)::BIGINT AS hours_behind,
       last.last_ts IS NULL OR epoch(TIMESTAMPTZ '2025-12-31 23:00:00+00' - last.last_ts) / 3600 > 24 AS is_stale
FROM locations l LEFT JOIN last USING (city)
"""

DEDUPE_OBSERVATIONS_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY city, timestamp ORDER BY pipeline_run_date DESC,
      latitude NULLS FIRST, longitude NULLS FIRST, temperature_c NULLS FIRST, feels_like_c NULLS FIRST,
      humidity_pct NULLS FIRST, precipitation_mm NULLS FIRST, windspeed_kmh NULLS FIRST,
      weather_code NULLS FIRST, weather_description NULLS FIRST, thermal_discomfort_delta NULLS FIRST,
      hour_of_day NULLS FIRST, date NULLS FIRST, is_raining NULLS FIRST, wind_category NULLS FIRST) AS rk
  FROM hourly_weather) WHERE rk = 1
"""

DAILY_SUMMARY_DEDUPED_SQL = f"""
WITH d AS ({DEDUPE_OBSERVATIONS_SQL})
SELECT city, date,
       {_EXACT_MEAN_1.format(x='temperature_c')} AS avg_temp_c,
       round(min(temperature_c), 1) AS min_temp_c,
       round(max(temperature_c), 1) AS max_temp_c,
       {_SUM_1.format(x='precipitation_mm')} AS total_rain_mm,
       count_if(is_raining)::BIGINT AS rainy_hours,
       count(*)::BIGINT AS hours
FROM d GROUP BY city, date
"""

RAIN_EPISODES_SQL = f"""
WITH d AS ({DEDUPE_OBSERVATIONS_SQL}),
     r AS (SELECT city, timestamp, precipitation_mm,
                  epoch(timestamp)::BIGINT // 3600 - row_number() OVER (PARTITION BY city ORDER BY timestamp) AS island
           FROM d WHERE is_raining)
SELECT city, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*)::BIGINT AS hours,
       {_SUM_1.format(x='precipitation_mm')} AS total_rain_mm
FROM r GROUP BY city, island
"""

COVERAGE_GAPS_SQL = """
WITH h AS (SELECT DISTINCT city, timestamp FROM hourly_weather),
     s AS (SELECT city, timestamp, lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp) AS prev FROM h)
SELECT city, prev + INTERVAL 1 HOUR AS gap_start, timestamp - INTERVAL 1 HOUR AS gap_end,
       (epoch(timestamp - prev)::BIGINT // 3600 - 1)::BIGINT AS missing_hours
FROM s WHERE prev IS NOT NULL AND epoch(timestamp - prev) > 3600
"""

LOAD_AUDIT_SQL = """
WITH c AS (SELECT pipeline_run_date AS run_date, count(*) AS n FROM hourly_weather GROUP BY 1),
     days AS (SELECT strftime(d, '%Y-%m-%d') AS run_date FROM (
         SELECT unnest(generate_series(min(run_date)::DATE, max(run_date)::DATE, INTERVAL 1 DAY)) AS d FROM c))
SELECT days.run_date, coalesce(c.n, 0)::BIGINT AS row_count, coalesce(c.n, 0) = 0 AS is_empty
FROM days LEFT JOIN c USING (run_date)
"""

STORED_TABLE_AUDIT_SQL = """
WITH per_hour AS (
  SELECT city, timestamp, count(*) AS n,
         count(DISTINCT (temperature_c, feels_like_c, humidity_pct, precipitation_mm, windspeed_kmh, weather_code)) AS versions
  FROM hourly_weather GROUP BY city, timestamp),
  whole AS (SELECT city, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM hourly_weather) GROUP BY city)
SELECT p.city, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_hours,
       (sum(n) - any_value(w.distinct_rows))::BIGINT AS repeated_rows,
       count_if(versions > 1)::BIGINT AS conflicting_hours,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM per_hour p JOIN whole w USING (city) GROUP BY p.city
"""

REVISED_OBSERVATIONS_SQL = """
SELECT city, timestamp, count(*)::BIGINT AS n_rows,
       (count(DISTINCT temperature_c) + max(CASE WHEN temperature_c IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_values,
       min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
       min(pipeline_run_date) AS first_run_date, max(pipeline_run_date) AS last_run_date
FROM hourly_weather GROUP BY city, timestamp
HAVING count(DISTINCT temperature_c) + max(CASE WHEN temperature_c IS NULL THEN 1 ELSE 0 END) > 1
"""

MONTHLY_CITY_CLIMATE_SQL = f"""
WITH d AS ({DEDUPE_OBSERVATIONS_SQL})
SELECT city, substr(date, 1, 7) AS month,
       {_EXACT_MEAN_1.format(x='temperature_c')} AS avg_temp_c,
       round(min(temperature_c), 1) AS min_temp_c,
       round(max(temperature_c), 1) AS max_temp_c,
       {_SUM_1.format(x='precipitation_mm')} AS total_rain_mm,
       count_if(is_raining)::BIGINT AS rainy_hours,
       count(*)::BIGINT AS hours,
       ((2000 * count_if(is_raining) + count(*)) // (2 * count(*))) / 10.0 AS rainy_share_pct
FROM d GROUP BY city, substr(date, 1, 7)
"""
