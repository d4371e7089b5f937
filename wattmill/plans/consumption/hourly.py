"""Hourly site aggregates, enriched with prices, weather, maintenance, baselines and lags.

Every step preserves the grain of one row per site and hour. Prices and weather are aggregated by
hour before they are joined, and maintenance is a flag, so there is no join fan-out. After
aggregation, even the busiest site has at most one row per calendar hour, which makes it safe to
partition windows by site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayofweek, hour, when

from wattmill.functions.numeric import z_score
from wattmill.functions.times import (
    HOUR,
    ceil_time,
    floor_time,
    is_weekend,
    interval_index,
)
from wattmill.operators.intervals import flag_covered
from wattmill.operators.rolling import with_trailing_moments
from wattmill.plans.consumption.cleaning import OUTLIER_THRESHOLD_MW

SITE_HOUR_KEY = ("site_id", "hour_start")
HOUR_NUMBER = "hour_number"
BASELINE_HOURS = 168
ANOMALY_Z_SCORE = 3
LAG_HOURS = {"lag_1d_mw": 24, "lag_7d_mw": 168}

BASELINE_COLUMNS = (
    "is_weekend",
    "in_maintenance",
    "baseline_7d_mw",
    "z_score",
    "is_anomaly",
)
ENRICHED_COLUMNS = (
    *SITE_HOUR_KEY,
    "avg_mw",
    "max_mw",
    "price_eur_mwh",
    "max_price_eur_mwh",
    *BASELINE_COLUMNS,
    "hour_of_day",
    "day_of_week",
    *LAG_HOURS,
    "ratio_vs_baseline",
    "temperature_c",
    "wind_speed_ms",
    "site_type",
    "capacity_mw",
    "flexible",
    "curtailment_price_eur_mwh",
    "region_name",
)


def aggregate_site_hours(readings: DataFrame) -> DataFrame:
    """Aggregate cleaned readings to one row per site and clock hour."""
    return readings.groupBy(
        "site_id", floor_time("reading_time", HOUR).alias("hour_start")
    ).agg(
        avg("consumption_mw").alias("avg_mw"),
        F.max("consumption_mw").alias("max_mw"),
        F.min("consumption_mw").alias("min_mw"),
        count("*").alias("measurements"),
    )


def hourly_prices(quotes: DataFrame) -> DataFrame:
    """Compute the hourly mean and maximum spot price, since the mean alone hides spikes."""
    return quotes.groupBy(floor_time("quoted_at", HOUR).alias("hour_start")).agg(
        avg("price_eur_mwh").alias("price_eur_mwh"),
        F.max("price_eur_mwh").alias("max_price_eur_mwh"),
    )


def hourly_weather(observations: DataFrame) -> DataFrame:
    """Aggregate weather observations to hourly mean temperature and wind speed."""
    return observations.groupBy(
        floor_time("observed_at", HOUR).alias("hour_start")
    ).agg(
        avg("temperature_c").alias("temperature_c"),
        avg("wind_speed_ms").alias("wind_speed_ms"),
    )


def _join_lookup(hours: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    lookup_columns = [column for column in lookup.columns if column != join_key]
    return hours.join(lookup, join_key, "left").select(*hours.columns, *lookup_columns)


def with_prices(hours: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join the hourly mean and maximum spot price."""
    return _join_lookup(hours, hourly_prices(quotes), "hour_start")


def with_weather(hours: DataFrame, observations: DataFrame) -> DataFrame:
    """Left join the hourly mean temperature and wind speed."""
    return _join_lookup(hours, hourly_weather(observations), "hour_start")


def with_sites(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Left join the site dimension; unmatched rows get null site attributes."""
    return _join_lookup(rows, sites, "site_id")


def with_calendar(hours: DataFrame) -> DataFrame:
    """Add `hour_of_day`, `day_of_week` (1 is Sunday) and `is_weekend`."""
    return hours.withColumns(
        {
            "hour_of_day": hour("hour_start"),
            "day_of_week": dayofweek("hour_start"),
            "is_weekend": is_weekend("hour_start"),
        }
    )


def _with_hour_number(hours: DataFrame) -> DataFrame:
    """Add the hour index if missing; per-site windows all order by it to share a single sort."""
    if HOUR_NUMBER in hours.columns:
        return hours
    return hours.withColumn(HOUR_NUMBER, interval_index("hour_start", HOUR))


def with_maintenance(hours: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Flag the hours that start within a maintenance interval for their site."""
    intervals = maintenance.select(
        "site_id",
        interval_index(ceil_time("start_time", HOUR), HOUR).alias("first"),
        interval_index("end_time", HOUR).alias("last"),
    )
    return flag_covered(
        _with_hour_number(hours), intervals, "site_id", HOUR_NUMBER, "in_maintenance"
    )


def with_baseline(hours: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Add a rolling seven-day baseline, z-score and anomaly flag per site.

    The window is time-based, not row-based. The baseline is the mean load excluding weekends and
    maintenance, while the z-score uses all hours in the window.
    """
    load = col("avg_mw")
    baseline = col("ordinary_mean")
    is_baseline_hour = ~col("is_weekend") & ~col("in_maintenance")
    load_z_score = z_score(load, col("load_mean"), col("load_stddev"))
    flagged_hours = with_calendar(with_maintenance(hours, maintenance))
    return with_trailing_moments(
        flagged_hours,
        ["site_id"],
        col(HOUR_NUMBER),
        BASELINE_HOURS,
        {"load": load, "ordinary": when(is_baseline_hour, load)},
        bound=OUTLIER_THRESHOLD_MW,
    ).select(
        *flagged_hours.columns,
        baseline.alias("baseline_7d_mw"),
        when(baseline > 0, load / baseline).otherwise(0.0).alias("ratio_vs_baseline"),
        load_z_score.alias("z_score"),
        (F.abs(load_z_score) > ANOMALY_Z_SCORE).alias("is_anomaly"),
    )


def with_lags(hours: DataFrame) -> DataFrame:
    """Add the site's load exactly one day and one week earlier; null if that hour is missing."""
    site_window = Window.partitionBy("site_id").orderBy(HOUR_NUMBER)
    lag_columns = {
        name: F.max("avg_mw").over(site_window.rangeBetween(-offset, -offset))
        for name, offset in LAG_HOURS.items()
    }
    return _with_hour_number(hours).withColumns(lag_columns)


def with_context(
    priced_hours: DataFrame, maintenance: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add calendar, maintenance, baseline, lag and weather features."""
    return with_weather(with_lags(with_baseline(priced_hours, maintenance)), weather)


def enrich(
    priced_hours: DataFrame,
    maintenance: DataFrame,
    weather: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """Build the enriched silver table that feeds the forecast and gold tables."""
    hours = with_context(priced_hours, maintenance, weather)
    return with_sites(hours, sites).select(*ENRICHED_COLUMNS)
