"""Analyst reports built from hourly site aggregates and the gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    dayname,
    dayofweek,
    dayofyear,
    explode,
    floor,
    format_string,
    hour,
    lit,
    month,
    monthname,
    quarter,
    sequence,
    stddev,
    to_date,
    trunc,
    weekofyear,
    year,
)

from wattmill.functions.numeric import null_to_zero, percent, settled
from wattmill.functions.rules import first_match
from wattmill.functions.times import HOUR, is_weekend, interval_index
from wattmill.operators.ordering import (
    greatest_first,
    with_running_totals,
    top_n_per_group,
    with_rank,
)
from wattmill.operators.projection import (
    explode_failed_checks,
    union_by_name,
    with_column_evaluated_once,
)
from wattmill.operators.rolling import trailing_sum
from wattmill.plans.consumption.hourly import SITE_HOUR_KEY, with_sites
from wattmill.plans.market import MarketRules
from wattmill.session import materialize

# Maps each band label to its exclusive upper bound (degrees C).
TEMPERATURE_BANDS = {"Très froid": 5, "Froid": 10, "Frais": 15, "Doux": 20}
WARMEST_BAND = "Chaud"
WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)
# Lookback for the last-week report, counted from the latest date with data.
DAYS_BACK = 7
# Management alert thresholds.
MIN_LOAD_FACTOR_PCT = 30
MAX_FORECAST_ERROR_PCT = 50
MAX_ANOMALIES_PER_DAY = 10


def _delta_from_group_mean(group_key: str) -> Column:
    """Return `mean_mw` minus its unweighted mean per `group_key`, for small summary tables."""
    return col("mean_mw") - avg("mean_mw").over(Window.partitionBy(group_key))


def consumer_ranking(hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank sites by mean load, overall and within each site type."""
    metrics = {
        "avg_mw": avg("avg_mw"),
        "avg_baseline_mw": avg("baseline_7d_mw"),
        "avg_ratio": avg("ratio_vs_baseline"),
        "anomaly_count": count_if("is_anomaly"),
        "anomaly_rate_pct": percent(count_if("is_anomaly"), count("*")),
    }
    site_metrics = hours.groupBy("site_id").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    consumers = materialize(
        with_sites(site_metrics, sites).select(
            "site_id", "site_type", "region_name", *metrics
        )
    )
    ranked_sites = materialize(with_rank(consumers, "overall_rank", settled("avg_mw")))
    return with_rank(ranked_sites, "type_rank", settled("avg_mw"), ["site_type"])


def region_summary(hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute site count, total consumption, anomaly count and anomaly rate per region."""
    site_totals = hours.groupBy("site_id").agg(
        F.sum("avg_mw").alias("mwh"),
        count_if("is_anomaly").alias("anomalies"),
        count("*").alias("hours"),
    )
    return (
        with_sites(site_totals, sites)
        .groupBy("region_name")
        .agg(
            count("*").alias("site_count"),
            F.sum("mwh").alias("total_mwh"),
            F.sum("anomalies").alias("anomaly_count"),
            percent(F.sum("anomalies"), F.sum("hours")).alias("anomaly_rate_pct"),
        )
    )


def type_hour_profile(hours: DataFrame) -> DataFrame:
    """Compute load statistics by site type, hour of day and weekend flag."""
    return (
        hours.groupBy("site_type", "hour_of_day", "is_weekend")
        .agg(
            count("*").alias("hour_count"),
            avg("avg_mw").alias("mean_mw"),
            stddev("avg_mw").alias("stddev_mw"),
            F.min("avg_mw").alias("lowest_mw"),
            F.max("avg_mw").alias("highest_mw"),
        )
        .withColumn("delta_mw", _delta_from_group_mean("site_type"))
    )


def temperature_profile(hours: DataFrame) -> DataFrame:
    """Summarise each site's load by outdoor temperature band."""
    temperature = settled("temperature_c")
    band = first_match(
        *[
            (temperature < upper_bound, label)
            for label, upper_bound in TEMPERATURE_BANDS.items()
        ],
        otherwise=WARMEST_BAND,
    )
    return (
        hours.filter(col("temperature_c").isNotNull())
        .groupBy("site_id", band.alias("temperature_band"), "site_type")
        .agg(
            count("*").alias("hour_count"),
            avg("temperature_c").alias("avg_temperature_c"),
            avg("wind_speed_ms").alias("avg_wind_ms"),
            avg("avg_mw").alias("mean_mw"),
        )
        .withColumn("delta_mw", _delta_from_group_mean("site_id"))
    )


def maintenance_impact(hours: DataFrame) -> DataFrame:
    """Compare mean load with the baseline, grouped by site and maintenance status."""
    load = col("mean_mw")
    baseline = col("avg_baseline_mw")
    return (
        hours.groupBy("site_id", "in_maintenance")
        .agg(
            count("*").alias("hour_count"),
            F.sum("avg_mw").alias("total_mwh"),
            avg("avg_mw").alias("mean_mw"),
            avg("baseline_7d_mw").alias("avg_baseline_mw"),
        )
        .withColumn("deviation_pct", percent(load - baseline, baseline))
        .withColumn("estimated_loss_mwh", (baseline - load) * col("hour_count"))
    )


def anomalies_in_context(enriched: DataFrame) -> DataFrame:
    """Return all anomalous hours, labelled with their most likely cause."""
    load = col("avg_mw")
    baseline = col("baseline_7d_mw")
    anomaly_context = first_match(
        (col("in_maintenance"), "Maintenance en cours"),
        (col("is_weekend"), "Weekend"),
        (load > 2 * baseline, "Surconsommation +100%"),
        (load < 0.5 * baseline, "Sous-consommation -50%"),
        otherwise="À investiguer",
    )
    # Inlining the z-score into the filter would generate code too large for the JVM to compile.
    flagged_hours = with_column_evaluated_once(enriched, "_abnormal", col("is_anomaly"))
    return flagged_hours.filter("_abnormal").select(
        *SITE_HOUR_KEY,
        "site_type",
        load,
        baseline,
        "z_score",
        "temperature_c",
        "price_eur_mwh",
        anomaly_context.alias("anomaly_context"),
    )


def top_anomalies(anomalies: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` anomalies by absolute z-score."""
    sort_order = [settled(F.abs("z_score")).desc(), "hour_start", "site_id"]
    detail_columns = [
        column for column in anomalies.columns if column not in SITE_HOUR_KEY
    ]
    ranked_anomalies = top_n_per_group(anomalies, "severity_rank", sort_order, limit)
    return ranked_anomalies.select(*SITE_HOUR_KEY, "severity_rank", *detail_columns)


def gain_waterfall(curtailable_hours: DataFrame) -> DataFrame:
    """Rank sites by potential curtailment gain, descending, and add a running total."""
    site_gains = curtailable_hours.groupBy("site_id").agg(
        F.sum("potential_gain_eur").alias("gain_eur"),
        count_if(col("potential_gain_eur") > 0).alias("opportunity_count"),
    )
    return with_running_totals(
        site_gains,
        [greatest_first(settled("gain_eur", 6)), "site_id"],
        {"gain_position": lit(1), "cumulative_gain_eur": col("gain_eur")},
    )


def opportunity_matrix(
    curtailable_hours: DataFrame, rules: MarketRules = MarketRules()
) -> DataFrame:
    """Count high-price curtailable hours by hour of day, pivoted by day of week."""
    weekday = dayofweek("hour_start")
    weekday_counts = [
        count_if(weekday == number).alias(day) for number, day in enumerate(WEEKDAYS, 1)
    ]
    return (
        curtailable_hours.filter(settled("price_eur_mwh") > rules.high_price)
        .groupBy(hour("hour_start").alias("hour_of_day"))
        .agg(*weekday_counts)
    )


def management_alerts(
    hours: DataFrame, site_kpis: DataFrame, rules: MarketRules = MarketRules()
) -> DataFrame:
    """Return alerts per site (load factor, forecast), site hour (anomalies) and hour (price)."""
    load_factor = col("load_factor_pct")
    forecast_error = col("prediction_error_pct")
    site_checks = {
        "low_load_factor": (
            settled(load_factor) < MIN_LOAD_FACTOR_PCT,
            {"value": load_factor},
        ),
        "poor_forecast": (
            settled(forecast_error) > MAX_FORECAST_ERROR_PCT,
            {"value": forecast_error},
        ),
    }
    site_window = Window.partitionBy("site_id").orderBy(
        interval_index("hour_start", HOUR)
    )
    anomaly_bursts = hours.select(
        lit("anomaly_burst").alias("alert_type"),
        *SITE_HOUR_KEY,
        trailing_sum(col("is_anomaly").cast("int"), site_window, 23)
        .cast("double")
        .alias("value"),
    ).filter(col("value") > MAX_ANOMALIES_PER_DAY)
    price_peaks = (
        hours.filter(settled("price_eur_mwh") > rules.very_high_price)
        .groupBy("hour_start")
        .agg(F.max("price_eur_mwh").alias("value"))
        .withColumn("alert_type", lit("price_peak"))
    )
    return union_by_name(
        [
            explode_failed_checks(site_kpis, "alert_type", site_checks),
            anomaly_bursts,
            price_peaks,
        ]
    ).select("alert_type", *SITE_HOUR_KEY, col("value").alias("measured_value"))


def consumption_and_price(site_days: DataFrame) -> DataFrame:
    """Compute total consumption and mean price per day."""
    return site_days.groupBy("report_date").agg(
        F.sum("total_mwh").alias("total_mwh"),
        avg("avg_price_eur_mwh").alias("avg_price_eur_mwh"),
        count("*").alias("site_count"),
    )


def filter_last_week(site_days: DataFrame) -> DataFrame:
    """Filter stored daily site rows to the latest report date and the seven days before it."""
    start_date = site_days.select(date_sub(F.max("report_date"), DAYS_BACK)).scalar()
    return site_days.filter(col("report_date") >= start_date)


def build_calendar(readings: DataFrame) -> DataFrame:
    """Build a date dimension for the years `readings` span, with daily reporting site counts."""
    day = col("calendar_date")
    daily_site_counts = materialize(
        readings.groupBy(to_date("reading_time").alias("calendar_date")).agg(
            count_distinct("site_id").alias("site_count")
        )
    )
    years = daily_site_counts.agg(
        sequence(year(F.min(day)), year(F.max(day))).alias("years")
    )
    dates = years.select(explode("years").alias("year")).selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS calendar_date"
    )
    days_since_first_sunday = dayofyear(day) + dayofweek(trunc(day, "year")) - 2
    return dates.join(daily_site_counts, "calendar_date", "left").select(
        day,
        year(day).alias("calendar_year"),
        month(day).alias("month_number"),
        monthname(day).alias("month_name"),
        format_string("Q%d", quarter(day)).alias("quarter_name"),
        dayname(day).alias("weekday_name"),
        (floor(days_since_first_sunday / 7) + 1).cast("int").alias("week_number"),
        weekofyear(day).alias("iso_week"),
        is_weekend(day).alias("is_weekend"),
        null_to_zero("site_count").alias("site_count"),
    )
