"""Energy analytics for factories with on-site wind and solar generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    get,
    hour,
    least,
    lit,
    rank,
    stddev,
    to_date,
)

from wattmill.functions.numeric import null_to_zero, percent, settled
from wattmill.functions.rules import first_match
from wattmill.operators.holdout import TEST, TRAIN, filter_split, with_time_split
from wattmill.operators.projection import union_by_name
from wattmill.session import stage

OUTLIER_STDDEVS = 3
# The wind speed (m/s) at which turbines shut down; higher speeds fall into the same bin.
CUT_OUT_WIND_MS = 25


def energy_balance(demand: DataFrame, wind: DataFrame, solar: DataFrame) -> DataFrame:
    """Compare daily wind and solar production with demand, using a union to avoid joins."""
    report_date = to_date("read_at").alias("report_date")
    production = col("production_kwh")
    readings = union_by_name(
        [
            demand.select(report_date, col("consumption_kwh").alias("need_kwh")),
            wind.select(report_date, production.alias("wind_kwh")),
            solar.select("report_date", production.alias("solar_kwh")),
        ]
    )
    return (
        readings.filter(col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            *[
                null_to_zero(F.sum(name)).alias(name)
                for name in ("need_kwh", "wind_kwh", "solar_kwh")
            ]
        )
        .withColumn(
            "autonomy_pct", percent(col("wind_kwh") + col("solar_kwh"), "need_kwh")
        )
        .withColumn("deficit_kwh", col("need_kwh") - col("wind_kwh") - col("solar_kwh"))
    )


def peak_hours(demand: DataFrame) -> DataFrame:
    """Aggregate consumption by hour of day and rank the 24 hours by mean consumption."""
    rank_window = Window.orderBy(settled("avg_kwh").desc())
    return (
        demand.dropna(subset=["read_at", "consumption_kwh"])
        .groupBy(hour("read_at").alias("hour_of_day"))
        .agg(
            count("*").alias("reading_count"),
            avg("consumption_kwh").alias("avg_kwh"),
            F.max("consumption_kwh").alias("max_kwh"),
        )
        .withColumn("peak_rank", rank().over(rank_window))
    )


def panel_zones(solar: DataFrame) -> DataFrame:
    """Compute the solar panel count, total production and mean yield per mounting zone."""
    return solar.groupBy("zone_name").agg(
        count_distinct("panel_id").alias("panel_count"),
        count("*").alias("report_count"),
        F.sum("production_kwh").alias("total_kwh"),
        avg("yield_pct").alias("avg_yield_pct"),
    )


def turbine_variability(wind: DataFrame) -> DataFrame:
    """Compute hourly production statistics and the coefficient of variation per turbine."""
    return (
        wind.dropna(subset=["production_kwh"])
        .groupBy("turbine_id")
        .agg(
            count("*").alias("reading_count"),
            avg("production_kwh").alias("avg_kwh"),
            stddev("production_kwh").alias("stddev_kwh"),
            F.min("production_kwh").alias("min_kwh"),
            F.max("production_kwh").alias("max_kwh"),
        )
        .withColumn("variation_pct", percent("stddev_kwh", "avg_kwh"))
    )


def turbine_outliers(wind: DataFrame) -> DataFrame:
    """Return readings that are negative or over `OUTLIER_STDDEVS` stddevs above the global mean."""
    production = col("production_kwh")
    readings = stage(wind.select("line_id", "turbine_id", "read_at", production))
    upper_limit = readings.select(
        avg(production) + OUTLIER_STDDEVS * stddev(production)
    ).scalar()
    reason = first_match(
        (production < 0, "NEGATIVE"), (production > col("upper_limit_kwh"), "HIGH")
    )
    return (
        readings.withColumn("upper_limit_kwh", upper_limit)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )


def fit_power_curve(training_data: DataFrame) -> list[float | None]:
    """Compute mean hourly production per 1 m/s wind speed bin, from zero to the cut-out speed.

    Empty bins fall back to the overall mean. Downtime hours are included because they will recur.
    """
    bin_stats = training_data.rollup(_wind_speed_bin()).agg(avg("production_kwh"))
    mean_by_bin = dict(bin_stats.collect())
    return [
        mean_by_bin.get(speed_bin, mean_by_bin.get(None))
        for speed_bin in range(CUT_OUT_WIND_MS + 1)
    ]


def wind_forecast(wind: DataFrame) -> DataFrame:
    """Fit a power curve on earlier hours and predict the latest hours' output from wind speed."""
    columns = ["line_id", "turbine_id", "read_at", "wind_speed_ms", "production_kwh"]
    valid_readings = wind.filter(
        "read_at IS NOT NULL AND wind_speed_ms >= 0 AND production_kwh >= 0"
    )
    dataset = with_time_split(stage(valid_readings.select(*columns)), "read_at")
    power_curve = lit(fit_power_curve(filter_split(dataset, TRAIN))).cast(
        "array<double>"
    )
    predicted = get(power_curve, _wind_speed_bin())
    return filter_split(dataset, TEST).select(
        *columns,
        predicted.alias("predicted_kwh"),
        (predicted - col("production_kwh")).alias("error_kwh"),
    )


def _wind_speed_bin() -> Column:
    return least("wind_speed_ms", lit(CUT_OUT_WIND_MS)).cast("int")
