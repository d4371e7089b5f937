"""Exploratory load curve diagnostics using simple thresholds per client type."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    month,
    percentile_approx,
    stddev,
)

from wattmill.functions.numeric import percent, settled
from wattmill.functions.rules import first_match
from wattmill.operators.ordering import group_key
from wattmill.session import materialize, stage

# Standard deviation of the daily voltage (V) above which a meter is considered faulty.
UNSTABLE_VOLTAGE_THRESHOLD = 5


def zero_consumption_by_type(curves: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the count and percentage of meters with zero total consumption per client type."""
    meter_totals = curves.groupBy("meter_id").agg(
        F.sum("consumption_kwh").alias("total_kwh")
    )
    return (
        meters.join(meter_totals, "meter_id", "left")
        .groupBy("client_type")
        .agg(
            count("*").alias("total_meters"),
            count_if(settled("total_kwh", 6) == 0).alias("zero_meters"),
        )
        .withColumn("zero_pct", percent("zero_meters", "total_meters"))
    )


def client_month_profile(
    curves: DataFrame, meters: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Compute summary statistics of positive daily consumption per client type and month.

    Percentiles are approximate, with a relative rank error of at most 1/`accuracy`.
    """
    readings = curves.filter(col("consumption_kwh") > 0).withColumn(
        "reading_month", month("reading_date")
    )

    def group_by_type_and_month(df: DataFrame) -> GroupedData:
        grouping_key = group_key(["client_type", "reading_month"]).alias("group")
        return df.join(meters, "meter_id").groupBy(grouping_key)

    # Count meters separately: adding a distinct count would make Spark build and shuffle a sketch per meter.
    meter_months = readings.select("meter_id", "reading_month").distinct()
    meter_counts = group_by_type_and_month(meter_months).agg(
        count("*").alias("meter_count")
    )
    statistics = group_by_type_and_month(readings).agg(
        count("*").alias("reading_count"),
        avg("consumption_kwh").alias("avg_kwh"),
        stddev("consumption_kwh").alias("stddev_kwh"),
        percentile_approx("consumption_kwh", [0.1, 0.5, 0.9], accuracy).alias("sketch"),
    )
    percentile_cols = ("p10_kwh", "p50_kwh", "p90_kwh")
    return statistics.join(meter_counts, "group").select(
        "group.*",
        "meter_count",
        "reading_count",
        "avg_kwh",
        "stddev_kwh",
        *[
            col("sketch")[index].alias(name)
            for index, name in enumerate(percentile_cols)
        ],
    )


def low_consumption_flags(curves: DataFrame, meters: DataFrame) -> DataFrame:
    """Flag meters far below the mean of their client type's active meters, or with unstable voltage."""
    avg_daily_kwh = col("avg_daily_kwh")
    pct_of_normal = col("pct_of_normal")
    meter_stats = materialize(
        curves.groupBy("meter_id")
        .agg(
            avg("consumption_kwh").alias("avg_daily_kwh"),
            stddev("voltage_avg_v").alias("stddev_voltage"),
        )
        .join(meters.select("meter_id", "client_type", "substation_id"), "meter_id")
    )
    type_baselines = (
        meter_stats.filter(settled(avg_daily_kwh) > 0)
        .groupBy("client_type")
        .agg(avg(avg_daily_kwh).alias("type_avg_kwh"))
    )
    flag = first_match(
        (settled(avg_daily_kwh) == 0, "ZERO_CONSUMPTION"),
        (settled(pct_of_normal) < 20, "CRITICAL_LOW"),
        (settled(pct_of_normal) < 40, "SUSPICIOUS_LOW"),
        (settled("stddev_voltage") > UNSTABLE_VOLTAGE_THRESHOLD, "VOLTAGE_ANOMALY"),
    )
    return (
        meter_stats.join(stage(type_baselines), "client_type")
        .select(
            "meter_id",
            "client_type",
            "substation_id",
            avg_daily_kwh,
            "type_avg_kwh",
            percent(avg_daily_kwh, "type_avg_kwh").alias("pct_of_normal"),
            "stddev_voltage",
        )
        .withColumn("initial_flag", flag)
        .filter(col("initial_flag").isNotNull())
    )
