"""Predict the probability of an incident in the next hour for each city sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from wattmill.functions.numeric import null_to_zero, settled
from wattmill.functions.times import HOUR, floor_time, interval_index
from wattmill.operators.holdout import TEST, TRAIN, filter_split, with_time_split
from wattmill.operators.projection import union_by_name
from wattmill.operators.regression import fit_logistic, log_loss
from wattmill.operators.scaling import fit_scales
from wattmill.session import materialize

NOMINAL_VOLTAGE_V, NOMINAL_FREQUENCY_HZ = 230, 50
WEAK_SIGNAL = "weak"
RECENT_HOURS = 6
# Clip features to this many standard deviations to limit the effect of outliers.
MAX_DEVIATIONS = 5
# Measurements of this magnitude or more are invalid and would dominate the variance.
_MAX_MEASURE = 1e9
_SENSOR_HOUR_KEY = ("sensor_id", "hour_start")


def build_hourly_features(
    readings: DataFrame, incidents: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Build features for each sensor-hour with readings, as of the end of that hour.

    Returns the feature rows, including `earlier_incidents` and the label `fails_next`, and the
    feature names. Both inputs are aggregated first, so each sensor has at most one row per hour.
    """

    def avg_valid(value: Column) -> Column:
        return avg(when(F.abs(value) < _MAX_MEASURE, value))

    reading_features = {
        "consumption": avg_valid(col("consumption_kwh")),
        "voltage_offset": avg_valid(F.abs(col("voltage_v") - NOMINAL_VOLTAGE_V)),
        "frequency_offset": avg_valid(
            F.abs(col("frequency_hz") - NOMINAL_FREQUENCY_HZ)
        ),
        "mean_power_factor": avg_valid(col("power_factor")),
        "temperature": avg_valid(col("temperature_c")),
        "weak_signal": avg((col("signal_quality") == WEAK_SIGNAL).cast("int")),
    }
    distinct_incidents = incidents.select("sensor_id", "raised_at").dropna().distinct()
    hour_start = floor_time(coalesce("read_at", "raised_at"), HOUR).alias("hour_start")
    hourly_stats = (
        union_by_name([readings.dropna(subset="read_at"), distinct_incidents])
        .groupBy("sensor_id", hour_start)
        .agg(
            count("read_at").alias("readings"),
            count("raised_at").alias("incidents"),
            *[expr.alias(name) for name, expr in reading_features.items()],
        )
        .withColumn("hour", interval_index("hour_start", HOUR))
    )
    window = Window.partitionBy("sensor_id").orderBy("hour")
    incident_count = F.sum("incidents")
    history_features = {
        "incident_level": log1p(incident_count.over(window)),
        "incident_rate": incident_count.over(window)
        / (col("hour") - F.min("hour").over(window) + 1),
        "recent_incidents": incident_count.over(
            window.rangeBetween(1 - RECENT_HOURS, 0)
        ),
    }
    hourly_features = hourly_stats.withColumns(
        {
            **history_features,
            "earlier_incidents": incident_count.over(window),
            "fails_next": null_to_zero(incident_count.over(window.rangeBetween(1, 1)))
            > 0,
        }
    )
    return hourly_features.filter("readings > 0"), [
        *reading_features,
        "incidents",
        *history_features,
    ]


def failure_risk(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Fit a logistic regression on the time-based training split and score every sensor-hour.

    Missing features are imputed with the mean. The risk is null only if there are no training rows.
    """
    hourly_features, feature_cols = build_hourly_features(readings, incidents)
    dataset = with_time_split(materialize(hourly_features), "hour_start")
    bound = lit(MAX_DEVIATIONS)
    scaled_features = {
        scale.column: settled(
            greatest(least(null_to_zero(scale.standardised()), bound), -bound)
        )
        for scale in fit_scales(filter_split(dataset, TRAIN), feature_cols)
        if scale.varies
    }
    scaled_dataset = dataset.withColumns(scaled_features)
    risk = fit_logistic(
        filter_split(scaled_dataset, TRAIN), list(scaled_features), "fails_next"
    )
    output_cols = ["split_name", "earlier_incidents", "fails_next"]
    return scaled_dataset.select(
        *_SENSOR_HOUR_KEY, *output_cols, risk.alias("failure_risk")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compare the model's test log loss with a baseline that predicts the training failure rate."""
    failure_rate = (
        filter_split(predictions, TRAIN)
        .agg(avg(col("fails_next").cast("int")))
        .first()[0]
    )
    baseline = lit(failure_rate).cast("double")
    return filter_split(predictions, TEST).agg(
        count("*").alias("test_rows"),
        baseline.alias("training_failure_share"),
        log_loss(col("failure_risk"), "fails_next").alias("model_log_loss"),
        log_loss(baseline, "fails_next").alias("constant_log_loss"),
    )
