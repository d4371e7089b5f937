"""Meter profiles and the two models built on them: anomaly scoring and usage clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    month,
    percentile,
    sqrt,
    struct,
    var_pop,
    when,
)

from wattmill.functions.numeric import null_to_zero, percent, settled, weighted_mean
from wattmill.functions.times import is_weekend
from wattmill.operators.clustering import with_clusters
from wattmill.operators.isolation_forest import fit_forest, with_isolation_score
from wattmill.operators.ordering import group_key, lower_median
from wattmill.operators.scaling import fit_scales
from wattmill.session import materialize, stage

# A meter needs more than this many readings to be evaluated.
MIN_READINGS = 30
ANOMALY_FEATURES = (
    "avg_consumption_kwh",
    "avg_deviation_pct",
    "stddev_consumption",
    "avg_voltage",
    "stddev_voltage",
    "avg_max_power_kw",
    "avg_reactive_kvar",
    "zero_days",
)
ANOMALY_FRACTION = 0.01
_MEASURES = {
    "kwh": "consumption_kwh",
    "volts": "voltage_avg_v",
    "peak": "max_power_kw",
    "reactive": "reactive_power_kvar",
}
_PEER_GROUP_KEYS = ("client_type", "month", "weekend")


def deviation_profiles(curves: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute each registered meter's statistics and its deviation from the peer group median.

    A peer group holds readings with the same client type, month and day type (weekday or weekend).
    Readings are pre-aggregated by meter and period before the join to the peer medians, which is
    valid because the mean deviation is linear in consumption. Per-meter statistics are merged
    from the same partial aggregates, so only the median needs an extra scan.
    """
    meter_lookup = meters.select("meter_id", "client_type", "substation_id")
    readings = curves.withColumns(
        {"month": month("reading_date"), "weekend": is_weekend("reading_date")}
    )
    medians = lower_median(
        readings.join(meter_lookup, "meter_id"),
        _PEER_GROUP_KEYS,
        "consumption_kwh",
        "expected",
    ).select(group_key(_PEER_GROUP_KEYS).alias("peers"), "expected")
    # With one file per partition, footers would make this small table look too large to broadcast.
    medians = stage(medians.hint("rebalance"))

    moments = [_moments(column).alias(name) for name, column in _MEASURES.items()]
    expected = col("expected")
    deviation = when(expected > 0, percent(col("kwh.mean") - expected, expected))
    meter_window = Window.partitionBy("meter_id")
    return (
        readings.groupBy("meter_id", "month", "weekend")
        .agg(
            F.count("*").alias("days"),
            expr("count_if(consumption_kwh = 0) AS zeros"),
            *moments,
        )
        .join(meter_lookup, "meter_id")
        .withColumn("peers", group_key(_PEER_GROUP_KEYS))
        .join(medians, "peers", "left")
        .withColumns(
            {
                f"{name}_origin": F.min(f"{name}.mean").over(meter_window)
                for name in _MEASURES
            }
        )
        .groupBy(*meter_lookup.columns)
        .agg(
            _combined_mean("kwh").alias("avg_consumption_kwh"),
            weighted_mean(expected, col("days")).alias("avg_expected_kwh"),
            weighted_mean(deviation, col("kwh.n")).alias("avg_deviation_pct"),
            _combined_stddev("kwh").alias("stddev_consumption"),
            _combined_mean("volts").alias("avg_voltage"),
            _combined_stddev("volts").alias("stddev_voltage"),
            _combined_mean("peak").alias("avg_max_power_kw"),
            _combined_mean("reactive").alias("avg_reactive_kvar"),
            F.sum("days").alias("reading_count"),
            F.sum("zeros").alias("zero_days"),
        )
    )


def _moments(column: str) -> Column:
    agg_funcs = {"n": F.count, "mean": avg, "variance": var_pop}
    return struct(
        *[agg_func(column).alias(name) for name, agg_func in agg_funcs.items()]
    )


def _combined_mean(measure: str) -> Column:
    return weighted_mean(col(f"{measure}.mean"), col(f"{measure}.n"))


def _combined_stddev(measure: str) -> Column:
    """Merge per-period moments into a sample stddev, shifting the means for numerical stability."""
    count = col(f"{measure}.n")
    offset = col(f"{measure}.mean") - col(f"{measure}_origin")
    shifted_sum_sq = F.sum(count * (col(f"{measure}.variance") + offset * offset))
    sum_sq = shifted_sum_sq - F.sum(count * offset) * weighted_mean(offset, count)
    return when(F.sum(count) > 1, sqrt(greatest(sum_sq, lit(0)) / (F.sum(count) - 1)))


def filter_by_min_readings(profiles: DataFrame) -> DataFrame:
    """Return the meters with more than `MIN_READINGS` readings."""
    return profiles.filter(col("reading_count") > MIN_READINGS)


def with_anomaly_score(
    profiles: DataFrame, anomaly_fraction: float = ANOMALY_FRACTION
) -> DataFrame:
    """Score meters with enough readings using an isolation forest and flag the highest scores.

    Scores are rounded to six decimals. This bounds the histogram used to compute the exact
    threshold, so the flags are deterministic. `profiles` should be stored or materialized.
    """
    inputs = {
        f"_{name}": settled(null_to_zero(name).cast("double"))
        for name in ANOMALY_FEATURES
    }
    meters = filter_by_min_readings(profiles).withColumns(inputs)
    features = [scale.standardised() for scale in fit_scales(meters, list(inputs))]
    forest = fit_forest(meters, "meter_id", features)
    score = col("anomaly_score")
    scored = materialize(
        with_isolation_score(meters, "anomaly_score", features, forest).select(
            *profiles.columns, F.round(score, 6).alias("anomaly_score")
        )
    )
    threshold_expr = percentile(score, 1 - anomaly_fraction, frequency=col("count"))
    threshold, min_score = (
        scored.groupBy(score).count().agg(threshold_expr, F.min(score)).first()
    )
    return scored.withColumn("is_anomaly", (score >= threshold) & (score > min_score))


def anomaly_scores(scored_profiles: DataFrame) -> DataFrame:
    """Select each meter's anomaly score, flag and two most interpretable features."""
    return scored_profiles.select(
        "meter_id", "avg_deviation_pct", "zero_days", "anomaly_score", "is_anomaly"
    )


def detection_rate(scores: DataFrame) -> DataFrame:
    """Count scored and flagged meters and compute the percentage flagged."""
    return scores.agg(
        F.count("*").alias("meters_scored"),
        count_if("is_anomaly").alias("meters_flagged"),
    ).withColumn("detection_pct", percent("meters_flagged", "meters_scored"))


def usage_clusters(
    profiles: DataFrame, curves: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster meters with positive consumption by usage relative to peers and weekend ratio."""
    avg_consumption = col("avg_consumption_kwh")
    weekend_usage = (
        curves.filter(is_weekend("reading_date"))
        .groupBy("meter_id")
        .agg(avg("consumption_kwh").alias("weekend_kwh"))
    )
    usage_features = materialize(
        filter_by_min_readings(profiles)
        .filter((avg_consumption > 0) & (col("avg_expected_kwh") > 0))
        .join(weekend_usage, "meter_id", "left")
        .select(
            "meter_id",
            (avg_consumption / col("avg_expected_kwh")).alias("level_ratio"),
            coalesce(col("weekend_kwh") / avg_consumption, lit(1.0)).alias(
                "weekend_ratio"
            ),
        )
    )
    return with_clusters(
        usage_features, ["level_ratio", "weekend_ratio"], num_clusters
    ).select(
        *usage_features.columns,
        "cluster_id",
        col("centre")[0].alias("centre_level"),
        col("centre")[1].alias("centre_weekend"),
    )
