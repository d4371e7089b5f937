"""Change point detection for sustained drops in metered consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, when

from wattmill.functions.numeric import percent, settled
from wattmill.operators.changes import detect_downward_change_point
from wattmill.operators.ordering import group_key
from wattmill.session import stage

# Minimum number of days on each side of a change point.
MIN_SEGMENT_DAYS = 14
# A sustained drop above this percentage warrants a field inspection.
SUSPICIOUS_DROP_PCT = 40


def detect_consumption_drops(curves: DataFrame, meters: DataFrame) -> DataFrame:
    """Find the date and size of each registered meter's most likely sustained consumption drop.

    A recently tampered meter still has a normal overall mean, so the profile-level rules miss
    it. Readings are normalised by the daily mean of the client type, which removes seasonal,
    weekend and holiday effects. The date and metrics are null for meters whose normalised
    consumption never dropped.
    """
    meter_lookup = meters.select("meter_id", "client_type")
    peer_group_key = group_key(["client_type", "reading_date"])
    peer_baselines = (
        curves.join(meter_lookup, "meter_id")
        .groupBy(peer_group_key.alias("peers"))
        .agg(avg("consumption_kwh").alias("usual_kwh"))
        .filter(settled("usual_kwh") > 0)
    )
    normalised_readings = (
        curves.groupBy("meter_id", "reading_date")
        .agg(avg("consumption_kwh").alias("kwh"))
        .join(meter_lookup, "meter_id")
        .withColumn("peers", peer_group_key)
        .join(stage(peer_baselines), "peers")
        .withColumn("level", col("kwh") / col("usual_kwh"))
    )
    mean_before = col("mean_before")
    mean_after = col("mean_after")
    drop_pct = when(
        settled(mean_before) > 0, percent(mean_before - mean_after, mean_before)
    )
    metrics = {
        "fall_date": col("reading_date"),
        "days_before": col("rows_before"),
        "days_after": col("rows_after"),
        "level_before": mean_before,
        "level_after": mean_after,
        "fall_pct": drop_pct,
    }
    has_drop = settled(mean_before - mean_after) > 0
    return detect_downward_change_point(
        normalised_readings, ["meter_id"], "reading_date", "level", MIN_SEGMENT_DAYS
    ).select(
        "meter_id",
        *[when(has_drop, metric).alias(name) for name, metric in metrics.items()],
        coalesce(settled(drop_pct) > SUSPICIOUS_DROP_PCT, lit(False)).alias(
            "is_suspicious"
        ),
    )
