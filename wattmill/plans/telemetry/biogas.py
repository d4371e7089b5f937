"""Process safety and health metrics for biogas digesters."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    format_string,
    last,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from wattmill.functions.numeric import null_to_zero
from wattmill.functions.rules import first_match, map_values
from wattmill.functions.times import MINUTE, floor_time
from wattmill.plans.telemetry.events import (
    count_anomaly_code,
    has_anomaly,
    is_device_kind,
    is_received,
    reference_time,
    filter_recent_events,
    with_lag_and_lead,
)

# Safe operating ranges for a digester.
MIN_TEMP_C, MAX_TEMP_C = 35, 42
MIN_PH, MAX_PH = 6.5, 7.8
MAX_H2S_PPM = 500
MIN_METHANE_PCT = 50
# Breaching either of these thresholds requires a process shutdown.
CRITICAL_PH = 6
CRITICAL_H2S_PPM = 700
# A pH drop larger than this between consecutive readings is an early sign of acidification.
SUDDEN_PH_DROP = 0.3

# Anomaly codes reported by digesters.
ANOMALY_CODES = (
    "acidification",
    "temperature_drop",
    "h2s_spike",
    "low_methane",
    "substrate_low",
    "overload",
)
# Dashboard status label for each health score.
HEALTH_STATUS = {
    0: "CRITIQUE",
    25: "DEGRADE",
    50: "INSTABLE",
    65: "SOUS-OPTIMAL",
    80: "ACCEPTABLE",
    100: "OPTIMAL",
}
RED, AMBER, GREEN = "ROUGE", "ORANGE", "VERT"
PH_READING_COLUMNS = (
    "event_id",
    "device_id",
    "event_time",
    "ph",
    "gas_flow_m3h",
    "anomaly",
)


def health_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for digester health, keyed by output column name."""
    anomaly_count = count_if(has_anomaly())
    code_counts = count_anomaly_code("acidification"), count_anomaly_code("h2s_spike")
    return {
        "avg_temp_c": avg("digester_temp_c"),
        "min_temp_c": F.min("digester_temp_c"),
        "avg_ph": avg("ph"),
        "min_ph": F.min("ph"),
        "avg_methane_pct": avg("methane_pct"),
        "max_h2s_ppm": F.max("h2s_ppm"),
        "avg_power_kw": avg("power_kw"),
        "anomaly_text": format_string(
            "%d (Acid:%d H2S:%d)", anomaly_count, *code_counts
        ),
        "anomaly_count": anomaly_count,
    }


def _aggregate_health_metrics(
    events: DataFrame, period: timedelta, as_of: datetime | None
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in health_aggregates().items()]
    return (
        filter_recent_events(events, "biogas", period, as_of)
        .groupBy("device_id")
        .agg(*agg_exprs)
    )


def health_score() -> Column:
    """Score a digester from 0 to 100 based on its worst metric in `health_aggregates`."""
    ph = col("min_ph")
    h2s = col("max_h2s_ppm")
    methane = col("avg_methane_pct")
    return first_match(
        ((ph < CRITICAL_PH) | (h2s > CRITICAL_H2S_PPM), 0),
        ((ph < MIN_PH) | (h2s > MAX_H2S_PPM) | (col("min_temp_c") < 33), 25),
        (col("anomaly_count") > 5, 50),
        ((methane < MIN_METHANE_PCT) | (col("avg_temp_c") < 36), 65),
        (methane < 55, 80),
        otherwise=100,
    )


def cockpit(
    events: DataFrame, period: timedelta = 30 * MINUTE, as_of: datetime | None = None
) -> DataFrame:
    """Score each digester's health over the last `period`."""
    ph_text = concat(
        _format_two_decimals("avg_ph"),
        lit(" [min:"),
        _format_two_decimals("min_ph"),
        lit("]"),
    )
    return (
        _aggregate_health_metrics(events, period, as_of)
        .withColumns({"ph_text": ph_text, "health_score": health_score()})
        .withColumn("health_status", map_values("health_score", HEALTH_STATUS))
        .drop("anomaly_count")
    )


def assess_process_risk(
    events: DataFrame,
    period: timedelta = 15 * MINUTE,
    watch_poor_methane: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute four risk levels and an overall risk for each digester over the last `period`.

    Low methane is a production loss, not a hazard, so a red methane level alone leaves the overall
    risk normal. With `watch_poor_methane` it triggers closer monitoring, as an amber level does.
    """
    temp, ph = col("avg_temp_c"), col("min_ph")
    h2s = col("max_h2s_ppm")
    methane = col("avg_methane_pct")
    risk_levels = {
        "temp_risk": _traffic_light_status(
            ~temp.between(MIN_TEMP_C, MAX_TEMP_C), ~temp.between(36, 41)
        ),
        "ph_risk": _traffic_light_status(ph < CRITICAL_PH, ph < MIN_PH),
        "h2s_risk": _traffic_light_status(h2s > CRITICAL_H2S_PPM, h2s > MAX_H2S_PPM),
        "methane_risk": _traffic_light_status(methane < 45, methane < MIN_METHANE_PCT),
    }
    is_unsafe = array_contains(array("temp_risk", "ph_risk", "h2s_risk"), RED)
    needs_monitoring = array_contains(array(*risk_levels), AMBER)
    if watch_poor_methane:
        needs_monitoring |= col("methane_risk") == RED
    global_risk = first_match(
        (is_unsafe, "ARRET IMMEDIAT"),
        (needs_monitoring, "SURVEILLANCE RENFORCEE"),
        otherwise="FONCTIONNEMENT NORMAL",
    )
    return (
        _aggregate_health_metrics(events, period, as_of)
        .select("device_id", temp, ph, h2s, methane)
        .withColumns(risk_levels)
        .withColumn("global_risk", global_risk)
    )


def zone_status(events: DataFrame) -> DataFrame:
    """Check each reading's measurements against their safe ranges; nulls count as out of range."""
    range_checks = {
        "temp_status": (
            col("digester_temp_c").between(MIN_TEMP_C, MAX_TEMP_C),
            "HORS ZONE",
        ),
        "ph_status": (col("ph").between(MIN_PH, MAX_PH), "HORS ZONE"),
        "h2s_status": (col("h2s_ppm") < MAX_H2S_PPM, "DANGER"),
        "methane_status": (col("methane_pct") > MIN_METHANE_PCT, "PAUVRE"),
    }
    statuses = [
        when(is_safe, "OK").otherwise(warning).alias(name)
        for name, (is_safe, warning) in range_checks.items()
    ]
    return events.filter(is_device_kind("biogas")).select(
        "event_id", "device_id", "event_time", *statuses
    )


def resample_ph(
    events: DataFrame,
    step: timedelta = 2 * MINUTE,
    num_points: int = 30,
    as_of: datetime | None = None,
) -> DataFrame:
    """Resample each digester's pH to a grid ending at the reference time, forward-filling gaps."""
    bucket = floor_time("event_time", step)
    grid_end = col("grid_end")
    grid_start = grid_end - step * (num_points - 1)
    # Events outside the grid share a null bucket, so digesters with no recent readings still appear.
    bucket_stats = (
        events.filter(is_device_kind("biogas") & is_received(as_of))
        .withColumn("grid_end", floor_time(reference_time(events, as_of=as_of), step))
        .withColumn("slot", when(bucket.between(grid_start, grid_end), bucket))
        .groupBy("device_id", "grid_end", "slot")
        .agg(
            struct(count("ph").alias("readings"), avg("ph").alias("ph")).alias(
                "observed"
            )
        )
    )
    bucket_entry = when(col("slot").isNotNull(), struct("slot", "observed"))
    observed = try_element_at("by_slot", "window_start")
    fill_window = Window.partitionBy("device_id", "grid_end").orderBy("window_start")
    return (
        bucket_stats.groupBy("device_id", "grid_end")
        .agg(map_from_entries(collect_list(bucket_entry)).alias("by_slot"))
        .withColumn("window_start", explode(sequence(grid_start, grid_end, lit(step))))
        .select(
            "device_id",
            "window_start",
            null_to_zero(observed["readings"]).alias("reading_count"),
            observed["ph"].alias("avg_ph"),
            last(observed["ph"], ignorenulls=True).over(fill_window).alias("filled_ph"),
        )
    )


def detect_ph_drops(readings: DataFrame, min_drop: float = SUDDEN_PH_DROP) -> DataFrame:
    """Detect sudden pH drops between consecutive digester `readings`."""
    ph_drop = F.round(col("previous_ph") - col("ph"), 3)
    is_sudden_drop = (col("previous_ph") > 0) & (ph_drop > min_drop)
    return with_lag_and_lead(
        readings.select(*PH_READING_COLUMNS), "ph", where=is_sudden_drop
    ).select(
        "event_id",
        "device_id",
        "event_time",
        "previous_ph",
        "ph",
        ph_drop.alias("ph_drop"),
        "gas_flow_m3h",
        "anomaly",
    )


def anomaly_crosstab(events: DataFrame) -> DataFrame:
    """Count each digester's anomalies by code; unknown codes count only towards the total."""
    return (
        events.filter(is_device_kind("biogas") & has_anomaly())
        .groupBy("device_id")
        .agg(
            *[count_anomaly_code(code).alias(code) for code in ANOMALY_CODES],
            count("*").alias("total_count"),
        )
    )


def _traffic_light_status(is_red: Column, is_amber: Column) -> Column:
    return first_match((is_red, RED), (is_amber, AMBER), otherwise=GREEN)


def _format_two_decimals(col_name: str) -> Column:
    return F.round(col(col_name).try_cast("decimal(30, 9)"), 2).cast("string")
