"""Health and efficiency of wind turbines."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from wattmill.functions.rules import first_match
from wattmill.functions.times import HOUR, MINUTE, floor_time
from wattmill.plans.telemetry.events import is_device_kind, filter_recent_events

# Alert thresholds for generator temperature (degrees C) and vibration (mm/s).
CRITICAL_TEMP_C, CRITICAL_VIBRATION = 95, 8
WARNING_TEMP_C, WARNING_VIBRATION = 85, 6
# Wind speed range (m/s) in which a turbine is expected to generate power.
OPERATING_WIND_RANGE_MS = (4, 20)
HEALTH_PERIOD = 30 * MINUTE
HEALTH_READING_COLUMNS = (
    "device_id",
    "event_time",
    "generator_temp_c",
    "vibration_mm_s",
    "power_kw",
)


def health_status() -> Column:
    """Classify a turbine's health from its `max_temp_c` and `max_vibration`."""
    temperature = col("max_temp_c")
    vibration = col("max_vibration")
    return first_match(
        (
            (temperature > CRITICAL_TEMP_C) | (vibration > CRITICAL_VIBRATION),
            "CRITIQUE",
        ),
        ((temperature > WARNING_TEMP_C) | (vibration > WARNING_VIBRATION), "ATTENTION"),
        otherwise="NORMAL",
    )


def health_figures() -> dict[str, Column]:
    """Return the aggregate expressions for turbine health, keyed by output column name."""
    return {
        "event_count": count("*"),
        "last_event_time": F.max("event_time"),
        "avg_temp_c": avg("generator_temp_c"),
        "max_temp_c": F.max("generator_temp_c"),
        "avg_vibration": avg("vibration_mm_s"),
        "max_vibration": F.max("vibration_mm_s"),
        "avg_power_kw": avg("power_kw"),
    }


def build_health_dashboard(turbine_events: DataFrame) -> DataFrame:
    """Compute each turbine's health metrics and status over all of the given events."""
    aggregates = [expr.alias(name) for name, expr in health_figures().items()]
    turbine_stats = turbine_events.groupBy("device_id").agg(*aggregates)
    return turbine_stats.withColumn("health_status", health_status())


def health(
    events: DataFrame, period: timedelta = HEALTH_PERIOD, as_of: datetime | None = None
) -> DataFrame:
    """Compute each turbine's health metrics and status over the last `period`."""
    return build_health_dashboard(filter_recent_events(events, "wind", period, as_of))


def in_operating_wind_range() -> Column:
    """Return a predicate matching turbine events within the operating wind speed range."""
    return is_device_kind("wind") & col("wind_speed_ms").between(
        *OPERATING_WIND_RANGE_MS
    )


def compute_efficiency(
    events: DataFrame, window_duration: timedelta = 5 * MINUTE
) -> DataFrame:
    """Normalise power by the cube of average wind speed, which available wind power scales with."""
    return (
        events.filter(in_operating_wind_range())
        .groupBy(
            "device_id", floor_time("event_time", window_duration).alias("window_start")
        )
        .agg(*_production_aggregates())
        .withColumn(
            "efficiency_ratio", 1000 * col("avg_power_kw") / F.pow("avg_wind_ms", 3)
        )
    )


def compute_recent_production(
    events: DataFrame, period: timedelta = 10 * MINUTE, as_of: datetime | None = None
) -> DataFrame:
    """Compute each turbine's average wind speed and power over the last `period`."""
    return (
        filter_recent_events(events, "wind", period, as_of)
        .groupBy("device_id")
        .agg(*_production_aggregates())
    )


def compute_stress_peaks(
    events: DataFrame,
    period: timedelta = HOUR,
    window_duration: timedelta = MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute peak temperature and vibration per turbine and time window over the last `period`."""
    return (
        filter_recent_events(events, "wind", period, as_of)
        .groupBy(
            "device_id", floor_time("event_time", window_duration).alias("window_start")
        )
        .agg(
            F.max("generator_temp_c").alias("max_temp_c"),
            F.max("vibration_mm_s").alias("max_vibration"),
        )
    )


def _production_aggregates() -> list[Column]:
    return [
        count("*").alias("event_count"),
        avg("wind_speed_ms").alias("avg_wind_ms"),
        avg("power_kw").alias("avg_power_kw"),
    ]
