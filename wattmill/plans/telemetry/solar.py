"""Health, performance and incidents of solar inverters."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    when,
)

from wattmill.functions.numeric import percent, settled
from wattmill.functions.rules import first_match, map_values
from wattmill.functions.times import HOUR, MINUTE
from wattmill.operators.ordering import lower_median, top_n_per_group
from wattmill.operators.projection import union_by_name
from wattmill.plans.telemetry.events import (
    count_anomaly_code,
    has_anomaly,
    in_daylight,
    is_device_kind,
    filter_recent_events,
    with_lag_and_lead,
)
from wattmill.session import materialize

# Fraction of irradiance that a healthy panel converts to power.
PANEL_EFFICIENCY = 0.215
# Dashboard status label for each health score.
HEALTH_STATUS = {
    0: "PANNE",
    25: "CRITIQUE",
    50: "DEGRADE",
    60: "ATTENTION",
    70: "ATTENTION",
    85: "SURVEILLER",
    100: "OPERATIONNEL",
}
# The smallest drop that exceeds 30% when rounded to one decimal place.
SUDDEN_DROP_PCT = 30.05
# An inverter underperforms if it falls below this fraction of its plant's median performance.
UNDERPERFORMANCE_RATIO = 0.9


def symptom_figures() -> dict[str, Column]:
    """Return the aggregate expressions for inverter health, keyed by output column name."""
    return {
        "zone_name": F.max("zone_name"),
        "capacity_kw": F.max("capacity_kw"),
        "avg_power_kw": avg("power_kw"),
        "avg_efficiency_pct": avg("efficiency_pct"),
        "max_panel_temp_c": F.max("panel_temp_c"),
        "capacity_factor_pct": percent(avg("power_kw"), F.max("capacity_kw")),
        "anomaly_count": count_if(has_anomaly()),
        "fault_count": count_anomaly_code("inverter_fault"),
        "overheat_count": count_anomaly_code("overheat"),
        "dust_count": count_anomaly_code("dust_buildup"),
    }


def _aggregate_health_metrics(
    events: DataFrame, period: timedelta, as_of: datetime | None
) -> DataFrame:
    aggregates = [expr.alias(name) for name, expr in symptom_figures().items()]
    return (
        filter_recent_events(events, "solar", period, as_of)
        .groupBy("device_id")
        .agg(*aggregates)
    )


def health_score() -> Column:
    """Score an inverter's health from 0 to 100 based on its worst `symptom_figures` metric."""
    return first_match(
        (col("fault_count") > 0, 0),
        (col("overheat_count") > 2, 25),
        (col("anomaly_count") > 5, 50),
        (col("avg_efficiency_pct") < 12, 60),
        (col("capacity_factor_pct") < 30, 70),
        (col("capacity_factor_pct") < 50, 85),
        otherwise=100,
    )


def cockpit(
    events: DataFrame, period: timedelta = 30 * MINUTE, as_of: datetime | None = None
) -> DataFrame:
    """Score each inverter's health over the last `period`."""
    return (
        _aggregate_health_metrics(events, period, as_of)
        .withColumn("health_score", health_score())
        .withColumn("health_status", map_values("health_score", HEALTH_STATUS))
    )


def assess_maintenance_risk(
    events: DataFrame, period: timedelta = 30 * MINUTE, as_of: datetime | None = None
) -> DataFrame:
    """Return each inverter's most severe maintenance risk over the last `period`."""
    risk_level = first_match(
        (col("fault_count") > 0, "CRITIQUE - Panne onduleur"),
        (col("max_panel_temp_c") > 75, "ELEVE - Surchauffe"),
        (col("anomaly_count") > 3, "ELEVE - Anomalies frequentes"),
        (col("avg_efficiency_pct") < 12, "MOYEN - Rendement faible"),
        otherwise="NORMAL",
    )
    return _aggregate_health_metrics(events, period, as_of).select(
        "device_id",
        "avg_efficiency_pct",
        "max_panel_temp_c",
        "fault_count",
        "anomaly_count",
        risk_level.alias("risk_level"),
    )


def _theoretical_kw() -> Column:
    return col("irradiance") * (col("capacity_kw") / 1000) * PANEL_EFFICIENCY


def compute_performance_ratio(events: DataFrame) -> DataFrame:
    """Compute each reading's power as a percentage of theoretical power; 0% at zero irradiance."""
    theoretical_kw = _theoretical_kw()
    ratio = when(theoretical_kw > 0, percent("power_kw", theoretical_kw)).otherwise(0.0)
    return events.filter(is_device_kind("solar")).select(
        "event_id",
        "device_id",
        "event_time",
        "power_kw",
        "anomaly",
        theoretical_kw.alias("theoretical_kw"),
        ratio.alias("performance_ratio_pct"),
    )


def detect_underperformance(
    events: DataFrame, threshold_ratio: float = UNDERPERFORMANCE_RATIO
) -> DataFrame:
    """Compare each inverter's daylight performance with the median for its plant.

    Inverters in a plant share weather and age, so a sustained shortfall indicates soiling or
    degradation that raises no anomaly code.
    """
    performance = col("performance_pct")
    plant_median = col("plant_performance_pct")
    inverter_stats = materialize(
        events.filter(in_daylight() & (col("capacity_kw") > 0))
        .dropna(subset=["plant_name", "power_kw"])
        .groupBy("plant_name", "device_id")
        .agg(
            count("*").alias("reading_count"),
            avg("power_kw").alias("avg_power_kw"),
            avg(_theoretical_kw()).alias("theoretical_kw"),
        )
        .withColumn("performance_pct", percent("avg_power_kw", "theoretical_kw"))
    )
    plant_stats = lower_median(
        inverter_stats, ["plant_name"], "performance_pct", "plant_performance_pct"
    )
    return (
        inverter_stats.join(plant_stats, "plant_name")
        .withColumn(
            "shortfall_kw", col("theoretical_kw") * (plant_median - performance) / 100
        )
        .withColumn(
            "is_lagging", settled(performance - threshold_ratio * plant_median) < 0
        )
        .drop("theoretical_kw")
    )


def compute_production_statistics(events: DataFrame) -> DataFrame:
    """Compute production statistics per inverter and per zone in a single scan."""
    is_zone_level = col("by_zone") == 1
    aggregates = {
        "event_count": count("*"),
        "total_power_kw": F.sum("power_kw"),
        "avg_power_kw": avg("power_kw"),
        "min_power_kw": F.min("power_kw"),
        "max_power_kw": F.max("power_kw"),
        "avg_efficiency_pct": avg("efficiency_pct"),
        "avg_panel_temp_c": avg("panel_temp_c"),
        "anomaly_count": count_if(has_anomaly()),
    }
    return (
        events.filter(is_device_kind("solar"))
        .groupingSets([["device_id"], ["zone_name"]], "device_id", "zone_name")
        .agg(
            grouping("device_id").alias("by_zone"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .select(
            when(is_zone_level, "zone").otherwise("inverter").alias("group_kind"),
            coalesce("device_id", "zone_name").alias("group_name"),
            *aggregates,
        )
    )


def find_lowest_output(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the daylight readings with the lowest power, breaking ties by earliest event time."""
    context_cols = [
        "device_id",
        "event_time",
        "power_kw",
        "irradiance",
        "panel_temp_c",
        "anomaly",
    ]
    readings = events.filter(in_daylight() & col("power_kw").isNotNull())
    lowest_readings = top_n_per_group(
        readings, "low_rank", ["power_kw", "event_time", "event_id"], limit
    )
    return lowest_readings.select("event_id", "low_rank", *context_cols)


def detect_power_drops(
    events: DataFrame, min_drop_pct: float = SUDDEN_DROP_PCT
) -> DataFrame:
    """Detect sudden power drops between an inverter's consecutive daylight readings."""
    readings = events.filter(in_daylight()).select(
        "event_id", "device_id", "event_time", "power_kw", "anomaly"
    )
    previous_power = col("previous_power_kw")
    drop_pct = percent(previous_power - col("power_kw"), previous_power)
    is_sudden_drop = (previous_power > 0) & (settled(drop_pct) >= min_drop_pct)
    return with_lag_and_lead(readings, "power_kw", where=is_sudden_drop).select(
        "event_id",
        "device_id",
        "event_time",
        "previous_power_kw",
        "power_kw",
        "next_power_kw",
        drop_pct.alias("drop_pct"),
        "anomaly",
    )


def build_alert_log(
    events: DataFrame,
    history: DataFrame,
    period: timedelta = HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Union closed alerts with open alerts derived from anomalies in the last `period`."""
    closed_alerts = history.select(
        lit("history").alias("origin"),
        "device_id",
        "alert_time",
        "alert_type",
        "resolution",
    )
    open_alerts = (
        filter_recent_events(events, "solar", period, as_of)
        .filter(has_anomaly())
        .groupBy("device_id", col("anomaly").alias("alert_type"))
        .agg(F.max("event_time").alias("alert_time"), count("*").alias("occurrences"))
        .withColumns({"origin": lit("live"), "resolution": lit("En attente")})
    )
    return union_by_name([closed_alerts, open_alerts])
