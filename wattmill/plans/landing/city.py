"""City sensor network monitoring: active sensors, readings, thresholds and incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    to_date,
    try_divide,
    when,
)

from wattmill.functions.numeric import null_to_zero, percent
from wattmill.functions.rules import label_rank
from wattmill.operators.ordering import group_key, last_per_key
from wattmill.operators.projection import explode_failed_checks, union_by_name
from wattmill.session import stage
from wattmill.sources.feeds import field_names

ACTIVE_STATE = "Actif"
# Incident severities, most urgent first.
SEVERITIES = ("Critique", "Haute", "Moyenne", "Faible")
# Alert operators when the network-wide percentage of inactive sensors exceeds this threshold.
MAX_INACTIVE_PCT = 10


def _is_active() -> Column:
    return col("sensor_state") == ACTIVE_STATE


def filter_active_sensors(sensors: DataFrame) -> DataFrame:
    """Return the active sensors from the current sensor registry."""
    return sensors.filter(_is_active())


def join_readings_to_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Inner join readings to `sensors`, adding each sensor's district and type."""
    return readings.join(sensors, "sensor_id").select(
        "line_id", *field_names("sensor_readings"), "district", "sensor_type"
    )


def threshold_breaches(
    readings: DataFrame, sensors: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return one row per reading and breached sensor-type threshold for the given `sensors`.

    Thresholds are joined to sensors first to avoid shuffling readings on a low-cardinality key.
    """
    sensor_thresholds = stage(
        sensors.select("sensor_id", "sensor_type").join(thresholds, "sensor_type")
    )

    def build_check(
        value_column: str, threshold_column: str, is_upper_bound: bool
    ) -> tuple[Column, dict[str, Column]]:
        value = col(value_column)
        threshold = col(threshold_column).cast("double")
        is_breach = value > threshold if is_upper_bound else value < threshold
        return is_breach, {"measured_value": value, "limit_value": threshold}

    checks = {
        "CONSUMPTION_HIGH": build_check(
            "consumption_kwh", "max_consumption_kwh", is_upper_bound=True
        ),
        "VOLTAGE_LOW": build_check("voltage_v", "min_voltage_v", is_upper_bound=False),
        "VOLTAGE_HIGH": build_check("voltage_v", "max_voltage_v", is_upper_bound=True),
    }
    return explode_failed_checks(
        readings.join(sensor_thresholds, "sensor_id"), "breach", checks
    ).select(
        "line_id",
        "breach",
        "sensor_id",
        "sensor_type",
        "read_at",
        "measured_value",
        "limit_value",
    )


def network_kpis(
    sensors: DataFrame, readings: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Compute percentages of active sensors, usable readings and resolved incidents by district."""
    reading_counts = readings.groupBy("sensor_id").agg(count("*").alias("readings"))
    incident_counts = incidents.groupBy("sensor_id").agg(
        count("*").alias("incidents"), count_if("resolved").alias("resolved")
    )

    def build_kpi_columns(
        denominator: Column, numerator: Column, *names: str
    ) -> list[Column]:
        metrics = (
            null_to_zero(denominator),
            null_to_zero(numerator),
            percent(null_to_zero(numerator), denominator),
        )
        return [metric.alias(name) for metric, name in zip(metrics, names, strict=True)]

    active_count = count_if(_is_active())
    usable_count = F.sum(when(_is_active(), col("readings")))
    return (
        sensors.join(reading_counts, "sensor_id", "left")
        .join(incident_counts, "sensor_id", "left")
        .groupBy("district")
        .agg(
            *build_kpi_columns(
                count("*"),
                active_count,
                "sensor_count",
                "active_sensors",
                "coverage_pct",
            ),
            *build_kpi_columns(
                F.sum("readings"),
                usable_count,
                "reading_count",
                "kept_readings",
                "kept_pct",
            ),
            *build_kpi_columns(
                F.sum("incidents"),
                F.sum("resolved"),
                "incident_count",
                "resolved_incidents",
                "resolution_pct",
            ),
        )
    )


def daily_performance(
    sensors: DataFrame, readings: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Aggregate consumption, reporting sensors, incidents and time to fix by district and day."""
    reading_events = readings.select("sensor_id", "read_at", "consumption_kwh")
    incident_events = incidents.select("sensor_id", "raised_at", "minutes_to_fix")
    daily_sensor_stats = (
        union_by_name([reading_events, incident_events])
        .groupBy(
            "sensor_id", to_date(coalesce("read_at", "raised_at")).alias("report_date")
        )
        .agg(
            F.sum("consumption_kwh").alias("kwh"),
            count("read_at").alias("readings"),
            count("raised_at").alias("incidents"),
            F.sum("minutes_to_fix").alias("minutes"),
            count("minutes_to_fix").alias("fixes"),
        )
        .dropna(subset="report_date")
    )
    district_lookup = sensors.select("sensor_id", group_key(["district"]).alias("area"))
    sensor_counts = district_lookup.groupBy("area").agg(
        count("*").alias("sensor_count")
    )
    daily_district_stats = (
        daily_sensor_stats.join(district_lookup, "sensor_id")
        .groupBy("area", "report_date")
        .agg(
            F.sum("kwh").alias("consumption_kwh"),
            count_if(col("readings") > 0).alias("reporting_sensors"),
            F.sum("incidents").alias("incident_count"),
            try_divide(F.sum("minutes"), F.sum("fixes")).alias("avg_minutes_to_fix"),
        )
    )
    return daily_district_stats.join(sensor_counts, "area").select(
        "area.district",
        "report_date",
        "consumption_kwh",
        "reporting_sensors",
        percent("reporting_sensors", "sensor_count").alias("availability_pct"),
        "incident_count",
        "avg_minutes_to_fix",
    )


def sensor_inventory(sensors: DataFrame) -> DataFrame:
    """Count the registered sensors by district and state."""
    return sensors.groupBy("district", "sensor_state").agg(
        count("*").alias("sensor_count")
    )


def incident_backlog(incidents: DataFrame) -> DataFrame:
    """Count open and resolved incidents by severity; a null `resolved` counts as neither."""
    rank = label_rank("severity", SEVERITIES).alias("severity_rank")
    return incidents.groupBy("severity", rank).agg(
        count("*").alias("incident_count"),
        count_if(~col("resolved")).alias("unresolved_count"),
        count_if("resolved").alias("resolved_count"),
    )


def operator_alerts(
    sensors: DataFrame, incidents: DataFrame, breaches: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Alert on too many inactive sensors, each critical incident and each sensor with a breach."""
    total_sensors = F.sum("sensor_count")
    inactive_pct = kpis.agg(
        percent(total_sensors - F.sum("active_sensors"), total_sensors).alias(
            "measured_value"
        )
    )
    network_alerts = inactive_pct.filter(
        col("measured_value") > MAX_INACTIVE_PCT
    ).withColumns({"alert_type": lit("inactive_sensors"), "subject": lit("network")})
    incident_columns = [
        "incident_id",
        "line_id",
        "sensor_id",
        "severity",
        "raised_at",
        "minutes_to_fix",
    ]
    incidents_with_id = incidents.select(incident_columns).dropna(subset="incident_id")
    incident_alerts = (
        last_per_key(incidents_with_id, ["incident_id"], ["line_id"])
        .filter(col("severity") == SEVERITIES[0])
        .select(
            lit("critical_incident").alias("alert_type"),
            col("incident_id").alias("subject"),
            "sensor_id",
            col("raised_at").alias("alert_time"),
            col("minutes_to_fix").alias("measured_value"),
        )
    )
    breach_alerts = breaches.groupBy("sensor_id").agg(
        lit("threshold_breach").alias("alert_type"),
        col("sensor_id").alias("subject"),
        F.max("read_at").alias("alert_time"),
        count("*").cast("double").alias("measured_value"),
    )
    district_lookup = stage(sensors.select("sensor_id", "district"))
    sensor_alerts = union_by_name([incident_alerts, breach_alerts]).join(
        district_lookup, "sensor_id", "left"
    )
    return union_by_name([network_alerts, sensor_alerts]).select(
        "alert_type", "subject", "district", "alert_time", "measured_value"
    )
