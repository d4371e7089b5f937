"""Entry points for the plant dashboards. All jobs read the `device_events` table in `data_dir`.

Dashboards of recent data take a lookback `period` and an `as_of` time for point-in-time queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from wattmill.functions.times import HOUR, MINUTE
from wattmill.plans.telemetry import biogas, fleet, solar, wind
from wattmill.plans.telemetry.events import in_daylight, is_device_kind
from wattmill.sources.feeds import read_feed, read_registry
from wattmill.sources.tables import read_table

# Default (as_of, period) pairs for an incident review.
DASHBOARD_SNAPSHOT_WINDOWS = (
    (datetime(2025, 3, 18, 11), HOUR),
    (datetime(2025, 3, 18, 12, 15), 10 * MINUTE),
    (datetime(2025, 3, 18, 12, 45), 30 * MINUTE),
)


def _read_events(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "device_events", where)


def solar_cockpit(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = 30 * MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each inverter's health score and status over the last `period`."""
    return solar.cockpit(_read_events(spark, data_dir), period, as_of=as_of)


def inverter_risk(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = 30 * MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Classify each inverter's maintenance risk, used to prioritise daily work orders."""
    return solar.assess_maintenance_risk(
        _read_events(spark, data_dir), period, as_of=as_of
    )


def solar_performance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual power as a percentage of theoretical power for each solar reading."""
    return solar.compute_performance_ratio(_read_events(spark, data_dir))


def inverter_underperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inverters that underperform their plant's median and estimate the power shortfall."""
    return solar.detect_underperformance(_read_events(spark, data_dir, in_daylight()))


def solar_production_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise solar production by inverter and by zone, to spot sustained underperformance."""
    return solar.compute_production_statistics(_read_events(spark, data_dir))


def solar_lowest_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest power readings that are not explained by low irradiance."""
    return solar.find_lowest_output(_read_events(spark, data_dir, in_daylight()))


def solar_power_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect power drops of over 30% between an inverter's consecutive daylight readings."""
    return solar.detect_power_drops(_read_events(spark, data_dir, in_daylight()))


def inverter_alert_log(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Combine recent inverter anomalies with closed alerts to reveal recurring faults."""
    history = read_feed(spark, data_dir, "alert_history")
    return solar.build_alert_log(
        _read_events(spark, data_dir), history, period, as_of=as_of
    )


def turbine_health(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = wind.HEALTH_PERIOD,
    as_of: datetime | None = None,
) -> DataFrame:
    """Classify each turbine's health by temperature and vibration over the last `period`."""
    return wind.health(_read_events(spark, data_dir), period, as_of=as_of)


def turbine_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's efficiency ratio in five-minute windows."""
    return wind.compute_efficiency(
        _read_events(spark, data_dir, wind.in_operating_wind_range())
    )


def turbine_recent_production(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = 10 * MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each turbine's average wind speed and power over the last `period`."""
    return wind.compute_recent_production(
        _read_events(spark, data_dir), period, as_of=as_of
    )


def turbine_stress_peaks(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each turbine's peak temperature and vibration per minute over the last `period`."""
    return wind.compute_stress_peaks(_read_events(spark, data_dir), period, as_of=as_of)


def biogas_cockpit(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = 30 * MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each digester's health score and status over the last `period`."""
    return biogas.cockpit(_read_events(spark, data_dir), period, as_of=as_of)


def biogas_risk(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = 15 * MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Identify digesters that need shutdown or monitoring, based on the last `period`."""
    return biogas.assess_process_risk(
        _read_events(spark, data_dir), period, as_of=as_of
    )


def biogas_zone_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each digester reading against the safe ranges of its four process metrics."""
    return biogas.zone_status(_read_events(spark, data_dir))


def biogas_ph_series(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Resample each digester's pH over the last hour to two-minute intervals, including gaps."""
    return biogas.resample_ph(_read_events(spark, data_dir), as_of=as_of)


def biogas_ph_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden pH drops in stored events, including late arrivals, for incident analysis."""
    return biogas.detect_ph_drops(
        _read_events(spark, data_dir).filter(is_device_kind("biogas"))
    )


def biogas_anomaly_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate anomalies by digester and anomaly type."""
    return biogas.anomaly_crosstab(_read_events(spark, data_dir))


def fleet_boards_as_of(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[datetime, timedelta]] = DASHBOARD_SNAPSHOT_WINDOWS,
) -> DataFrame:
    """Return a health snapshot of all devices for each `(as_of, period)` pair in `requests`."""
    return fleet.build_dashboards_as_of(_read_events(spark, data_dir), requests)


def dangerous_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings above the safety thresholds for temperature, vibration or hydrogen sulphide."""
    return fleet.dangerous_readings(_read_events(spark, data_dir, fleet.is_dangerous()))


def device_percentile_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute output percentiles to identify unstable inverters and digesters."""
    return fleet.compute_percentile_spread(_read_events(spark, data_dir))


def device_record_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's extreme readings and the operating conditions at the time."""
    return fleet.find_extreme_readings(_read_events(spark, data_dir))


def device_anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's anomalies, numbered in chronological order."""
    return fleet.build_anomaly_history(_read_events(spark, data_dir))


def device_capacity_factors(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute each registered device's capacity factor over the last `period`."""
    specs = read_registry(spark, data_dir, "device_specs")
    return fleet.compute_capacity_factors(
        _read_events(spark, data_dir), specs, period, as_of=as_of
    )


def fleet_anomaly_breakdown(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count anomalies and affected devices in the last `period` by device kind and anomaly code."""
    return fleet.compute_anomaly_breakdown(
        _read_events(spark, data_dir), period, as_of=as_of
    )


def plant_production_trend(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Aggregate each plant's recent power, gas flow and anomalies in two-minute windows."""
    return fleet.compute_production_trend(
        _read_events(spark, data_dir), period, as_of=as_of
    )


def fleet_completeness(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = 10 * MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Report inactive devices and message completeness per plant over the last `period`."""
    return fleet.compute_completeness(
        _read_events(spark, data_dir), period, as_of=as_of
    )


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each device's reporting gaps of more than five minutes, with start and end times."""
    return fleet.detect_outages(_read_events(spark, data_dir))


def latest_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest events per device kind as a preview of incoming data."""
    return fleet.get_latest_events(_read_events(spark, data_dir))
