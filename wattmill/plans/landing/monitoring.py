"""Staged pipeline for the city's sensor network, from landing files to operator alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from wattmill.operators.projection import union_by_name
from wattmill.plans.landing import city
from wattmill.plans.stages import StagedPipeline
from wattmill.sources import feeds
from wattmill.sources.lakehouse import Lakehouse
from wattmill.sources.tables import read_table

log = logging.getLogger(__name__)

FEEDS = ("sensors", "sensor_readings", "incidents", "sensor_thresholds")
QUARANTINE = "quarantine.city_lines"
ACTIVE_SENSORS = "silver.active_sensors"
ACTIVE_SENSOR_READINGS = "silver.active_sensor_readings"
BREACHES = "gold.sensor_threshold_breaches"
KPIS = "gold.sensor_network_kpis"
BACKLOG = "gold.incident_backlog"
ALERTS = "gold.city_alerts"


def store_active_sensors(
    lakehouse: Lakehouse, sensors: DataFrame, readings: DataFrame
) -> DataFrame:
    """Write active sensors and, if any, their readings partitioned by day; return the readings."""
    latest_active = city.filter_active_sensors(
        feeds.get_latest_records(sensors, "sensors")
    )
    active_sensors = lakehouse.replace(ACTIVE_SENSORS, latest_active)
    active_readings = city.join_readings_to_sensors(readings, active_sensors)
    if active_sensors.isEmpty():
        log.warning("No sensor is active, so %s is not written", ACTIVE_SENSOR_READINGS)
        return active_readings.limit(0)
    return lakehouse.replace(ACTIVE_SENSOR_READINGS, active_readings, by_day="read_at")


class CityMonitoringPipeline(StagedPipeline):
    """Build the bronze, silver and gold tables for the city's sensors."""

    name = "city"
    stages = ("bronze", "silver", "gold")
    tables = (
        *[f"bronze.{feed}" for feed in FEEDS],
        *(
            QUARANTINE,
            ACTIVE_SENSORS,
            ACTIVE_SENSOR_READINGS,
            BREACHES,
            KPIS,
            BACKLOG,
            ALERTS,
        ),
    )

    def bronze(self) -> None:
        """Write the valid records of the four feeds and quarantine the rejected lines."""
        lines = read_table(self.lakehouse.spark, self.data_dir, "landing_lines")
        tables = {f"bronze.{feed}": feeds.valid_records(lines, feed) for feed in FEEDS}
        rejected = union_by_name(
            [feeds.get_rejected_lines(lines, feed) for feed in FEEDS]
        )
        self.lakehouse.replace_all({**tables, QUARANTINE: rejected})

    def silver(self) -> None:
        """Write the active sensors and their readings."""
        store_active_sensors(
            self.lakehouse, *self.read_bronze("sensors", "sensor_readings")
        )

    def gold(self) -> None:
        """Write the threshold breaches, KPIs and incident backlog, then the operator alerts."""
        lakehouse = self.lakehouse
        sensor_records, readings, incidents, threshold_records = self.read_bronze(
            *FEEDS
        )
        sensors = feeds.get_latest_records(sensor_records, "sensors")
        thresholds = feeds.get_latest_records(threshold_records, "sensor_thresholds")
        active_sensors = lakehouse.read(ACTIVE_SENSORS)
        active_readings = (
            readings.limit(0)
            if active_sensors.isEmpty()
            else lakehouse.read(ACTIVE_SENSOR_READINGS)
        )
        breaches, kpis, _ = lakehouse.replace_all(
            {
                BREACHES: city.threshold_breaches(
                    active_readings.drop("sensor_type"), active_sensors, thresholds
                ),
                KPIS: city.network_kpis(sensors, readings, incidents),
                BACKLOG: city.incident_backlog(incidents),
            }
        )
        lakehouse.replace(
            ALERTS, city.operator_alerts(sensors, incidents, breaches, kpis)
        )

    def result(self) -> DataFrame:
        """Read the stored alerts."""
        return self.lakehouse.read(ALERTS)
