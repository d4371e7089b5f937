"""Entry points for the landing zone jobs. All read `landing_lines` from `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmill.plans.landing import (
    bronze,
    city,
    crisis,
    factory,
    failures,
    folders,
    monitoring,
)
from wattmill.session import stage
from wattmill.sources.deliveries import write_landing_files
from wattmill.sources.feeds import read_feed, read_registry
from wattmill.sources.lakehouse import Lakehouse
from wattmill.sources.tables import read_table

FAILURE_RISK = "gold.sensor_failure_risk"
CRISIS_PRIORITIES = "gold.crisis_priorities"


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def landing_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV feeds into typed tables, quarantine invalid lines and return both counts per feed."""
    return bronze.load_all_feeds(
        Lakehouse(spark, output_dir), _read_landing_lines(spark, data_dir)
    )


def landing_folder_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write factory deliveries as landing files, ingest the new ones and audit each delivery."""
    lakehouse = Lakehouse(spark, output_dir)
    ingest = folders.FolderIngest(lakehouse, lakehouse.folder("landing.factory"))
    write_landing_files(
        folders.filter_factory_lines(
            ingest.not_yet_taken(_read_landing_lines(spark, data_dir))
        ),
        ingest.root,
    )
    return ingest.run()


def city_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_at: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Build all tables for the city's sensor network and return the operator alerts.

    The stages are `bronze`, `silver` and `gold`. Use `start_at` and `stop_after` to run a range of
    stages, for example to resume an interrupted run.
    """
    return monitoring.CityMonitoringPipeline(spark, data_dir, output_dir).run(
        start_at, stop_after
    )


def active_sensor_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the active city sensors and their readings.

    A registry with no active sensors most likely indicates a bad delivery. In that case the job
    returns no rows and leaves the previously stored readings unchanged.
    """
    lakehouse = Lakehouse(spark, output_dir)
    sensors, readings = bronze.store_feeds(
        lakehouse, _read_landing_lines(spark, data_dir), ["sensors", "sensor_readings"]
    )
    return monitoring.store_active_sensors(lakehouse, sensors, readings)


def sensor_threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from active sensors that breach a limit in the threshold registry."""
    return city.threshold_breaches(
        read_feed(spark, data_dir, "sensor_readings"),
        city.filter_active_sensors(read_registry(spark, data_dir, "sensors")),
        read_registry(spark, data_dir, "sensor_thresholds"),
    )


def sensor_network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monitoring and incident resolution KPIs per district."""
    return city.network_kpis(
        read_registry(spark, data_dir, "sensors"),
        read_feed(spark, data_dir, "sensor_readings"),
        read_feed(spark, data_dir, "incidents"),
    )


def district_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily consumption, sensor availability and incident metrics per district."""
    return city.daily_performance(
        read_registry(spark, data_dir, "sensors"),
        read_feed(spark, data_dir, "sensor_readings"),
        read_feed(spark, data_dir, "incidents"),
    )


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensors in each district that are active, faulty or under maintenance."""
    return city.sensor_inventory(read_registry(spark, data_dir, "sensors"))


def incident_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unresolved sensor incidents by severity."""
    return city.incident_backlog(read_feed(spark, data_dir, "incidents"))


def sensor_failure_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each active sensor's hourly failure risk and the model's evaluation metrics."""
    lakehouse = Lakehouse(spark, output_dir)
    active_sensors = stage(
        city.filter_active_sensors(read_registry(spark, data_dir, "sensors"))
    )
    readings = city.join_readings_to_sensors(
        read_feed(spark, data_dir, "sensor_readings"), active_sensors
    )
    predictions = failures.failure_risk(
        readings, read_feed(spark, data_dir, "incidents")
    )
    stored_predictions = lakehouse.replace(
        FAILURE_RISK, predictions, by_day="hour_start"
    )
    lakehouse.report("sensor_failure_model", failures.evaluate(stored_predictions))
    return stored_predictions


def crisis_priorities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the crisis feeds, then write each crisis's faults ranked by repair priority."""
    lakehouse = Lakehouse(spark, output_dir)
    faults, _ = bronze.store_feeds(
        lakehouse, _read_landing_lines(spark, data_dir), ["faults", "storage_units"]
    )
    return lakehouse.replace(CRISIS_PRIORITIES, crisis.repair_priorities(faults))


def crisis_backup_batteries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage units that can supply power immediately in each crisis."""
    return crisis.backup_batteries(read_feed(spark, data_dir, "storage_units"))


def crisis_situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the severity and battery backup duration for each crisis."""
    faults, units = [
        read_feed(spark, data_dir, feed) for feed in ("faults", "storage_units")
    ]
    return crisis.situation_report(faults, units)


def factory_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factories' daily energy self-sufficiency and deficit."""
    feed_names = ("energy_needs", "wind_production", "solar_production")
    return factory.energy_balance(
        *[read_feed(spark, data_dir, feed) for feed in feed_names]
    )


def factory_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours of the day with the highest factory consumption."""
    return factory.peak_hours(read_feed(spark, data_dir, "energy_needs"))


def factory_panel_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise factory solar panels and their output by mounting zone."""
    return factory.panel_zones(read_feed(spark, data_dir, "solar_production"))


def factory_wind_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a wind-based forecast of factory turbine output on held-out hours."""
    return factory.wind_forecast(read_feed(spark, data_dir, "wind_production"))


def turbine_output_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly output variability of each factory turbine."""
    return factory.turbine_variability(read_feed(spark, data_dir, "wind_production"))


def turbine_output_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return factory turbine readings that are impossible or implausibly high."""
    return factory.turbine_outliers(read_feed(spark, data_dir, "wind_production"))
