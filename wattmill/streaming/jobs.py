"""Entry points that run the streaming jobs on the source tables in `data_dir`.

Each processes the available data and returns its output table, which is stored under `output_dir`
with its checkpoint. If `every` sets a trigger interval, such as `30 seconds`, the job keeps polling
the source; windowed jobs should then be given a `horizon` (watermark delay), such as `1 day`, after
which a window is closed. For any other source, instantiate the job class and call `start`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmill.plans.telemetry import fleet
from wattmill.plans.telemetry.events import is_device_kind
from wattmill.sources.feeds import read_registry
from wattmill.sources.lakehouse import Lakehouse
from wattmill.sources.messages import hub_lines
from wattmill.streaming import aggregates, ingest, monitors
from wattmill.streaming.intake import consume_table


def stream_hub_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode raw hub messages into one table per device kind and quarantine rejected lines."""
    job = ingest.HubIngest(Lakehouse(spark, output_dir))
    return consume_table(job, data_dir, "landing_lines", every, hub_lines)


def plant_supervision_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wind, solar and biogas dashboards from raw hub messages and return status counts.

    Ingestion is incremental, as in `stream_hub_ingest`, so later runs decode only new messages.
    """
    lakehouse = Lakehouse(spark, output_dir)
    job = ingest.HubIngest(lakehouse)
    consume_table(job, data_dir, "landing_lines", prepare=hub_lines)
    events_df = job.events()
    tables = {
        f"gold.{kind}_board": build_dashboard(events_df)
        for kind, build_dashboard in fleet.DASHBOARDS.items()
    }
    return fleet.summarize_device_status(
        dict(zip(fleet.DASHBOARDS, lakehouse.replace_all(tables)))
    )


def stream_dual_path_reconcile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write raw and transformed biogas messages and reconcile the two to detect data loss."""
    job = ingest.DualPathIngest(Lakehouse(spark, output_dir))
    return consume_table(
        job, data_dir, "landing_lines", every, lambda df: hub_lines(df, "biogas")
    )


def stream_reading_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of cleaned, deduplicated site readings."""
    job = ingest.DeduplicatedReadings(Lakehouse(spark, output_dir))
    return consume_table(job, data_dir, "site_readings", every)


def stream_plant_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Aggregate production per plant in five-minute windows, including late events."""
    job = aggregates.PlantProduction(Lakehouse(spark, output_dir), horizon)
    return consume_table(job, data_dir, "device_events", every)


def stream_turbine_health_sliding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Maintain each turbine's health history in 30-minute windows sliding every five minutes."""
    job = aggregates.SlidingTurbineHealth(Lakehouse(spark, output_dir), horizon)
    return consume_table(
        job,
        data_dir,
        "device_events",
        every,
        lambda df: df.filter(is_device_kind("wind")),
    )


def stream_active_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Count active devices per kind in ten-minute windows to help detect outages."""
    job = aggregates.ActiveDevices(Lakehouse(spark, output_dir), horizon)
    return consume_table(job, data_dir, "device_events", every)


def stream_device_utilisation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each device's power output relative to its registered capacity."""
    specs_df = read_registry(spark, data_dir, "device_specs")
    job = aggregates.DeviceUtilisation(Lakehouse(spark, output_dir), specs_df)
    return consume_table(job, data_dir, "device_events", every)


def stream_turbine_health_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the control room dashboard of turbine health over the last 30 minutes."""
    job = monitors.TurbineDashboard(Lakehouse(spark, output_dir))
    return consume_table(job, data_dir, "device_events", every)


def stream_ph_drops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record sudden digester pH drops once the watermark has passed the readings involved."""
    job = monitors.PhDrops(Lakehouse(spark, output_dir))
    is_biogas = is_device_kind("biogas")
    return consume_table(
        job, data_dir, "device_events", every, lambda df: df.filter(is_biogas)
    )


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert once per window on turbine overheating, low solar output and low digester pH."""
    job = monitors.ThresholdAlerts(Lakehouse(spark, output_dir))
    return consume_table(job, data_dir, "device_events", every)
