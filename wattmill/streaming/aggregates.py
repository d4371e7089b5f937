"""Running aggregates over the event stream, upserted into tables so late events update them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from wattmill.functions.numeric import percent
from wattmill.operators.lookups import join_dimension
from wattmill.plans.telemetry import wind
from wattmill.plans.telemetry.events import has_anomaly, is_device_kind
from wattmill.sources.lakehouse import Lakehouse
from wattmill.streaming.job import StreamJob
from wattmill.streaming.sinks import UpsertTable


class RunningAggregate(StreamJob):
    """A stateful aggregation whose changed groups are upserted after each micro-batch.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """

    output_mode = "update"
    keys: tuple[str, ...]
    by_day: str | None = None

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self.table = UpsertTable(lakehouse, f"gold.{self.name}", self.keys, self.by_day)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class WindowedAggregate(RunningAggregate):
    """A running aggregate over event-time windows.

    By default there is no watermark: every event is included, however late, and every window stays
    in the disk-backed state store. `horizon` sets a watermark delay, such as `1 day`. Windows that
    much older than the latest event time are evicted from state and no longer updated; late events
    dropped as a result are logged. The delay must exceed any device's forward clock skew.
    """

    by_day = "window_start"

    def __init__(self, lakehouse: Lakehouse, horizon: str | None = None):
        super().__init__(lakehouse)
        self.horizon = horizon

    def per_window(
        self, events: DataFrame, window: Column, metrics: dict[str, Column]
    ) -> DataFrame:
        """Aggregate `metrics` by the table's keys, deriving `window_start` from `window`."""
        if self.horizon:
            events = events.withWatermark("event_time", self.horizon)
        group_keys = [key for key in self.keys if key != "window_start"]
        return (
            events.groupBy(*group_keys, window)
            .agg(*[metric.alias(name) for name, metric in metrics.items()])
            .select(*group_keys, col("window.start").alias("window_start"), *metrics)
        )


class PlantProduction(WindowedAggregate):
    """Production, quality and anomaly metrics per plant in five-minute tumbling windows."""

    name = "plant_production"
    keys = ("device_kind", "plant_name", "window_start")
    inputs = (
        *("device_kind", "plant_name", "event_time"),
        *("power_kw", "irradiance", "methane_pct", "ph", "anomaly"),
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        metrics = {
            "event_count": count("*"),
            "total_power_kw": F.sum("power_kw"),
            "avg_irradiance": avg("irradiance"),
            "avg_methane_pct": avg("methane_pct"),
            "avg_ph": avg("ph"),
            "anomaly_count": count_if(has_anomaly()),
        }
        return self.per_window(stream, F.window("event_time", "5 minutes"), metrics)


class SlidingTurbineHealth(WindowedAggregate):
    """Health metrics per turbine over 30-minute windows that slide every five minutes."""

    name = "turbine_health_windows"
    keys = ("device_id", "window_start")
    inputs = ("device_kind", *wind.HEALTH_READING_COLUMNS)

    def transform(self, stream: DataFrame) -> DataFrame:
        metrics = {
            "event_count": count("*"),
            "max_temp_c": F.max("generator_temp_c"),
            "max_vibration": F.max("vibration_mm_s"),
            "avg_power_kw": avg("power_kw"),
        }
        window = F.window("event_time", "30 minutes", "5 minutes")
        windowed_df = self.per_window(
            stream.filter(is_device_kind("wind")), window, metrics
        )
        return windowed_df.withColumn("health_status", wind.health_status())


class ActiveDevices(WindowedAggregate):
    """Distinct count of active devices per device kind in ten-minute tumbling windows.

    A theta sketch keeps the state per window bounded. It is exact up to 16,384 devices and has a
    standard error below 1% beyond that, regardless of message order or duplicates.
    """

    name = "active_devices"
    keys = ("device_kind", "window_start")
    inputs = ("device_kind", "device_id", "event_time")

    def transform(self, stream: DataFrame) -> DataFrame:
        device_sketch = theta_sketch_agg(xxhash64("device_id"), lgNomEntries=14)
        metrics = {
            "message_count": count("*"),
            "last_event_time": F.max("event_time"),
            "active_devices": theta_sketch_estimate(device_sketch),
        }
        return self.per_window(stream, F.window("event_time", "10 minutes"), metrics)


class DeviceUtilisation(RunningAggregate):
    """Mean power as a percentage of nominal power per registered device, over the whole stream.

    The registry may change between runs; each device's row uses the entry joined in its latest
    micro-batch. Unregistered devices are also aggregated, so late registration loses no history.
    """

    name = "device_utilisation"
    keys = ("device_id",)
    inputs = ("event_id", "device_id", "power_kw", "gas_flow_m3h")

    def __init__(self, lakehouse: Lakehouse, specs: DataFrame):
        super().__init__(lakehouse)
        self.specs = lakehouse.replace("silver.device_specs", specs)

    def transform(self, stream: DataFrame) -> DataFrame:
        registry = self.specs.withColumn("registered", lit(True))
        events = join_dimension(
            stream, registry, "device_id", spread_by="event_id", how="left"
        )
        latest_spec_exprs = [
            max_by(name, "batch_time").alias(name) for name in registry.columns[1:]
        ]
        return (
            events.withColumn("batch_time", current_timestamp())
            .groupBy("device_id")
            .agg(
                *latest_spec_exprs,
                count("*").alias("event_count"),
                avg("power_kw").alias("avg_power_kw"),
                avg("gas_flow_m3h").alias("avg_gas_flow_m3h"),
            )
            .filter("registered")
            .drop("registered")
            .withColumn("utilisation_pct", percent("avg_power_kw", "nominal_kw"))
        )
