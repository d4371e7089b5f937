"""Fleet-wide analyses: hazards, extreme readings, anomaly history and data completeness."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from wattmill.functions.numeric import percent
from wattmill.functions.rules import first_match, map_values
from wattmill.functions.times import HOUR, MINUTE, floor_time
from wattmill.operators.ordering import with_running_totals, top_n_per_group
from wattmill.operators.projection import explode_failed_checks, union_by_name
from wattmill.plans.telemetry import biogas, solar, wind
from wattmill.plans.telemetry.events import (
    has_anomaly,
    in_daylight,
    is_device_kind,
    is_received,
    is_recent,
    reference_time,
    timestamp_literal,
    with_lag_and_lead,
)
from wattmill.session import materialize, stage

# Maps each hazard to (device kind, metric column, threshold).
HAZARD_THRESHOLDS = {
    "overheat": ("wind", "generator_temp_c", wind.CRITICAL_TEMP_C),
    "vibration": ("wind", "vibration_mm_s", wind.CRITICAL_VIBRATION),
    "h2s": ("biogas", "h2s_ppm", biogas.MAX_H2S_PPM),
}
# Health dashboard builder for each device kind.
DASHBOARDS = {"wind": wind.health, "solar": solar.cockpit, "biogas": biogas.cockpit}
PERCENTILES = (5, 10, 25, 50, 75, 90, 95)
MESSAGE_INTERVAL = timedelta(seconds=30)


def summarize_device_status(dashboards: Mapping[str, DataFrame]) -> DataFrame:
    """Count devices and sum their average power by device kind and health status."""
    device_dfs = [
        df.withColumn("device_kind", lit(kind)) for kind, df in dashboards.items()
    ]
    return (
        union_by_name(device_dfs)
        .groupBy("device_kind", "health_status")
        .agg(count("*").alias("device_count"), F.sum("avg_power_kw").alias("power_kw"))
    )


def build_dashboards_as_of(
    events: DataFrame, requests: Iterable[tuple[datetime, timedelta]]
) -> DataFrame:
    """Compute the health of all devices for each `(as_of, period)` pair in a single scan."""
    snapshots = {
        f"{as_of} {period}": (
            is_recent(events, period, as_of),
            {
                "as_of": timestamp_literal(as_of),
                "period_minutes": lit(period // MINUTE),
            },
        )
        for as_of, period in requests
    }
    if not snapshots:
        raise ValueError("Give at least one moment and period.")
    aggregates = {
        **wind.health_figures(),
        **solar.symptom_figures(),
        **biogas.health_aggregates(),
    }
    score = map_values(
        "device_kind", {"solar": solar.health_score(), "biogas": biogas.health_score()}
    )
    status_by_kind = {
        "wind": wind.health_status(),
        "solar": map_values("health_score", solar.HEALTH_STATUS),
        "biogas": map_values("health_score", biogas.HEALTH_STATUS),
    }
    group_keys = ["as_of", "period_minutes", "device_kind", "device_id"]
    output_cols = [
        "event_count",
        "last_event_time",
        "avg_power_kw",
        "health_score",
        "health_status",
    ]
    return (
        explode_failed_checks(
            events.filter(col("device_kind").isin(*status_by_kind)), "view", snapshots
        )
        .groupBy("view", *group_keys)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .withColumn("health_score", score)
        .withColumn("health_status", map_values("device_kind", status_by_kind))
        .select(*group_keys, *output_cols)
    )


def _hazard_checks() -> dict[str, tuple[Column, dict[str, Column]]]:
    return {
        hazard: (
            is_device_kind(kind) & (col(metric) > threshold),
            {"measured_value": col(metric)},
        )
        for hazard, (kind, metric, threshold) in HAZARD_THRESHOLDS.items()
    }


def is_dangerous() -> Column:
    """Return a predicate matching readings that exceed any hazard threshold."""
    return reduce(or_, [condition for condition, _ in _hazard_checks().values()])


def dangerous_readings(events: DataFrame) -> DataFrame:
    """Return one row per reading and exceeded hazard threshold."""
    return explode_failed_checks(events, "hazard", _hazard_checks()).select(
        "event_id",
        "hazard",
        "device_id",
        "plant_name",
        "event_time",
        "measured_value",
        "power_kw",
    )


def compute_percentile_spread(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles of daylight power per inverter and methane content per digester.

    The relative rank error is at most 1/`accuracy`. A wide spread indicates an
    unstable device.
    """
    metric = first_match(
        (in_daylight(), col("power_kw")), (is_device_kind("biogas"), col("methane_pct"))
    )
    fractions = [percentile / 100 for percentile in PERCENTILES]
    percentile_cols = {
        f"p{p:02}": col("sketch")[index] for index, p in enumerate(PERCENTILES)
    }
    spread = first_match(
        (is_device_kind("solar"), percentile_cols["p90"] - percentile_cols["p10"]),
        otherwise=percentile_cols["p95"] - percentile_cols["p05"],
    )
    return (
        events.filter(col("device_kind").isin("solar", "biogas") & metric.isNotNull())
        .select("device_kind", "device_id", metric.alias("value"))
        .groupBy("device_kind", "device_id")
        .agg(
            count("*").alias("value_count"),
            avg("value").alias("mean_value"),
            percentile_approx("value", fractions, accuracy).alias("sketch"),
        )
        .withColumns({**percentile_cols, "spread": spread})
        .drop("sketch")
    )


def find_extreme_readings(events: DataFrame) -> DataFrame:
    """Return each device's extreme readings with their context, flagging fleet-wide extremes."""
    power, h2s = col("power_kw"), col("h2s_ppm")
    has_daylight_power = in_daylight() & power.isNotNull()
    has_h2s = is_device_kind("biogas") & h2s.isNotNull()
    context_cols = [
        "irradiance",
        "panel_temp_c",
        "efficiency_pct",
        "ph",
        "digester_temp_c",
        "anomaly",
    ]

    def min_reading_by(condition: Column, value: Column, sort_key: Column) -> Column:
        order_cols = [sort_key.alias("order"), "event_time", "event_id"]
        return F.min(
            when(
                condition,
                struct(*order_cols, value.alias("record_value"), *context_cols),
            )
        )

    aggregates = {
        "max_power": min_reading_by(has_daylight_power, power, -power),
        "min_power": min_reading_by(has_daylight_power, power, power),
        "max_h2s": min_reading_by(has_h2s, h2s, -h2s),
    }
    device_extremes = materialize(
        events.filter(has_daylight_power | has_h2s)
        .groupBy("device_id")
        .agg(*[expr.alias(kind) for kind, expr in aggregates.items()])
        .unpivot("device_id", list(aggregates), "record_kind", "record")
        .filter(col("record").isNotNull())
    )
    fleet_extremes = device_extremes.groupBy("record_kind").agg(
        F.min("record")["event_id"].alias("winner")
    )
    detail_cols = [
        f"record.{name}"
        for name in ("record_value", "event_id", "event_time", *context_cols)
    ]
    is_fleet_extreme = col("record.event_id") == col("winner")
    # Safe to broadcast: there is only one row per record_kind.
    return device_extremes.join(broadcast(fleet_extremes), "record_kind").select(
        "record_kind",
        "device_id",
        *detail_cols,
        is_fleet_extreme.alias("is_fleet_record"),
    )


def build_anomaly_history(events: DataFrame) -> DataFrame:
    """Number each device's anomalies chronologically and add fleet-wide counts per anomaly type."""
    id_cols = ["event_id", "device_kind", "device_id"]
    detail_cols = ["event_time", "anomaly", "power_kw", "panel_temp_c"]
    anomalies = events.filter(has_anomaly()).select(*id_cols, *detail_cols)
    fleet_counts = anomalies.groupBy("device_kind", "anomaly").agg(
        count("*").alias("fleet_count")
    )
    numbered = with_running_totals(
        anomalies,
        ["event_time", "event_id"],
        so_far={"history_position": lit(1)},
        keys=["device_id"],
        in_all={"history_length": lit(1)},
    )
    return numbered.join(
        stage(fleet_counts), ["device_kind", "anomaly"], "left"
    ).select(
        *id_cols, "history_position", "history_length", *detail_cols, "fleet_count"
    )


def compute_anomaly_breakdown(
    events: DataFrame, period: timedelta = HOUR, as_of: datetime | None = None
) -> DataFrame:
    """Count anomalies and affected devices in the last `period` by device kind and anomaly code."""
    return (
        events.filter(has_anomaly() & is_recent(events, period, as_of))
        .groupBy("device_kind", "anomaly")
        .agg(
            count("*").alias("event_count"),
            count_distinct("device_id").alias("device_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def compute_production_trend(
    events: DataFrame,
    period: timedelta = HOUR,
    window_duration: timedelta = 2 * MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Sum power and gas flow per plant and time window over the last `period`."""
    return (
        events.filter(is_recent(events, period, as_of))
        .groupBy(
            "device_kind",
            "plant_name",
            floor_time("event_time", window_duration).alias("window_start"),
        )
        .agg(
            count("*").alias("event_count"),
            F.sum("power_kw").alias("total_power_kw"),
            F.sum("gas_flow_m3h").alias("total_gas_flow_m3h"),
            count_if(has_anomaly()).alias("anomaly_count"),
        )
    )


def compute_capacity_factors(
    events: DataFrame,
    specs: DataFrame,
    period: timedelta = HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute each registered device's capacity factor over the last `period`, as a percentage."""
    return (
        events.filter(is_recent(events, period, as_of))
        .groupBy("device_id")
        .agg(avg("power_kw").alias("avg_power_kw"))
        .join(specs.select("device_id", "nominal_kw", "install_date"), "device_id")
        .withColumn("capacity_factor_pct", percent("avg_power_kw", "nominal_kw"))
    )


def compute_completeness(
    events: DataFrame, period: timedelta = 10 * MINUTE, as_of: datetime | None = None
) -> DataFrame:
    """Report active and inactive devices and message volume per plant over the last `period`."""
    in_period = col("recent")
    device_activity = (
        events.filter(col("plant_name").isNotNull() & is_received(as_of))
        .withColumn("recent", is_recent(events, period, as_of))
        .groupBy(
            "plant_name",
            "device_id",
            when(in_period, col("anomaly")).alias("recent_code"),
        )
        .agg(
            count_if(in_period).alias("messages"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    plant_activity = device_activity.groupBy("plant_name").agg(
        collect_set("device_id").alias("known"),
        collect_set(when(col("messages") > 0, col("device_id"))).alias("active"),
        collect_set("recent_code").alias("codes"),
        F.sum("messages").alias("message_count"),
        F.max("last_event_time").alias("last_event_time"),
    )
    expected_messages = size("known") * (period / MESSAGE_INTERVAL)
    return plant_activity.select(
        "plant_name",
        size("known").cast("bigint").alias("known_devices"),
        size("active").cast("bigint").alias("active_devices"),
        sort_array("active").alias("active_ids"),
        sort_array(array_except("known", "active")).alias("silent_ids"),
        sort_array("codes").alias("anomaly_codes"),
        "message_count",
        "last_event_time",
        percent("message_count", expected_messages).alias("volume_pct"),
    )


def detect_outages(
    events: DataFrame, gap_threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find gaps between each device's messages; ongoing outages have a null `resumed_at`."""
    gap_start = col("event_time")
    resumed_at = col("next_event_time")
    gap_end = coalesce(resumed_at, reference_time(events))
    device_cols = ["device_kind", "device_id", "plant_name"]
    messages = events.select(*device_cols, "event_id", gap_start)
    return with_lag_and_lead(
        messages, "event_time", where=gap_end > gap_start + gap_threshold
    ).select(
        *device_cols,
        gap_start.alias("silent_since"),
        resumed_at.alias("resumed_at"),
        ((unix_micros(gap_end) - unix_micros(gap_start)) / 60e6).alias(
            "silent_minutes"
        ),
    )


def get_latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` events for each device kind."""
    newest_first = [desc("event_time"), desc("event_id")]
    return top_n_per_group(
        events, "recency_rank", newest_first, limit, ["device_kind"]
    ).select(
        "device_kind",
        "recency_rank",
        "event_id",
        "device_id",
        "plant_name",
        "event_time",
        "ingested_at",
        "power_kw",
        "anomaly",
    )
