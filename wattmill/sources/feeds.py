"""Parse and validate upstream CSV feeds from a table of raw text lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr

from wattmill.functions.csv_text import (
    RANGED_TYPES,
    is_well_formed,
    split_fields,
    typed_value_sql,
)
from wattmill.functions.rules import first_match
from wattmill.operators.ordering import last_per_key
from wattmill.operators.projection import with_column_evaluated_once
from wattmill.session import run_concurrently, stage
from wattmill.sources.tables import column_types, read_table

# The fields of each feed, in file order. A feed consists of all files named `<feed>.csv`.
FEED_SCHEMAS = {
    "energy_needs": """read_at timestamp, zone_name string, consumption_kwh double,
        energy_type string, cost_eur double""",
    "wind_production": """turbine_id string, read_at timestamp, wind_speed_ms double,
        production_kwh double, turbine_state string""",
    "solar_production": """panel_id string, report_date date, zone_name string,
        production_kwh double, sun_hours double, yield_pct double""",
    "sensors": """sensor_id string, district string, sensor_type string, install_date date,
        sensor_state string, updated_at timestamp, latitude double, longitude double""",
    "sensor_readings": """sensor_id string, read_at timestamp, consumption_kwh double,
        voltage_v double, frequency_hz double, power_factor double, temperature_c double,
        signal_quality string""",
    "incidents": """incident_id string, sensor_id string, raised_at timestamp,
        incident_type string, severity string, resolved boolean, minutes_to_fix double,
        description string""",
    "faults": """fault_id string, asset_type string, zone_name string, severity string,
        nominal_mw int, lost_mw double, loss_pct double, repair_hours int, cause string,
        repair_state string, priority int, detected_at timestamp""",
    "storage_units": """battery_id string, zone_name string, site_name string, chemistry string,
        capacity_mwh int, charge_text string, health_pct double, unit_state string,
        service_date date, life_cycles int""",
    "source_production": """report_date date, plant_id string, energy_source string,
        production_kwh double, capacity_kwh int, cost_eur double""",
    "sector_consumption": "date_text string, sector string, consumption_kwh double, site_count int",
    "solar_parks": """report_date date, park_id string, park_type string, production_kwh double,
        irradiation_kwh_m2 double, temperature_c double, park_state string""",
    "wind_parks": """report_date date, park_code string, production_mwh double,
        wind_speed_ms double, run_state string""",
    "hydro_plants": """date_text string, plant_id string, production_kwh double,
        flow_m3_s double, level_m double, alert_code string""",
    "battery_readings": """read_at timestamp, battery_id string, site_id string, soc_pct double,
        power_mw double, temperature_c double, life_cycles int""",
    "device_specs": "device_id string, nominal_kw int, volume_m3 int, install_date date",
    "alert_history": "device_id string, alert_time timestamp, alert_type string, resolution string",
    "sensor_thresholds": """sensor_type string, max_consumption_kwh double, min_voltage_v int,
        max_voltage_v int""",
    "emission_factors": """energy_source string, kg_co2_per_kwh double, category string,
        goal_pct int""",
    "carbon_prices": "report_date date, eur_per_tonne double, volume_tonnes int, market string",
    "daily_weather": """report_date date, temperature_c double, sun_hours double,
        wind_speed_ms double, rain_mm double""",
    "esg_targets": """target_year int, reduction_pct int, renewable_target_pct int,
        max_tonnes double, rule_name string""",
}
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


def field_names(feed: str) -> list[str]:
    """List the fields of a feed in file order."""
    return list(column_types(FEED_SCHEMAS[feed]))


def is_feed_file() -> Column:
    """Return a predicate matching files that belong to a declared feed."""
    return col("file_name").isin([f"{feed}.csv" for feed in FEED_SCHEMAS])


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (col("line_no") != 1) & (col("line_text") != "")


def _split_lines(lines: DataFrame, feed: str) -> DataFrame:
    feed_lines = lines.filter((col("file_name") == f"{feed}.csv") & is_data_line())
    return with_column_evaluated_once(
        feed_lines, "fields", split_fields(col("line_text"))
    )


def _is_valid(feed: str) -> Column:
    field_types = column_types(FEED_SCHEMAS[feed]).values()
    is_valid = is_well_formed(col("line_text"), field_types)
    for index, type_name in enumerate(field_types):
        if type_name in RANGED_TYPES:
            field_sql = f"get(fields, {index})"
            is_valid &= expr(
                f"{field_sql} = '' OR try_cast({field_sql} AS {type_name}) IS NOT NULL"
            )
    return is_valid


def valid_records(
    lines: DataFrame, feed: str, origin: Sequence[str] = ("line_id", "folder")
) -> DataFrame:
    """Return typed records matching the schema of `feed`, with `origin` lineage columns first."""
    cast_exprs = [
        f"{typed_value_sql(f'get(fields, {index})', type_name)} AS {name}"
        for index, (name, type_name) in enumerate(
            column_types(FEED_SCHEMAS[feed]).items()
        )
    ]
    return (
        _split_lines(lines, feed)
        .filter(_is_valid(feed))
        .selectExpr(*origin, *cast_exprs)
    )


def get_rejected_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Return the data lines of `feed` that fail validation, each with a `reject_reason`."""
    has_expected_field_count = array_size("fields") == len(field_names(feed))
    reason = first_match((has_expected_field_count, BAD_VALUE), otherwise=BAD_SHAPE)
    rejected_df = _split_lines(lines, feed).filter(~_is_valid(feed))
    return rejected_df.withColumn("reject_reason", reason).drop("fields")


def get_latest_records(records: DataFrame, feed: str) -> DataFrame:
    """Return the last received record per key of a registry feed, keyed on its first field."""
    fields = field_names(feed)
    keyed_df = records.filter(col(fields[0]).isNotNull()).select("line_id", *fields)
    return last_per_key(keyed_df, fields[:1], ["line_id"]).drop("line_id")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the valid records of a feed from the `landing_lines` table in `data_dir`."""
    return valid_records(read_table(spark, data_dir, "landing_lines"), feed)


def read_registry(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the current snapshot of a registry feed, with one row per key."""
    return get_latest_records(read_feed(spark, data_dir, feed), feed)


def materialize_registries(
    spark: SparkSession, data_dir: str, *feeds: str
) -> list[DataFrame]:
    """Read several registries in one scan and materialize each of them.

    Joins are then planned from each registry's size rather than that of all landing lines.
    """
    is_requested_feed = col("file_name").isin([f"{feed}.csv" for feed in feeds])
    lines = stage(
        read_table(spark, data_dir, "landing_lines").filter(is_requested_feed)
    )
    registries = [
        get_latest_records(valid_records(lines, feed), feed) for feed in feeds
    ]
    return run_concurrently(
        spark, [partial(stage, registry) for registry in registries]
    )
