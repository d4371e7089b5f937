"""Source table schemas and the readers that apply them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from wattmill.session import prepare_session
from wattmill.sources.files import Folder

SCHEMAS = {
    "site_readings": """site_id string, time_text string, consumption_mw double,
        voltage_v double, frequency_hz double, sensor_status string""",
    "sites": """site_id string, site_type string, capacity_mw double, flexible boolean,
        baseline_mw double, curtailment_price_eur_mwh double, region_name string""",
    "maintenance_events": """site_id string, start_time timestamp, end_time timestamp,
        maintenance_type string, impact_pct int""",
    "market_prices": "quoted_at timestamp, price_eur_mwh double, volume_mwh int, market string",
    "weather_hours": """observed_at timestamp, temperature_c double, humidity_pct double,
        wind_speed_ms double, cloud_cover_pct double""",
    "flex_assets": """asset_id string, asset_kind string, site_id string, capacity_mwh double,
        rated_power_mw double, efficiency_pct double, max_cut_hours int""",
    "load_curves": """meter_id string, reading_date date, consumption_kwh double,
        max_power_kw double, voltage_avg_v double, reactive_power_kvar double""",
    "meters": """meter_id string, substation_id string, client_type string,
        contract_power_kva int, tariff string, install_date date""",
    "interventions": """meter_id string, intervention_date date, intervention_type string,
        outcome string, technician string""",
    "substations": """substation_id string, region_name string, city string, capacity_kva int,
        install_year int, latitude double, longitude double""",
    "substation_measures": """substation_id string, reading_date date,
        energy_injected_kwh double, energy_delivered_kwh double, loss_kwh double,
        loss_pct double, max_load_pct double, voltage_deviation_pct double""",
    "meter_labels": "meter_id string, true_label string",
    "meter_readings": """reading_id bigint, meter_id string, reading_date date,
        consumption_kwh double""",
    "substation_outflows": """reading_id bigint, substation_id string, reading_date date,
        delivered_kwh double""",
    "device_events": """event_id bigint, device_kind string, device_id string, plant_name string,
        event_time timestamp, ingested_at timestamp, anomaly string, zone_name string,
        capacity_kw int, power_kw double, wind_speed_ms double, ambient_temp_c double,
        rotor_rpm double, generator_temp_c double, vibration_mm_s double, nacelle_deg double,
        irradiance double, panel_temp_c double, voltage_v double, current_a double,
        efficiency_pct double, digester_temp_c double, ph double, gas_flow_m3h double,
        methane_pct double, co2_pct double, h2s_ppm double, substrate_pct double""",
    "landing_lines": """line_id bigint, folder string, file_name string, line_no int,
        landed_at timestamp, line_text string""",
}
# By default, a file stream ignores late files that are over a week older than the newest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def column_types(schema: str) -> dict[str, str]:
    """Map the column names of a flat schema such as `a int, b string` to their types."""
    return dict(column.split() for column in schema.split(","))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns.

    Sources use NaN for missing measurements, but Spark sorts NaN above every number.
    """
    columns = [
        f"nanvl({column}, NULL) AS {column}" if type_name == "double" else column
        for column, type_name in df.dtypes
    ]
    return df.selectExpr(*columns)


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: Column | None = None
) -> DataFrame:
    """Read a source table using its declared schema, with timestamps in UTC and NaN as null.

    Replacing NaN blocks predicate pushdown for downstream filters on double columns. A predicate
    passed as `where` is pushed down to the Parquet reader and can skip row groups. It is also
    applied before the replacement, so it must not select rows based on a missing measurement.
    """
    raw_df = (
        prepare_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )
    return (
        _nan_as_null(raw_df)
        if where is None
        else _nan_as_null(raw_df.filter(where)).filter(where)
    )


def stream_table(
    spark: SparkSession, input_path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table from `input_path`, a directory of incoming Parquet files or one file."""
    prepare_session(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob, so convert a single file's path to a glob.
    location = (
        f"{input_path[:-1]}[{input_path[-1]}]"
        if Folder(spark, input_path).file_version()
        else input_path
    )
    return _nan_as_null(reader.parquet(location))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]
