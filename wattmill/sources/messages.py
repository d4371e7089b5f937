"""Formats and strict decoding of the JSON messages that devices send to the hub."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    shiftleft,
    transform,
    when,
    xxhash64,
)

from wattmill.functions.rules import map_values
from wattmill.functions.times import parse_zoned_time
from wattmill.operators.projection import with_column_evaluated_once

HUB_LINE_COLUMNS = ("line_id", "device_kind", "ingested_at", "line_text")
TIME_FIELD = "Timestamp"


@dataclass(frozen=True)
class MessageFormat:
    """Mapping from one device kind's JSON fields to table column names."""

    texts: dict[str, str]
    measures: dict[str, str]
    main_temperature: str

    @property
    def column_names(self) -> dict[str, str]:
        """Map every declared field to its column name."""
        return {TIME_FIELD: "event_time", **self.texts, **self.measures}

    @property
    def id_field(self) -> str:
        """Return the name of the JSON field that holds the device ID."""
        return next(
            field for field, column in self.texts.items() if column == "device_id"
        )


FORMATS = {
    "wind": MessageFormat(
        texts={"TurbineId": "device_id", "ParkName": "plant_name"},
        measures={
            "PowerOutputKW": "power_kw",
            "WindSpeedMs": "wind_speed_ms",
            "AmbientTempC": "ambient_temp_c",
            "RotorRPM": "rotor_rpm",
            "GeneratorTempC": "generator_temp_c",
            "VibrationMmS": "vibration_mm_s",
            "NacelleOrientation": "nacelle_deg",
        },
        main_temperature="generator_temp_c",
    ),
    "solar": MessageFormat(
        texts={
            "InverterId": "device_id",
            "FarmName": "plant_name",
            "Zone": "zone_name",
            "Anomaly": "anomaly",
        },
        measures={
            "PowerOutputKW": "power_kw",
            "WindSpeedMs": "wind_speed_ms",
            "AmbientTempC": "ambient_temp_c",
            "Irradiance": "irradiance",
            "PanelTempC": "panel_temp_c",
            "Voltage": "voltage_v",
            "Current": "current_a",
            "Efficiency": "efficiency_pct",
            "CapacityKW": "capacity_kw",
        },
        main_temperature="panel_temp_c",
    ),
    "biogas": MessageFormat(
        texts={
            "DigesterId": "device_id",
            "PlantName": "plant_name",
            "Anomaly": "anomaly",
        },
        measures={
            "PowerOutputKW": "power_kw",
            "DigesteurTempC": "digester_temp_c",
            "pH": "ph",
            "BiogasFlowM3h": "gas_flow_m3h",
            "MethanePct": "methane_pct",
            "CO2Pct": "co2_pct",
            "H2SPpm": "h2s_ppm",
            "SubstrateLevel": "substrate_pct",
        },
        main_temperature="digester_temp_c",
    ),
}


def hub_lines(lines: DataFrame, *kinds: str) -> DataFrame:
    """Select landing lines from `<kind>.jsonl` files for the given device kinds (default: all)."""
    file_to_kind = {f"{kind}.jsonl": kind for kind in kinds or FORMATS}
    return lines.filter(col("file_name").isin(*file_to_kind)).select(
        "line_id",
        map_values("file_name", file_to_kind).alias("device_kind"),
        col("landed_at").alias("ingested_at"),
        "line_text",
    )


def kafka_to_hub_lines(
    records: DataFrame, topic_to_kind: Mapping[str, str]
) -> DataFrame:
    """Convert Kafka source records to hub lines, assuming one topic per device kind."""
    line_id = shiftleft(col("partition").cast("bigint"), 48) + col("offset")
    return records.select(
        line_id.alias("line_id"),
        map_values("topic", topic_to_kind).alias("device_kind"),
        col("timestamp").alias("ingested_at"),
        col("value").cast("string").alias("line_text"),
    )


def _parse_strict_json_object(text: Column, fields: list[str]) -> Column:
    """Parse `fields` as variants, or return null unless `text` is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped
    in a two-element array whose second element, a checksum of the text, must parse intact.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(',{"_checksum":'), checksum, lit("}]"))
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _checksum: bigint>>", strict_options
    )

    def unwrap_if_checksum_matches(pair: Column) -> Column:
        return when(get(pair, 1)["_checksum"] == checksum, get(pair, 0))

    return transform(array(parsed), unwrap_if_checksum_matches)[0]


def decode(lines: DataFrame) -> DataFrame:
    """Parse hub lines, adding an `accepted` flag and every format's fields under their JSON names.

    A message is accepted if it is a single JSON object with a device ID and a valid timestamp
    with a time zone. Fields of the wrong JSON type become null: `"12"` is not coerced to a number,
    nor `12` to a string.
    """
    string_fields = list(
        {field: None for fmt in FORMATS.values() for field in fmt.texts}
    )
    numeric_fields = list(
        {field: None for fmt in FORMATS.values() for field in fmt.measures}
    )

    def extract_string(field: str) -> Column:
        field_sql = f"_message.`{field}`"
        return expr(
            f"if(schema_of_variant({field_sql}) = 'STRING', string({field_sql}), NULL)"
        )

    field_exprs = {
        TIME_FIELD: parse_zoned_time(extract_string(TIME_FIELD)),
        **{field: extract_string(field) for field in string_fields},
        **{
            field: expr(f"try_cast(to_json(_message.`{field}`) AS double)")
            for field in numeric_fields
        },
    }
    device_id = map_values(
        "device_kind", {kind: col(fmt.id_field) for kind, fmt in FORMATS.items()}
    )
    is_accepted = (
        device_id.isNotNull() & (device_id != "") & col(TIME_FIELD).isNotNull()
    )
    return (
        with_column_evaluated_once(
            lines,
            "_message",
            _parse_strict_json_object(col("line_text"), list(field_exprs)),
        )
        .withColumns(field_exprs)
        .withColumn("accepted", is_accepted)
        .drop("_message")
    )


def filter_accepted_messages(decoded_df: DataFrame, kind: str) -> DataFrame:
    """Return one device kind's accepted messages, with ingestion metadata and JSON field names."""
    accepted_df = decoded_df.filter(col("accepted") & (col("device_kind") == kind))
    return accepted_df.select("line_id", "ingested_at", *FORMATS[kind].column_names)


def rename_message_fields(messages: DataFrame, kind: str) -> DataFrame:
    """Rename one device kind's JSON fields to their table column names."""
    return messages.withColumnsRenamed(FORMATS[kind].column_names)
