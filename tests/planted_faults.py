"""Inject three types of synthetic meter fault into test data, assigned by meter ID hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, sin, unix_date, when, xxhash64

from wattmill.functions.rules import map_values

# Fraction of actual consumption that a meter records, by fault type.
RECORDED_FRACTION_BY_FAULT = {
    "FRAUD_ACTIVE": 0.15,
    "ZERO_CONSUMPTION": 0.0,
    "METER_FAULTY": 0.7,
}
METERS_PER_FAULT = 50
FAULTY_VOLTAGE_SWING = 15
# Label for meters with no injected fault. They may still have unlabelled faults in the source data.
UNALTERED = "UNALTERED"


def injected_fault_label() -> Column:
    bucket = pmod(xxhash64("meter_id"), lit(METERS_PER_FAULT))
    return map_values(
        bucket, dict(enumerate(RECORDED_FRACTION_BY_FAULT)), otherwise=UNALTERED
    )


def inject_faults(load_curves: DataFrame) -> DataFrame:
    recorded_fraction = map_values(
        injected_fault_label(), RECORDED_FRACTION_BY_FAULT, otherwise=1.0
    )
    amplitude = when(
        injected_fault_label() == "METER_FAULTY", FAULTY_VOLTAGE_SWING
    ).otherwise(0)
    return load_curves.withColumns(
        {
            "consumption_kwh": col("consumption_kwh") * recorded_fraction,
            "max_power_kw": col("max_power_kw") * recorded_fraction,
            "voltage_avg_v": col("voltage_avg_v")
            + amplitude * sin(unix_date("reading_date")),
        }
    )
