"""Cleaning and data quality reporting for raw site readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from wattmill.functions.numeric import percent
from wattmill.functions.rules import first_match
from wattmill.functions.times import DAY, HOUR, parse_time
from wattmill.operators.neighbours import interpolate_from_neighbours
from wattmill.operators.projection import union_by_name, with_column_evaluated_once

# No site draws this much power. Negative values are sensor error codes.
OUTLIER_THRESHOLD_MW = 10
_MEASURES = ("consumption_mw", "voltage_v", "frequency_hz", "sensor_status")
RAW_COLUMNS = ("site_id", "time_text", *_MEASURES)
CLEAN_COLUMNS = ("site_id", "reading_time", *_MEASURES)


def _invalid_value_conditions() -> dict[str, Column]:
    value = col("consumption_mw")
    return {
        "missing_values": value.isNull(),
        "error_codes": value < 0,
        "outliers": value >= OUTLIER_THRESHOLD_MW,
    }


def _is_in_valid_range() -> Column:
    return (col("consumption_mw") >= 0) & (col("consumption_mw") < OUTLIER_THRESHOLD_MW)


def _has_key() -> Column:
    return col("site_id").isNotNull() & col("reading_time").isNotNull()


def _with_reading_time(raw: DataFrame) -> DataFrame:
    return with_column_evaluated_once(raw, "reading_time", parse_time("time_text"))


def filter_valid_readings(raw: DataFrame) -> DataFrame:
    """Add `reading_time` and keep rows with a site ID, a parseable timestamp and an in-range value.

    Does not deduplicate or trigger a shuffle.
    """
    return _with_reading_time(raw.filter(_is_in_valid_range())).filter(_has_key())


def clean_readings(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates and invalid readings.

    A reading resent with a different timestamp format is not treated as a duplicate.
    """
    return filter_valid_readings(raw.distinct()).select(*CLEAN_COLUMNS)


def filter_recent_days(raw: DataFrame, lookback_days: int) -> DataFrame:
    """Keep valid raw rows from the latest date with valid data and the preceding `lookback_days`.

    Finding the latest date costs an extra scan, but avoids shuffling older rows downstream.
    """
    valid = filter_valid_readings(raw)
    reading_date = to_date("reading_time")
    start_date = valid.select(date_sub(F.max(reading_date), lookback_days)).scalar()
    return valid.filter(reading_date >= start_date).select(*raw.columns)


def quality_profile(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Count duplicate keys and invalid values before and after cleaning."""

    def profile_layer(layer: str, readings: DataFrame, time_col: str) -> DataFrame:
        unique_key_count = count_distinct(struct("site_id", time_col))
        return readings.select(
            lit(layer).alias("layer"),
            count("*").alias("total_rows"),
            unique_key_count.alias("unique_keys"),
            (count("*") - unique_key_count).alias("duplicates"),
            *[
                count_if(condition).alias(name)
                for name, condition in _invalid_value_conditions().items()
            ],
        ).withColumnRenamed("missing_values", "null_values")

    return union_by_name(
        [
            profile_layer("bronze", raw, "time_text"),
            profile_layer("silver", clean, "reading_time"),
        ]
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count each site's clean and rejected rows, using the first matching rejection reason."""
    reasons = {**_invalid_value_conditions(), "bad_keys": ~_has_key()}
    status = first_match(
        *[(condition, name) for name, condition in reasons.items()],
        otherwise="clean_rows",
    )
    deduplicated = raw.groupBy(*raw.columns).agg(count("*").alias("copies"))
    removed_count = col("original_rows") - col("clean_rows")
    return (
        _with_reading_time(deduplicated)
        .withColumn("fate", status)
        .groupBy("site_id")
        .agg(
            F.sum("copies").alias("original_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            *[
                count_if(col("fate") == name).alias(name)
                for name in [*reasons, "clean_rows"]
            ],
        )
        .withColumn("removed_pct", percent(removed_count, "original_rows"))
    )


def interpolate_gaps(raw: DataFrame) -> DataFrame:
    """Return one value per site and reported time, interpolating isolated gaps of up to an hour."""
    valid_mw = when(_is_in_valid_range(), col("consumption_mw"))
    readings = (
        _with_reading_time(raw).filter(_has_key()).withColumn("usable_mw", valid_mw)
    )
    aggregations = {"consumption_mw": expr("avg(DISTINCT usable_mw)")}
    return interpolate_from_neighbours(
        readings,
        ["site_id"],
        "reading_time",
        aggregations,
        max_span=HOUR,
        slice_length=DAY,
    )
