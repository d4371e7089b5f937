"""Device event filters and helpers shared by the dashboards."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from wattmill.functions.times import MINUTE
from wattmill.operators.neighbours import with_neighbours

# Sentinel code that a device reports during normal operation.
NO_ANOMALY = "None"
# Irradiance (W/m2) above which low solar output cannot be attributed to low light.
DAYLIGHT_IRRADIANCE = 200


def is_device_kind(kind: str) -> Column:
    """Match events of the given device kind: `solar`, `wind` or `biogas`."""
    return col("device_kind") == kind


def has_anomaly() -> Column:
    """Match events that report an anomaly."""
    return col("anomaly") != NO_ANOMALY


def in_daylight() -> Column:
    """Match solar events with irradiance above the daylight threshold."""
    return is_device_kind("solar") & (col("irradiance") > DAYLIGHT_IRRADIANCE)


def count_anomaly_code(code: str) -> Column:
    """Count the events whose anomaly code equals `code`."""
    return count_if(col("anomaly") == code)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def reference_time(
    events: DataFrame, lookback: timedelta = timedelta(0), as_of: datetime | None = None
) -> Column:
    """Return the reference time (`as_of`, or else the latest ingestion time) minus `lookback`.

    Device clocks may run ahead, and the wall clock would make a report depend on when it is
    run. Finding the latest ingestion time requires an extra scan, which passing `as_of` avoids.
    """
    return (
        timestamp_literal(as_of - lookback)
        if as_of
        else events.select(F.max("ingested_at") - lookback).scalar()
    )


def is_received(as_of: datetime | None) -> Column:
    """Match events ingested at or before `as_of`, or all events if it is None."""
    return col("ingested_at") <= timestamp_literal(as_of) if as_of else lit(True)


def is_recent(
    events: DataFrame, period: timedelta, as_of: datetime | None = None
) -> Column:
    """Match events from the last `period` that had been ingested by the reference time.

    The bound is a literal or a bare scalar subquery, because Spark pushes only these down to the
    Parquet reader, which then skips the row groups of older events.
    """
    return is_received(as_of) & (
        col("event_time") > reference_time(events, period, as_of)
    )


def filter_recent_events(
    events: DataFrame, kind: str, period: timedelta, as_of: datetime | None = None
) -> DataFrame:
    """Return the events of one device kind from the last `period`."""
    return events.filter(is_device_kind(kind) & is_recent(events, period, as_of))


def with_lag_and_lead(events: DataFrame, value_col: str, where: Column) -> DataFrame:
    """Add the previous and next values of `value_col` per device, then filter by `where`."""
    return with_neighbours(
        events,
        ["device_id"],
        "event_time",
        [value_col],
        15 * MINUTE,
        "event_id",
        where=where,
    )
