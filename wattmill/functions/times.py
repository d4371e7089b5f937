"""Strict parsers for source date and timestamp formats, plus time arithmetic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    lit,
    overlay,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from wattmill.functions.numeric import as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark's casts accept many other formats, so validate strings against a pattern before casting.
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
DAY_FIRST_DATE_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}"
TIME_PATTERN = r"\d\d:\d\d:\d\d"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _to_year_first(text: Column) -> Column:
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year_and_time = text.substr(7, 13)
    return overlay(year_and_time, concat_ws("-", lit(""), month, day), 5, 0)


def parse_time(text: Column | str) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss`, `yyyy-MM-dd HH:mm:ss` or `dd/MM/yyyy HH:mm:ss`, else null."""
    text = as_column(text)
    return (
        when(_full_match(text, f"{ISO_DATE_PATTERN}[T ]{TIME_PATTERN}"), text)
        .when(
            _full_match(text, f"{DAY_FIRST_DATE_PATTERN} {TIME_PATTERN}"),
            _to_year_first(text),
        )
        .try_cast("timestamp")
    )


def parse_day(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd` or `dd/MM/yyyy` date; return null if invalid."""
    text = as_column(text)
    return (
        when(_full_match(text, ISO_DATE_PATTERN), text)
        .when(_full_match(text, DAY_FIRST_DATE_PATTERN), _to_year_first(text))
        .try_cast("date")
    )


def parse_zoned_time(text: Column | str) -> Column:
    """Parse an ISO 8601 calendar-date timestamp ending in `Z` or an offset; null if invalid.

    Accepts both the extended and basic formats, with optional minutes and seconds, and with a
    period or comma before fractional seconds.
    """
    text = as_column(text)

    def normalize(dash: str, colon: str) -> Column:
        date_pattern = rf"(?!0000)(\d{{4}}){dash}(\d\d){dash}(\d\d)"
        pattern = rf"{date_pattern}T(\d\d)(?:{colon}(\d\d)(?:{colon}(\d\d)(?:[.,](\d+))?)?)?({UTC_OFFSET_PATTERN})"
        unpadded = regexp_replace(text, pattern, r"$1-$2-$3T$4:$5:$6.$7\0$8")
        return when(
            _full_match(text, pattern), regexp_replace(unpadded, ":(?=[:.])", ":00")
        )

    canonical = when(
        _full_match(
            text, rf"{ISO_DATE_PATTERN}T{TIME_PATTERN}(?:\.\d+)?{UTC_OFFSET_PATTERN}"
        ),
        text,
    )
    return coalesce(canonical, normalize("-", ":"), normalize("", "")).try_cast(
        "timestamp"
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round `timestamp` down to an epoch-aligned multiple of `step`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_to_micros(step))))


def ceil_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round `timestamp` up to an epoch-aligned multiple of `step`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(_to_micros(step))))


def interval_index(timestamp: Column | str, step: timedelta) -> Column:
    """Return the number of whole steps since the Unix epoch, for time buckets and window frames."""
    return floor(unix_seconds(timestamp) / step.total_seconds())


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether a date or timestamp falls on Saturday or Sunday."""
    return weekday(timestamp) >= 5
