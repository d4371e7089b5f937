"""Numeric column expressions that handle nulls and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

# A standard deviation below this is treated as floating-point error in a constant series.
MIN_STDDEV = 1e-6


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def settled(value: Column | str, decimals: int = 9) -> Column:
    """Round off floating-point summation error so threshold checks do not depend on row order."""
    return rint(as_column(value) * 10.0**decimals) / 10.0**decimals


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero or null."""
    return try_divide(as_column(part) * 100.0, total)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the numeric type."""
    return coalesce(value, lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of `value`, or zero for a constant series."""
    return when(stddev >= MIN_STDDEV, (value - mean) / stddev).otherwise(0.0)
