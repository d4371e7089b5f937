"""Deduplication of incoming rows against existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit

IS_NEW = "is_new"


def deduplicate_and_flag_new(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs, flagging those absent from `existing` as `is_new`.

    Nulls compare equal. One aggregation replaces a `distinct` and an anti join, so only a single
    shuffle is needed.
    """
    combined = incoming.withColumn(IS_NEW, lit(True)).unionByName(
        existing.withColumn(IS_NEW, lit(False))
    )
    return combined.groupBy(*incoming.columns).agg(bool_and(IS_NEW).alias(IS_NEW))


def filter_new_rows(flagged: DataFrame) -> DataFrame:
    """Return the rows flagged as new by `deduplicate_and_flag_new`, dropping the flag column."""
    return flagged.filter(IS_NEW).drop(IS_NEW)


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys` are absent from `existing`, using a null-safe anti join."""
    existing_keys = existing.select(*[col(key).alias(f"_known_{key}") for key in keys])
    join_conditions = [col(key).eqNullSafe(col(f"_known_{key}")) for key in keys]
    return df.join(existing_keys, join_conditions, "left_anti")
