"""Chronological train/test split for model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, floor, get, size, sort_array, when

from wattmill.functions.times import HOUR, interval_index

TRAIN, TEST = "train", "test"
TRAINING_PCT = 80


def with_time_split(df: DataFrame, time_col: str) -> DataFrame:
    """Add `split_name`: `train` for the earliest 80% of distinct clock hours, otherwise `test`.

    A random split would leak future data into the training set.
    """
    hour = interval_index(time_col, HOUR)
    sorted_hours = sort_array(collect_list("hour"))
    cutoff_index = floor(size(sorted_hours).cast("bigint") * TRAINING_PCT / 100).cast(
        "int"
    )
    cutoff_hour = (
        df.select(hour.alias("hour"))
        .distinct()
        .agg(get(sorted_hours, cutoff_index))
        .first()[0]
    )
    return df.withColumn("split_name", when(hour < cutoff_hour, TRAIN).otherwise(TEST))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Filter to the training or test split."""
    return df.filter(col("split_name") == split_name)
