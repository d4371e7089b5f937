"""Balanced range partitioning on an integer key, consistent across tasks and retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    when,
)


def compute_range_bounds(df: DataFrame, key: str, num_partitions: int) -> list[int]:
    """Return up to `num_partitions - 1` ascending `key` bounds that split `df` roughly evenly."""
    if num_partitions < 2:
        return []
    fractions = ", ".join(f"{i / num_partitions}D" for i in range(1, num_partitions))
    quantiles = percentile_approx(
        key, expr(f"array({fractions})"), max(10_000, 20 * num_partitions)
    )
    return sorted(set(df.select(quantiles).first()[0] or ()))


def range_partition_id(key: str, bounds: Sequence[int]) -> Column:
    """Return the number of bounds below `key` using binary search. Null keys map to partition 0."""
    if not bounds:
        return lit(0)
    bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance_index(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) < col(key), acc + step).otherwise(
            acc
        )

    return aggregate(lit(steps), lit(0), advance_index)
