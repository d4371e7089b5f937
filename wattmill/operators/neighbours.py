"""Time series lag, lead and interpolation that avoid processing a whole series in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattmill.functions.numeric import null_to_zero
from wattmill.functions.times import floor_time, interval_index
from wattmill.operators.ordering import SLICE_COLUMN, with_range_slices
from wattmill.operators.projection import union_by_name
from wattmill.session import get_parallelism

# Slices with up to this many rows finish too quickly to become stragglers.
SKEW_THRESHOLD_ROWS = 100_000
# A task can aggregate and sort this many rows within a few hundred megabytes.
TASK_ROWS = 500_000


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    slice_length: timedelta,
    tie_breaker: str,
    skew_threshold_rows: int = SKEW_THRESHOLD_ROWS,
    where: Column | bool = True,
) -> DataFrame:
    """Add `previous_<column>` and `next_<column>` within each series, regardless of time gaps.

    Each series is partitioned into slices of `slice_length`. Interior rows get both neighbours from
    their own slice and are filtered there by `where`, which may reference the new columns. Only the
    first and last row of each slice enter a per-series window, which resolves neighbours across
    slice boundaries.

    A stuck clock could put any number of rows in one slice. If a slice exceeds both
    `skew_threshold_rows` and the average rows per task, all series are sliced by row count instead,
    which materializes the input once.
    """
    order_by = [time_col, tie_breaker]
    sliced_df = df.withColumn(SLICE_COLUMN, floor_time(time_col, slice_length))
    if _is_skewed(sliced_df, keys, skew_threshold_rows):
        sliced_df = with_range_slices(df, keys, order_by)

    values = struct(*columns)
    is_boundary = col("_previous").isNull() | col("_next").isNull()
    within_slice_cols = _lag_lead_columns(
        values, Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    )
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col(SLICE_COLUMN))
    ).orderBy(*order_by)
    cross_slice_cols = {
        name: coalesce(name, expr)
        for name, expr in _lag_lead_columns(values, boundary_window).items()
    }
    neighbour_cols = {
        f"{direction}_{column}": col(f"_{direction}")[column]
        for direction in ("previous", "next")
        for column in columns
    }
    return (
        sliced_df.withColumns(within_slice_cols)
        .withColumns(neighbour_cols)
        .filter(is_boundary | where)
        .withColumns(cross_slice_cols)
        .withColumns(neighbour_cols)
        .filter(lit(where))
        .select(*df.columns, *neighbour_cols)
    )


def interpolate_from_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Column],
    max_span: timedelta,
    slice_length: timedelta,
) -> DataFrame:
    """Aggregate `measures` per key and timestamp, then interpolate isolated nulls.

    A null measure becomes the mean of its two neighbours, and the row is flagged `interpolated`.
    Both neighbours must be observed values at most `max_span` apart, so longer outages stay
    visible. Each series is partitioned into slices of `slice_length`, and each slice also includes
    the rows within `max_span` of its boundaries.
    """
    timestamp = col(time_col)
    overlapping_slices = sequence(
        interval_index(timestamp - max_span, slice_length),
        interval_index(timestamp + max_span, slice_length),
    )
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(timestamp)
    within_max_span = (
        lead(timestamp).over(window) <= lag(timestamp).over(window) + max_span
    )
    estimates = {
        measure: when(
            col(measure).isNull() & within_max_span,
            (lag(measure).over(window) + lead(measure).over(window)) / 2,
        )
        for measure in measures
    }
    filled_cols = {
        measure: coalesce(measure, estimate) for measure, estimate in estimates.items()
    }

    def interpolate(sliced_df: DataFrame) -> DataFrame:
        return (
            sliced_df.groupBy(*keys, SLICE_COLUMN, time_col)
            .agg(*[agg_expr.alias(measure) for measure, agg_expr in measures.items()])
            .withColumns(
                {
                    **filled_cols,
                    "interpolated": coalesce(*estimates.values()).isNotNull(),
                }
            )
            .filter(col(SLICE_COLUMN) == interval_index(timestamp, slice_length))
            .drop(SLICE_COLUMN)
        )

    sliced_dfs = _repartition_slices(
        df.withColumn(SLICE_COLUMN, explode(overlapping_slices)), keys
    )
    return union_by_name([interpolate(part_df) for part_df in sliced_dfs])


def _repartition_slices(sliced_df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Repartition whole slices into partitions of about `TASK_ROWS` rows.

    Spark would size partitions by compressed bytes, which can put millions of readings in one task.
    Oversized slices are returned in a second DataFrame without repartitioning, so that partial
    aggregation runs across all tasks and only their distinct timestamps are shuffled.
    """
    slice_hash = xxhash64(*keys, SLICE_COLUMN)
    sizes_df = sliced_df.groupBy(slice_hash.alias("label")).count()
    oversized_hash = when(col("count") > TASK_ROWS, col("label"))
    total_rows, oversized_hashes = sizes_df.agg(
        null_to_zero(F.sum("count")), collect_list(oversized_hash)
    ).first()
    num_partitions = max(
        total_rows // TASK_ROWS + 1,
        sliced_df.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned_df = sliced_df.filter(~slice_hash.isin(oversized_hashes)).repartition(
        num_partitions, *keys, SLICE_COLUMN
    )
    return (
        [repartitioned_df, sliced_df.filter(slice_hash.isin(oversized_hashes))]
        if oversized_hashes
        else [repartitioned_df]
    )


def _is_skewed(
    sliced_df: DataFrame, keys: Sequence[str], skew_threshold_rows: int
) -> bool:
    sizes_df = sliced_df.groupBy(*keys, SLICE_COLUMN).count()
    max_rows, total_rows = sizes_df.agg(
        null_to_zero(F.max("count")), null_to_zero(F.sum("count"))
    ).first()
    return max_rows > max(
        skew_threshold_rows, total_rows / get_parallelism(sliced_df.sparkSession)
    )


def _lag_lead_columns(values: Column, window: WindowSpec) -> dict[str, Column]:
    return {"_previous": lag(values).over(window), "_next": lead(values).over(window)}
