"""Row numbering, ranking and running totals that avoid sorting a whole group in one task.

A window function processes each group in a single task. Here rows are first range-partitioned by
sort order into slices of similar size. Each slice is summed independently, and only one subtotal
per group and slice is shared with the group's other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    get,
    isnan,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from wattmill.functions.numeric import as_column, null_to_zero
from wattmill.session import stage, get_parallelism

SLICE_COLUMN = "_slice"
SAMPLES_PER_SLICE = 50
SortOrder = Sequence[Column | str]


def group_key(keys: Sequence[str]) -> Column:
    """Combine `keys` into a null-safe join key; with no keys, all rows form one group."""
    return struct(*keys) if keys else lit(0)


def nulls_last(value: Column) -> Column:
    """Return a sort key that orders `value` ascending, with nulls last."""
    return struct(value.isNull().alias("missing"), value.alias("value"))


def greatest_first(number: Column) -> Column:
    """Return a sort key for `number` descending: NaN (Spark's largest value) first, nulls last."""
    return struct(
        (~isnan(number)).alias("ordinary"), nulls_last(-number).alias("negated")
    )


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Materialize `df` and add a slice ID that is non-decreasing in `keys` and `order_by`.

    Slices are assigned by binary search over fixed range bounds. This needs no shuffle and is
    deterministic across reads and retries.
    """
    sort_cols = map(as_column, (*keys, *order_by))
    sort_key = struct(
        *[column.alias(f"part_{index}") for index, column in enumerate(sort_cols)]
    )
    sliced_df = stage(df).withColumns({"_place": sort_key, SLICE_COLUMN: lit(0)})
    num_slices = get_parallelism(df.sparkSession)
    bounds = _compute_range_bounds(sliced_df, "_place", num_slices)
    for power in reversed(range((num_slices - 1).bit_length())):
        in_upper_half = get(bounds, col(SLICE_COLUMN) + (2**power - 1)) <= col("_place")
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, col(SLICE_COLUMN) + when(in_upper_half, 2**power).otherwise(0)
        )
    return sliced_df.drop("_place")


def _compute_range_bounds(staged_df: DataFrame, column: str, num_slices: int) -> Column:
    """Return a constant array of up to `num_slices - 1` structs that split rows roughly evenly."""
    sample_fraction = min(
        1.0, SAMPLES_PER_SLICE * num_slices / max(staged_df.count(), 1)
    )
    sample_df = staged_df.select(column).sample(sample_fraction, seed=0)
    sorted_json = transform(
        sort_array(collect_list(column)), lambda value: to_json(value)
    )
    (sample,) = sample_df.agg(sorted_json).first()
    bounds = [
        sample[len(sample) * i // num_slices] for i in range(1, num_slices) if sample
    ]
    return from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(sample_df.schema[column].dataType)
    )


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    so_far: Mapping[str, Column],
    keys: Sequence[str] = (),
    in_all: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named sums per group: running totals for `so_far` and group totals for `in_all`.

    `order_by` sorts ascending with nulls first; use `greatest_first` or `nulls_last` for other
    orderings. It must uniquely identify each row in a group. Summing the constant 1 yields row
    numbers or counts. The input is computed once and shuffled once.
    """
    unbounded_start = Window.unboundedPreceding
    unbounded_end = Window.unboundedFollowing
    measures = {**so_far, **(in_all or {})}
    frame_end = {
        name: Window.currentRow if name in so_far else unbounded_end
        for name in measures
    }
    sliced_df = with_range_slices(df, keys, order_by).withColumn(
        "_group", group_key(keys)
    )

    group_window = Window.partitionBy("_group").orderBy(SLICE_COLUMN)
    slice_window = Window.partitionBy("_group", SLICE_COLUMN).orderBy(*order_by)
    offset_cols, total_cols = [], []
    for name, measure in measures.items():
        cross_slice_sum = F.sum(name).over(
            group_window.rowsBetween(unbounded_start, frame_end[name])
        )
        offset_cols.append((cross_slice_sum - col(name)).alias(name))
        slice_sum = F.sum(measure).over(
            slice_window.rowsBetween(unbounded_start, frame_end[name])
        )
        total_cols.append(
            (null_to_zero(slice_sum) + null_to_zero(col("_others")[name])).alias(name)
        )

    offsets_df = (
        sliced_df.groupBy("_group", SLICE_COLUMN)
        .agg(
            *[
                null_to_zero(F.sum(measure)).alias(name)
                for name, measure in measures.items()
            ]
        )
        .withColumn("_others", struct(*offset_cols))
        .withColumn(
            "_slices",
            count("*").over(group_window.rowsBetween(unbounded_start, unbounded_end)),
        )
        .filter(col("_slices") > 1)
        .select("_group", SLICE_COLUMN, "_others")
    )
    # Hash partitioning would assign several slices to some tasks and none to others.
    repartitioned_df = sliced_df.repartitionById(
        get_parallelism(df.sparkSession), SLICE_COLUMN
    )
    # Only a slice's first and last groups can span slices, so at most two rows each are broadcast.
    joined_df = repartitioned_df.join(
        broadcast(offsets_df), ["_group", SLICE_COLUMN], "left"
    )
    return joined_df.select(*df.columns, *total_cols)


def with_rank(
    df: DataFrame, output_col: str, score: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank in its group by descending `score`, or null if the score is null.

    The rank is 1 plus the number of rows with a higher score. Ties are aggregated before sorting,
    so a common score does not cause skew. `df` is read twice and should be stored or materialized.
    """
    scored_df = df.withColumns({"_peers": group_key(keys), "_score": score})
    counts_df = (
        scored_df.filter(col("_score").isNotNull()).groupBy("_peers", "_score").count()
    )
    ranks_df = with_running_totals(
        counts_df,
        [greatest_first(col("_score"))],
        {"_reached": col("count")},
        ["_peers"],
    ).select("_peers", "_score", (col("_reached") - col("count") + 1).alias(output_col))
    return scored_df.join(ranks_df, ["_peers", "_score"], "left").select(
        *df.columns, output_col
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return the exact lower median of `value` for each group, ignoring nulls."""
    counts_df = df.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    frequency = col("count")
    return (
        with_running_totals(
            counts_df,
            [value],
            {"_reached": frequency},
            keys,
            in_all={"_size": frequency},
        )
        .filter("2 * (_reached - count) < _size AND _size <= 2 * _reached")
        .select(*keys, col(value).alias(output_col))
    )


def top_n_per_group(
    df: DataFrame,
    output_col: str,
    order_by: SortOrder,
    limit: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Keep each group's first `limit` rows by `order_by` and number them from 1.

    Each task applies the per-group limit locally before the shuffle.
    """
    candidates_df = df if keys else df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates_df.withColumn(output_col, row_number).filter(
        col(output_col) <= limit
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate to each key's last row by `order_by` (nulls first), using partial aggregation."""
    non_key_cols = [column for column in df.columns if column not in keys]
    last_row = max_by(struct(*non_key_cols), struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*df.columns)
