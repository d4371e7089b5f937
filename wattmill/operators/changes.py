"""Change point detection for downward level shifts in time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, sqrt, struct

from wattmill.functions.numeric import settled


def detect_downward_change_point(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, min_rows: int
) -> DataFrame:
    """Find the split in each series where a downward shift explains the most variance.

    Return the `time_col` of the first row after the split, `rows_before`, `rows_after`,
    `mean_before` and `mean_after`. Ties resolve to the earliest split. Each side needs at least
    `min_rows` rows, so series that are too short are omitted. Running sums score all candidate
    splits in one pass. Times must be unique within a series.
    """
    series_window = Window.partitionBy(*keys).orderBy(time_col)
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_after = count(value_col).over(full_window) - count(value_col).over(
        preceding_window
    )
    sum_after = F.sum(value_col).over(full_window) - F.sum(value_col).over(
        preceding_window
    )
    split_stats = {
        "rows_before": count(value_col).over(preceding_window),
        "rows_after": rows_after,
        "mean_before": avg(value_col).over(preceding_window),
        "mean_after": sum_after / rows_after,
    }
    n_before = col("rows_before")
    n_after = col("rows_after")
    shift_score = (col("mean_after") - col("mean_before")) * sqrt(
        n_before * n_after / (n_before + n_after)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .withColumns(split_stats)
        .filter(least(n_before, n_after) >= min_rows)
        .groupBy(*keys)
        .agg(F.min(struct(settled(shift_score), time_col, *split_stats)).alias("split"))
        .select(*keys, *[f"split.{column}" for column in (time_col, *split_stats)])
    )
