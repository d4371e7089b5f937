"""Point-in-interval checks per key, without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit


def flag_covered(
    points_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, true if an interval for the `key` has `first` <= `position_col` <= `last`.

    Intervals with the same start are merged, then sorted together with the points. A point is
    covered if the running maximum of interval ends is at or after it. The work per key is bounded
    by the number of positions, regardless of interval count, length or overlap. An interval with a
    null end covers nothing. The result stays sorted by key and position, so downstream windows can
    reuse the sort.
    """
    interval_starts_df = (
        intervals_df.filter(col("last") >= col("first"))
        .groupBy(key, col("first").alias(position_col))
        .agg(F.max("last").alias("_open_until"))
    )
    sweep_window = (
        Window.partitionBy(key)
        .orderBy(position_col, asc_nulls_last("_open_until"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_covered = F.max("_open_until").over(sweep_window) >= col(position_col)
    return (
        points_df.unionByName(interval_starts_df, allowMissingColumns=True)
        .withColumn(output_col, coalesce(is_covered, lit(False)))
        .filter(col("_open_until").isNull())
        .drop("_open_until")
    )
