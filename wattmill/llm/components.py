"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    pmod,
    when,
    xxhash64,
)

from wattmill.session import stage, get_parallelism


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum `value_col` per `key_col` as `output_col`. Keys must not be null.

    Keys are salted with a hash of the value to spread skewed groups across all tasks.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(value_col), get_parallelism(df.sparkSession))
    )
    group_min_df = (
        salted_df.groupBy(key_col, "_salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(key_col)))
    )
    return salted_df.join(group_min_df, [key_col, "_salt"]).drop("_salt")


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges_df` must have two columns of the same sortable type. Duplicate edges, self-loops and
    edges with a null endpoint are ignored. Each iteration is staged in the shared directory, and
    the edge count never grows between iterations.
    """
    endpoint_cols = edges_df.columns
    directed_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    current_df = stage(directed_df.filter("node != root").distinct())
    while not _is_star_forest(current_df):
        current_df = stage(_small_star(_large_star(current_df)))
    return current_df


def assign_component_ids(
    nodes_df: DataFrame, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Return each `node`, its `root`, and its component's minimum `first_id` as `output_col`."""
    roots_df = nodes_df.join(find_component_roots(edges_df), "node", "left").select(
        "node", "first_id", coalesce("root", "node").alias("root")
    )
    return stage(
        with_group_minimum(roots_df, "root", "first_id", output_col).drop("first_id")
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("root", "node")).toDF("node", "neighbour")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        with_group_minimum(_symmetrize_edges(edges_df), "node", "neighbour", "least")
        .filter("neighbour > node")
        .select(col("neighbour").alias("node"), least("node", "least").alias("root"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        with_group_minimum(edges_df, "node", "root", "least")
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree 1."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    node_stats_df = by_node.agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return node_stats_df.filter("least < node AND degree > 1").count() == 0
