"""Deterministic k-means clustering that is independent of input partitioning.

MLlib seeds its clusters per partition and may leave some empty. Here initial centroids are sampled
from all rows by hashing the features, and each iteration of Lloyd's algorithm is one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wattmill.functions.numeric import settled

MAX_ITERATIONS = 100
# Larger feature magnitudes would overflow the sums of squared distances.
_MAX_FEATURE = 1e150


def with_clusters(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    max_reassigned_fraction: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Add `cluster_id` and `centre`, the array of the cluster's feature means.

    Iterate until at most `max_reassigned_fraction` of the rows are closer to another centroid than
    to their own. No cluster is empty, so there are fewer than `num_clusters` only if there are
    fewer distinct points. Rows with a missing or infinite feature get a null cluster. `df` is read
    once per iteration and should be stored or materialized.
    """
    has_valid_features = reduce(
        and_, [F.abs(feature) < _MAX_FEATURE for feature in features]
    )
    valid_df = df.filter(has_valid_features)
    initial_centroids = _init_centroids(valid_df, features, num_clusters, seed)
    if not len(initial_centroids):
        unclustered_df = df.withColumn("cluster_id", lit(None).cast("int"))
        return unclustered_df.withColumn("centre", lit(None).cast("array<double>"))

    centroids, means = _refine_centroids(
        valid_df, features, initial_centroids, max_reassigned_fraction
    )
    clustered_df = df.withColumn(
        "cluster_id", when(has_valid_features, _nearest_centroid(features, centroids))
    )
    return clustered_df.withColumn("centre", get(lit(means.tolist()), "cluster_id"))


def _refine_centroids(
    df: DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    max_reassigned_fraction: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the converged centroids used to assign rows, and the resulting cluster means."""
    means, _ = _update_centroids(df, features, centroids, centroids)
    for _ in range(MAX_ITERATIONS):
        next_centroids = _reseed_empty_clusters(df, features, means)
        next_means, reassigned_fraction = _update_centroids(
            df, features, centroids, next_centroids
        )
        if reassigned_fraction <= max_reassigned_fraction and not np.isnan(means).any():
            return centroids, means
        centroids, means = next_centroids, next_means
    raise RuntimeError(f"Clusters are still moving after {MAX_ITERATIONS} passes.")


def _init_centroids(
    df: DataFrame, features: Sequence[str], num_clusters: int, seed: int
) -> np.ndarray:
    """Choose distinct initial centroids with k-means++.

    Points are weighted by squared distance to the nearest centroid chosen so far. Each step samples
    the point with the smallest ratio of an exponential variate to its weight.
    """
    centroids: list[list[float]] = []
    for step in range(num_clusters):
        feature_hash = xxhash64(lit(seed), lit(step), *map(settled, features))
        exp_variate = -log((shiftrightunsigned(feature_hash, 11) + 1) / 2.0**53)
        weight = (
            array_min(_squared_distances(features, np.array(centroids)))
            if centroids
            else lit(1)
        )
        sampled_point = (
            df.filter(weight > 0)
            .orderBy(exp_variate / weight, *features)
            .select(*features)
            .first()
        )
        if sampled_point is None:
            break
        centroids.append(list(map(float, sampled_point)))
    return np.array(sorted(centroids))


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - ({x!r}D), 2)" for name, x in zip(features, centroid)
        )

    return array(
        *[expr(build_distance_sql(centroid)) for centroid in centroids.tolist()]
    )


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _update_centroids(
    df: DataFrame,
    features: Sequence[str],
    old_centroids: np.ndarray,
    new_centroids: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return cluster means under `new_centroids` (NaN if empty) and the reassigned row fraction."""
    cluster_stats = (
        df.select(
            *features,
            _nearest_centroid(features, old_centroids).alias("_old"),
            _nearest_centroid(features, new_centroids).alias("_new"),
        )
        .groupBy("_new")
        .agg(
            array(*[avg(feature) for feature in features]).alias("centre"),
            count("*").alias("size"),
            count_if(col("_old") != col("_new")).alias("moved"),
        )
        .collect()
    )
    means = np.full(new_centroids.shape, np.nan)
    for row in cluster_stats:
        means[row["_new"]] = row.centre
    return means, sum(row.moved for row in cluster_stats) / sum(
        row.size for row in cluster_stats
    )


def _reseed_empty_clusters(
    df: DataFrame, features: Sequence[str], means: np.ndarray
) -> np.ndarray:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    centroids = means.copy()
    for cluster_id in np.flatnonzero(np.isnan(means[:, 0])):
        min_distance = array_min(
            _squared_distances(features, centroids[~np.isnan(centroids[:, 0])])
        )
        centroids[cluster_id] = (
            df.select(*features).orderBy(min_distance.desc(), *features).first()
        )
    return centroids
