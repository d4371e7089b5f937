"""Isolation forest (Liu, Ting and Zhou, 2008) with sampling, training and scoring on executors.

Anomalies take fewer random splits to isolate than normal rows. Trees are trained on small samples,
so the model size is independent of the number of rows scored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    pandas_udf,
    sequence,
    struct,
    xxhash64,
)

from wattmill.operators.ordering import top_n_per_group
from wattmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, path_length array<double>"
)
# Oversample by this factor so that the random prefilter leaves enough rows for every tree.
_OVERSAMPLING_FACTOR = 4


def mean_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of `size` rows."""
    if size <= 2:
        return max(size - 1.0, 0.0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in heap order, one per array row; node `n` has children `2n`, `2n + 1`.

    A node that needs no split has an infinite threshold, which routes all rows to its left child.
    Every traversal therefore has the same depth and can be vectorized over a batch.
    """

    sample_size: int
    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray

    def score(self, points: np.ndarray) -> np.ndarray:
        """Score each row of `points` between 0 and 1; higher is more anomalous."""
        if self.sample_size < 2:
            return np.full(len(points), 0.5)
        num_trees, num_leaves = self.path_length.shape
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for feature, threshold, path_length in zip(
            self.feature, self.threshold, self.path_length
        ):
            node = np.ones(len(points), dtype=np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (points[row_indices, feature[node]] > threshold[node])
            total_path_length += path_length[node - num_leaves]
        return 2 ** (
            -total_path_length / num_trees / mean_path_length(self.sample_size)
        )


def _grow_tree(sample: np.ndarray, max_depth: int, rng: np.random.Generator) -> dict:
    num_leaves = 2**max_depth
    feature = np.zeros(num_leaves, dtype=np.int32)
    threshold = np.full(num_leaves, np.inf)
    path_length = np.zeros(num_leaves)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if depth == max_depth or not splittable.size:
            path_length[(node << (max_depth - depth)) - num_leaves] = (
                depth + mean_path_length(len(points))
            )
            continue
        column = splittable[rng.integers(splittable.size)]
        split_value = min(
            rng.uniform(low[column], high[column]), np.nextafter(high[column], -np.inf)
        )
        feature[node], threshold[node] = column, split_value
        is_above = points[:, column] > split_value
        stack += [
            (2 * node, depth + 1, points[~is_above]),
            (2 * node + 1, depth + 1, points[is_above]),
        ]
    return {"feature": feature, "threshold": threshold, "path_length": path_length}


def _deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in [0, 1] that is stable across retries."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def fit_forest(
    df: DataFrame,
    key: str,
    features: Sequence[Column],
    num_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> IsolationForest:
    """Fit each tree on its own `sample_size` rows, sampled by hashing their unique `key`.

    Each row gets a random value per tree, but is replicated only for the few trees whose prefilter
    it passes.
    """
    row_count = df.count()
    sample_size = min(sample_size, row_count)
    if sample_size < 2:
        return IsolationForest(sample_size, *np.empty((3, 0, 0)))
    max_depth = math.ceil(math.log2(sample_size))
    sample_fraction = _OVERSAMPLING_FACTOR * max(sample_size, 32) / row_count
    tree_ids = sequence(lit(1), lit(num_trees))
    candidate_tree_ids = F.filter(
        tree_ids,
        lambda tree_id: _deterministic_uniform(lit(seed), tree_id, key)
        <= sample_fraction,
    )
    candidates_df = df.select(
        key, array(*features).alias("point"), explode(candidate_tree_ids).alias("tree")
    ).withColumn("draw", _deterministic_uniform(lit(seed), "tree", key))
    samples_df = top_n_per_group(
        candidates_df, "drawn", ["draw", key], sample_size, ["tree"]
    )

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iloc[0])
        nodes = _grow_tree(
            np.stack(sample["point"]), max_depth, np.random.default_rng([seed, tree_id])
        )
        return pd.DataFrame([{"tree": tree_id, **nodes}])

    trees_df = (
        samples_df.select("tree", "point")
        .groupBy("tree")
        .applyInPandas(fit_tree, _TREE_SCHEMA)
    )
    _, *arrays = zip(*sorted(trees_df.collect()))
    return IsolationForest(sample_size, *map(np.array, arrays))


def with_isolation_score(
    df: DataFrame, output_col: str, features: Sequence[Column], forest: IsolationForest
) -> DataFrame:
    """Add each row's anomaly score, computed in Arrow batches without a shuffle."""
    forest_broadcast = df.sparkSession.sparkContext.broadcast(vars(forest))

    @pandas_udf("double")
    def score(points: pd.DataFrame) -> pd.Series:
        return pd.Series(
            IsolationForest(**forest_broadcast.value).score(
                points.to_numpy(dtype=float)
            )
        )

    feature_struct = struct(
        *[feature.alias(f"x{index}") for index, feature in enumerate(features)]
    )
    return df.withColumn(output_col, score(feature_struct))
