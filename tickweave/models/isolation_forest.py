"""An isolation forest (Liu, Ting and Zhou, 2008), which detects outliers by how few random splits isolate them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickweave.functions.numbers import hash_fraction
from tickweave.models.training import Weights, as_matrix, load_weights, save_weights

# The depth of a balanced tree over the algorithm's standard subsample of 256 rows.
TREE_DEPTH = 8
NUM_LEAVES = 1 << TREE_DEPTH


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in heap order: a `feature` and `threshold` per node, and a path `length` per leaf."""

    features: Sequence[str]
    trees: Weights

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        num_trees: int = 100,
        seed: int = 42,
        rows_per_tree: int = 256,
    ) -> IsolationForest:
        """Build the trees in parallel, each on about `rows_per_tree` rows. `df` must have `symbol` and `idx`.

        Rows are sampled by hash, so the same input and seed give the same forest regardless of partitioning.
        """
        samples_per_row = num_trees * rows_per_tree / max(df.count(), rows_per_tree)
        num_replicas = math.ceil(samples_per_row)
        sampling_key = (lit(seed), "symbol", "idx", "_ticket")
        build_trees_udf = pandas_udf(
            _build_trees,
            "feature array<double>, threshold array<double>, length array<double>",
        )
        tree_rows = (
            df.withColumn("_ticket", explode(sequence(lit(1), lit(num_replicas))))
            .filter(hash_fraction(*sampling_key) < samples_per_row / num_replicas)
            .groupBy(
                pmod(xxhash64(*sampling_key, lit("tree")), lit(num_trees)).alias("tree")
            )
            .agg(collect_list(array(*features)).alias("points"))
            .select(
                "tree",
                build_trees_udf(xxhash64(lit(seed), "tree"), "points").alias("nodes"),
            )
            .collect()
        )
        nodes = np.array([row.nodes for row in sorted(tree_rows)]).reshape(
            -1, 3, NUM_LEAVES
        )
        return cls(
            tuple(features),
            dict(zip(("feature", "threshold", "length"), nodes.swapaxes(0, 1))),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, in (0, 1]: near 1 for outliers, and around 0.5 or less for inliers."""
        feature, threshold, length = (
            self.trees[name] for name in ("feature", "threshold", "length")
        )

        def compute_anomaly_score(points: pd.DataFrame) -> pd.Series:
            values = points.to_numpy().ravel()
            row_offsets = np.arange(len(points)) * points.shape[1]
            total_length = np.zeros(len(points))
            for split_features, thresholds, path_lengths in zip(
                feature.astype(np.intp), threshold, length
            ):
                node = np.ones(len(points), dtype=np.intp)
                for _ in range(TREE_DEPTH):
                    node = 2 * node + (
                        values[row_offsets + split_features[node]] > thresholds[node]
                    )
                total_length += path_lengths[node - NUM_LEAVES]
            return pd.Series(
                0.5 ** (total_length / len(length) if len(length) else total_length + 1)
            )

        return df.withColumn(
            "score", pandas_udf(compute_anomaly_score, "double")(struct(*self.features))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest as a new Parquet table."""
        feature_indices = {
            f"column:{name}": np.array([float(i)])
            for i, name in enumerate(self.features)
        }
        save_weights(spark, {**self.trees, **feature_indices}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsolationForest:
        """Load a forest written by `save`."""
        arrays = load_weights(spark, path)
        feature_indices = {
            name: arrays.pop(name)[0]
            for name in list(arrays)
            if name.startswith("column:")
        }
        return cls(
            tuple(
                name.removeprefix("column:")
                for name in sorted(feature_indices, key=feature_indices.get)
            ),
            arrays,
        )


def _build_trees(seeds: pd.Series, samples: pd.Series) -> pd.DataFrame:
    trees = [
        _build_tree(np.random.default_rng(abs(seed)), as_matrix(pd.Series(rows)))
        for seed, rows in zip(seeds, samples)
    ]
    return pd.DataFrame(trees, columns=["feature", "threshold", "length"])


def _build_tree(rng: np.random.Generator, sample: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build one tree. Unsplit nodes route all points left; path lengths are normalised by the expected length."""
    feature = np.zeros(NUM_LEAVES)
    threshold = np.full(NUM_LEAVES, np.inf)
    length = np.ones(NUM_LEAVES)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if depth < TREE_DEPTH and len(splittable):
            feature[node] = column = splittable[rng.integers(len(splittable))]
            threshold[node] = min(
                rng.uniform(low[column], high[column]),
                np.nextafter(high[column], -np.inf),
            )
            right_mask = points[:, column] > threshold[node]
            stack += [
                (2 * node, depth + 1, points[~right_mask]),
                (2 * node + 1, depth + 1, points[right_mask]),
            ]
        elif len(sample) > 1:
            path_length = depth + _average_path_length(len(points))
            length[(node << (TREE_DEPTH - depth)) - NUM_LEAVES] = (
                path_length / _average_path_length(len(sample))
            )
    return feature, threshold, length


def _average_path_length(num_points: int) -> float:
    """Return the expected depth at which random splits isolate one of `num_points` points."""
    return (
        num_points - 1
        if num_points <= 2
        else 2
        * (math.log(num_points - 1) + np.euler_gamma - (num_points - 1) / num_points)
    )
