"""A one-class support vector machine (Schölkopf et al., 2001) with a Gaussian (RBF) kernel.

The kernel is approximated from a small sample of landmark rows (the Nyström method). This makes the
problem linear, so it can be solved by gradient descent over any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, pandas_udf, stddev_pop, struct

from tickweave.functions.numbers import hash_fraction
from tickweave.models import training
from tickweave.models.features import POINT_FEATURES
from tickweave.models.training import Weights

KERNEL_WIDTH = 2.5


@dataclass(frozen=True)
class OneClassSvm:
    """A decision boundary around the normal rows of `tick_features`."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        normal_df: DataFrame,
        outside: float = 0.05,
        epochs: int = 3,
        num_landmarks: int = 64,
    ) -> OneClassSvm:
        """Fit a decision boundary that treats the fraction `outside` of the training rows as outliers.

        Training uses all rows; the kernel approximation uses `num_landmarks` of them, sampled by hash.
        """
        kernel = _fit_nystroem_kernel(normal_df, num_landmarks)
        initial_weights = {
            "direction": _nystroem_transform(kernel, kernel["landmarks"]).mean(axis=0),
            "offset": np.zeros(1),
        }
        examples = normal_df.select(
            "symbol", "idx", array(*POINT_FEATURES).alias("point")
        )
        gradient_fn = partial(hinge_gradient, kernel, outside)
        plane = training.fit(
            examples,
            ["point"],
            initial_weights,
            gradient_fn,
            epochs,
            rate=0.01,
            batch_size=512,
            min_steps=100,
        )
        # For a fixed direction the optimal offset is a quantile, which is more accurate than gradient descent.
        uncalibrated = cls({**kernel, **plane, "offset": np.zeros(1)})
        threshold = (
            uncalibrated.score(normal_df)
            .agg(training.deterministic_quantile("score", 1 - outside))
            .first()[0]
        )
        return cls({**uncalibrated.weights, "offset": np.array([-(threshold or 0.0)])})

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the signed distance to the decision boundary, and `flagged`, true where it is positive (outside)."""
        weights = self.weights
        unit_normal = weights["direction"] / np.linalg.norm(weights["direction"])

        def compute_distance(points: pd.DataFrame) -> pd.Series:
            return pd.Series(
                weights["offset"][0]
                - _nystroem_transform(weights, points.to_numpy()) @ unit_normal
            )

        scored = df.withColumn(
            "score", pandas_udf(compute_distance, "double")(struct(*POINT_FEATURES))
        )
        return scored.withColumn("flagged", col("score") > 0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table."""
        training.save_weights(spark, self.weights, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OneClassSvm:
        """Load a model written by `save`."""
        return cls(training.load_weights(spark, path))


def hinge_gradient(
    kernel: Weights, outside: float, plane: Weights, points: np.ndarray
) -> tuple[float, Weights]:
    """Return the one-class SVM loss for a batch and its gradient."""
    embedded = _nystroem_transform(kernel, points)
    direction = plane["direction"]
    offset = plane["offset"]
    slack = np.maximum(offset - embedded @ direction, 0)
    slack_grad = (slack > 0) / (outside * len(points))
    loss = direction @ direction / 2 - offset[0] + slack.mean() / outside
    return loss, {
        "direction": direction - slack_grad @ embedded,
        "offset": np.array([slack_grad.sum() - 1]),
    }


def _fit_nystroem_kernel(normal_df: DataFrame, num_landmarks: int) -> Weights:
    row_count, *stddevs = normal_df.agg(
        count("*"), *map(stddev_pop, POINT_FEATURES)
    ).first()
    row_hash = hash_fraction("symbol", "idx")
    sampled = (
        normal_df.filter(row_hash <= 4 * num_landmarks / max(row_count, 1))
        .orderBy(row_hash)
        .select(*POINT_FEATURES)
    )
    landmarks = np.array(sampled.take(num_landmarks) or [[0.0] * len(POINT_FEATURES)])
    bandwidths = KERNEL_WIDTH * np.array(
        [np.float32(stddev or 1.0) for stddev in stddevs], dtype=float
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        _rbf_kernel(landmarks, landmarks, bandwidths)
    )
    is_significant = eigenvalues > 1e-3
    return {
        "landmarks": landmarks,
        "widths": bandwidths,
        "projection": eigenvectors[:, is_significant]
        / np.sqrt(eigenvalues[is_significant]),
    }


def _nystroem_transform(kernel: Weights, points: np.ndarray) -> np.ndarray:
    return (
        _rbf_kernel(points, kernel["landmarks"], kernel["widths"])
        @ kernel["projection"]
    )


def _rbf_kernel(
    points: np.ndarray, landmarks: np.ndarray, bandwidths: np.ndarray
) -> np.ndarray:
    left = points / bandwidths
    right = landmarks / bandwidths
    return np.exp(
        left @ right.T - (left**2).sum(axis=1)[:, None] / 2 - (right**2).sum(axis=1) / 2
    )
