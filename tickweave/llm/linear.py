"""Distributed logistic regression: tasks sum gradients and Hessians over the full table for a few Newton steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_BATCH = 4096
MAX_ITERATIONS = 25
RELATIVE_TOLERANCE = 1e-3


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def sum_statistic(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-shape array statistic over all rows. Each task emits a single partial sum."""
    partial_sums = df.mapInArrow(
        partial(_sum_partition, statistic, shape), "place long, value double"
    )
    table = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[table["place"].to_numpy()] = table["value"].to_numpy()
    return total


def risk_shape(num_features: int) -> tuple[int, int]:
    """Return the shape of a `logistic_risk` result."""
    return num_features + 2, num_features


def logistic_risk(
    x: np.ndarray, weights: np.ndarray, positive: np.ndarray, negative: np.ndarray
) -> np.ndarray:
    """Compute the total log loss, with sample weights `positive` for class 1 and `negative` for class 0.

    The result stacks the Hessian, the gradient and a final row filled with the loss.
    """
    margin = x @ weights
    probability = sigmoid(margin)
    loss = positive @ np.logaddexp(0, -margin) + negative @ np.logaddexp(0, margin)
    gradient = ((positive + negative) * probability - positive) @ x
    hessian = (x.T * ((positive + negative) * probability * (1 - probability))) @ x
    return np.vstack([hessian, gradient, np.full(len(weights), loss)])


def minimise_risk(
    risk_fn: Callable[[np.ndarray], np.ndarray], initial: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise the maximum of one or two convex risks, plus a ridge penalty on all weights but the last.

    `risk_fn` returns stacked `logistic_risk` results. A step that does not reduce the objective is halved.
    """
    penalty = np.append(np.full(len(initial) - 1, ridge), 1e-9)
    best_weights = initial
    best_loss = np.inf
    step = np.zeros_like(initial)
    for _ in range(MAX_ITERATIONS):
        weights = best_weights + step
        l2_term = np.vstack(
            [
                np.diag(penalty),
                penalty * weights,
                np.full(len(initial), penalty @ weights**2 / 2),
            ]
        )
        risks = risk_fn(weights).reshape(-1, *l2_term.shape) + l2_term
        if (loss := risks[:, -1, 0].max()) >= best_loss:
            step = step / 2
            continue
        best_weights, best_loss = weights, loss
        # By duality, the step for the maximum of two risks is that of the convex combination with the highest minimum.
        alphas = np.linspace(0, 1, 101 if len(risks) > 1 else 1)
        candidates = [
            _newton_step(alpha * risks[0] + (1 - alpha) * risks[-1]) for alpha in alphas
        ]
        predicted_loss, step = max(candidates, key=lambda candidate: candidate[0])
        if best_loss - predicted_loss <= RELATIVE_TOLERANCE * abs(best_loss) + 1e-5:
            break
    return best_weights


def _newton_step(risk: np.ndarray) -> tuple[float, np.ndarray]:
    step = -np.linalg.solve(risk[:-2], risk[-2])
    return risk[-1, 0] + risk[-2] @ step / 2, step


def _sum_partition(
    statistic: Callable, shape: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(shape)
    for batch in batches:
        for offset in range(0, batch.num_rows, ROWS_PER_BATCH):
            total += statistic(batch.slice(offset, ROWS_PER_BATCH))
    indices = np.flatnonzero(total)
    yield pa.record_batch({"place": indices, "value": total.ravel()[indices]})
