"""A small transformer encoder (Vaswani et al., 2017) that detects flash moves and halts per row.

A falling price may be the start of a crash or the end of a spike; attention over the surrounding
rows distinguishes them. Each head learns a relative position bias instead of using absolute positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    get,
    lit,
    pandas_udf,
)

from tickweave.anomalies.shapes import FlashCrash, FlashSpike, LiquidityHalt
from tickweave.models import training
from tickweave.models.features import PADDING, explode_core_rows, build_sequence_windows
from tickweave.models.training import Weights
from tickweave.operators.labels import with_interval_bounds
from tickweave.plans.intervals import add_coverage_flags

CLASSES = (
    "none",
    FlashCrash.label_type,
    FlashSpike.label_type,
    LiquidityHalt.label_type,
)
CORE, MARGIN = 32, 16
STEPS = CORE + 2 * MARGIN
INPUTS = 5
WIDTH, HEADS, INNER_WIDTH = 16, 4, 32
WINDOWS_PER_SCORING_BATCH = 64

DISTANCE = np.subtract.outer(np.arange(STEPS), np.arange(STEPS)) + STEPS - 1


def build_event_windows(
    features: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Build the transformer's input windows from `tick_features` and, for training, their labels."""
    target = lit(0)
    if labels is not None:
        class_conditions = {name: col("label_type") == name for name in CLASSES[1:]}
        features = add_coverage_flags(
            features, with_interval_bounds(labels), **class_conditions
        )
        target = array_position(F.array(*class_conditions), True).cast("int")
    is_zero_return = (col("log_return") == 0).cast("double")
    inputs = [
        col("move") / 2,
        col("move_size") - 1,
        col("move_surprise") - 1,
        col("volume_surprise"),
        is_zero_return,
    ]
    return build_sequence_windows(features, inputs, target, CORE, MARGIN)


@dataclass(frozen=True)
class TransformerDetector:
    """One self-attention block and a feed-forward layer, with a softmax over `CLASSES` per row."""

    weights: Weights

    @classmethod
    def fit(
        cls, windows: DataFrame, epochs: int = 4, seed: int = 42
    ) -> TransformerDetector:
        """Train on labelled windows."""
        columns = ["inputs", "targets"]
        weights = initial_weights(seed)
        return cls(
            training.fit(
                windows,
                columns,
                weights,
                gradient,
                epochs,
                rate=0.02,
                batch_size=16,
                min_steps=80,
            )
        )

    def score(self, windows: DataFrame, *keep: str) -> DataFrame:
        """Return each row's `predicted_type`, `confidence` and `truth` label, plus the window columns in `keep`."""
        weights = {
            name: array.astype(np.float32) for name, array in self.weights.items()
        }

        def predict(inputs: pd.Series) -> pd.DataFrame:
            sequences = training.as_matrix(inputs).reshape(-1, STEPS, INPUTS)
            batches = np.array_split(
                sequences, 1 + len(sequences) // WINDOWS_PER_SCORING_BATCH
            )
            probs = np.concatenate(
                [_forward(weights, batch)[0] for batch in batches]
            ).astype(float)
            class_ids = probs.argmax(axis=2).astype(np.int32)
            return pd.DataFrame(
                {
                    "predicted_type": list(class_ids),
                    "confidence": list(probs.max(axis=2)),
                }
            )

        prediction = pandas_udf(
            predict, "predicted_type array<int>, confidence array<double>"
        )("inputs")
        step_columns = {
            "predicted_type": col("_outcome.predicted_type"),
            "confidence": col("_outcome.confidence"),
            "truth": col("targets"),
            **{name: array_repeat(name, STEPS) for name in keep},
        }
        scored = explode_core_rows(
            windows.withColumn("_outcome", prediction), CORE, MARGIN, **step_columns
        )
        return scored.withColumns(
            {
                name: get(lit(list(CLASSES)), name)
                for name in ("predicted_type", "truth")
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table."""
        training.save_weights(spark, self.weights, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TransformerDetector:
        """Load a model written by `save`."""
        return cls(training.load_weights(spark, path))


def initial_weights(seed: int) -> Weights:
    """Initialise random dense layers, with the bias in the last row, and centre each head on a different relative offset."""
    rng = np.random.default_rng(seed)
    layer_shapes = {
        "embed": (INPUTS, WIDTH),
        "attend": (WIDTH, 3 * WIDTH),
        "expand": (2 * WIDTH, INNER_WIDTH),
        "classify": (INNER_WIDTH, len(CLASSES)),
    }
    weights = {
        name: training.init_weight_matrix(rng, fan_in + 1, fan_out)
        for name, (fan_in, fan_out) in layer_shapes.items()
    }
    head_offsets = np.linspace(-MARGIN, MARGIN, HEADS)[:, None] * 0.75
    return {
        **weights,
        "distance": -np.abs(np.arange(1 - STEPS, STEPS) - head_offsets) / 4,
    }


def gradient(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy over the non-padding steps of a batch, and its gradient."""
    probs, backward = _forward(weights, inputs.reshape(-1, STEPS, INPUTS))
    one_hot = targets[:, :, None] == np.arange(len(CLASSES))
    loss_weights = ((targets != PADDING)[:, :, None] / one_hot.sum()).astype(
        probs.dtype
    )
    return -np.log(probs[one_hot] + 1e-30).mean(), backward(
        (probs - one_hot) * loss_weights
    )


def _forward(weights: Weights, inputs: np.ndarray):
    """Return per-step class probabilities and a function that backpropagates logit gradients to the weights."""

    def dense(name: str, x: np.ndarray) -> np.ndarray:
        return x @ weights[name][:-1] + weights[name][-1]

    scale = (WIDTH // HEADS) ** -0.5
    embedded = np.tanh(dense("embed", inputs))
    query, key, value = (
        dense("attend", embedded)
        .reshape(len(inputs), STEPS, 3, HEADS, -1)
        .transpose(2, 0, 3, 1, 4)
    )
    attention = _softmax(
        scale * query @ key.swapaxes(2, 3) + weights["distance"][:, DISTANCE]
    )
    combined = np.concatenate(
        [embedded, (attention @ value).swapaxes(1, 2).reshape(embedded.shape)], axis=2
    )
    hidden = np.maximum(dense("expand", combined), 0)

    def backward(grad_logits: np.ndarray) -> Weights:
        grads = {}

        def dense_backward(
            name: str, x: np.ndarray, grad_output: np.ndarray
        ) -> np.ndarray:
            grads[name] = np.vstack(
                [
                    np.tensordot(x, grad_output, ([0, 1], [0, 1])),
                    grad_output.sum(axis=(0, 1)),
                ]
            )
            return grad_output @ weights[name][:-1].T

        grad_combined = dense_backward(
            "expand",
            combined,
            dense_backward("classify", hidden, grad_logits) * (hidden > 0),
        )
        grad_context = (
            grad_combined[:, :, WIDTH:]
            .reshape(len(inputs), STEPS, HEADS, -1)
            .swapaxes(1, 2)
        )
        grad_scores = grad_context @ value.swapaxes(2, 3) * attention
        grad_scores -= attention * grad_scores.sum(axis=3, keepdims=True)
        grads["distance"] = np.stack(
            [
                np.bincount(DISTANCE.ravel(), head.ravel())
                for head in grad_scores.sum(axis=0)
            ]
        )
        grad_scores *= scale
        grad_qkv_parts = [
            grad_scores @ key,
            grad_scores.swapaxes(2, 3) @ query,
            attention.swapaxes(2, 3) @ grad_context,
        ]
        grad_qkv = (
            np.stack(grad_qkv_parts)
            .transpose(1, 3, 0, 2, 4)
            .reshape(len(inputs), STEPS, -1)
        )
        grad_embedded = grad_combined[:, :, :WIDTH] + dense_backward(
            "attend", embedded, grad_qkv
        )
        dense_backward("embed", inputs, grad_embedded * (1 - embedded**2))
        return grads

    return _softmax(dense("classify", hidden)), backward


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)
