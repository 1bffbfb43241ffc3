"""Recurrent autoencoders (Malhotra et al., 2016) with LSTM and vanilla tanh RNN cells.

The encoder compresses a window of ticks into a latent vector, from which the decoder reconstructs the window
in reverse order. The models are trained only on normal data, so oscillations and run-ups reconstruct poorly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, get, lit, pandas_udf

from tickweave.detection.evaluation import NORMAL
from tickweave.models import training
from tickweave.models.features import PADDING, explode_core_rows, build_sequence_windows
from tickweave.models.training import Weights

CORE, MARGIN = 12, 2
INPUTS = ("move", "volume_surprise")
HIDDEN = 12
GATES = {"lstm": 4, "rnn": 1}
TRUTHS = (NORMAL, "pattern", "other")


def build_pattern_windows(features: DataFrame) -> DataFrame:
    """Build autoencoder input windows from `tick_features` output with an optional `truth` label column."""
    label = col("truth") if "truth" in features.columns else lit(NORMAL)
    target = (array_position(lit(list(TRUTHS)), label) - 1).cast("int")
    return build_sequence_windows(
        features, [col(name) for name in INPUTS], target, CORE, MARGIN
    )


@dataclass(frozen=True)
class RecurrentAutoencoders:
    """One autoencoder per cell type, each with a reconstruction error threshold for flagging rows."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        windows: DataFrame,
        false_positive_rate: float = 0.01,
        epochs: int = 3,
        seed: int = 42,
    ) -> RecurrentAutoencoders:
        """Train on windows with no labelled anomalies and calibrate thresholds to `false_positive_rate` on their rows."""
        normal_windows = windows.filter(array_max("targets") == TRUTHS.index(NORMAL))
        weights = training.fit(
            normal_windows,
            ["inputs", "targets"],
            initial_weights(seed),
            gradient,
            epochs,
            0.02,
            batch_size=64,
            min_steps=60,
        )
        quantiles = [
            training.deterministic_quantile(f"{cell}_error", 1 - false_positive_rate)
            for cell in GATES
        ]
        thresholds = (
            cls({**weights, "limits": np.zeros(len(GATES))})
            .score(normal_windows)
            .agg(*quantiles)
            .first()
        )
        return cls(
            {
                **weights,
                "limits": np.array(
                    [
                        np.inf if threshold is None else threshold
                        for threshold in thresholds
                    ]
                ),
            }
        )

    def score(self, windows: DataFrame) -> DataFrame:
        """Return the rolling mean squared reconstruction error and an anomaly flag for each row and cell type."""
        weights = self.weights

        def compute_errors(inputs: pd.Series, targets: pd.Series) -> pd.DataFrame:
            steps, mask = _to_time_major(
                training.as_matrix(inputs), training.as_matrix(targets)
            )
            neighbours = (
                np.abs(np.subtract.outer(*[np.arange(len(steps))] * 2)) <= MARGIN
            )
            counts = np.maximum(neighbours @ mask[:, :, 0], 1)
            squared_errors = {
                cell: ((_reconstruct(weights, cell, steps)[0] - steps) * mask) ** 2
                for cell in GATES
            }
            return pd.DataFrame(
                {
                    cell: list((neighbours @ errors.mean(axis=2) / counts).T)
                    for cell, errors in squared_errors.items()
                }
            )

        errors_udf = pandas_udf(
            compute_errors, ", ".join(f"{cell} array<double>" for cell in GATES)
        )
        error_cols = {f"{cell}_error": col("_errors")[cell] for cell in GATES}
        scored_windows = windows.withColumn("_errors", errors_udf("inputs", "targets"))
        scored_df = explode_core_rows(
            scored_windows, CORE, MARGIN, **error_cols, _target=col("targets")
        )
        thresholds = dict(zip(GATES, weights["limits"].tolist()))
        flags = {
            f"{cell}_flagged": col(f"{cell}_error") > threshold
            for cell, threshold in thresholds.items()
        }
        return scored_df.withColumns(
            {**flags, "truth": get(lit(list(TRUTHS)), "_target")}
        ).drop("_target")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both autoencoders to a new Parquet table."""
        training.save_weights(spark, self.weights, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RecurrentAutoencoders:
        """Load the autoencoders written by `save`."""
        return cls(training.load_weights(spark, path))


def initial_weights(seed: int) -> Weights:
    """Initialise random weights. A recurrent layer's rows are ordered as inputs, previous hidden state, bias."""
    rng = np.random.default_rng(seed)
    weights = {}
    for cell, gates in GATES.items():
        weights[f"{cell}.encoder"] = training.init_weight_matrix(
            rng, len(INPUTS) + HIDDEN + 1, gates * HIDDEN
        )
        weights[f"{cell}.decoder"] = training.init_weight_matrix(
            rng, HIDDEN + HIDDEN + 1, gates * HIDDEN
        )
        weights[f"{cell}.readout"] = training.init_weight_matrix(
            rng, HIDDEN, len(INPUTS)
        )
    return weights


def gradient(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights]:
    """Return the squared error per step, summed over both autoencoders, and its gradient."""
    steps, mask = _to_time_major(inputs, targets)
    loss, grads = 0.0, {}
    for cell in GATES:
        reconstructed, backward = _reconstruct(weights, cell, steps)
        error = (reconstructed - steps) * mask
        loss += (error**2).sum() / mask.sum()
        grads |= backward(2 * error / mask.sum())
    return loss, grads


def _to_time_major(
    inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inputs and a mask of non-padding steps, both with axes (step, window, feature)."""
    steps = inputs.reshape(*targets.shape, len(INPUTS)).swapaxes(0, 1)
    return steps, (targets.T != PADDING)[:, :, None].astype(steps.dtype)


def _reconstruct(weights: Weights, cell: str, steps: np.ndarray):
    """Return the reconstructed steps and a backward function that maps output gradients to weight gradients."""
    encoder, decoder, readout = (
        f"{cell}.{part}" for part in ("encoder", "decoder", "readout")
    )
    cell_fn = _lstm_cell if cell == "lstm" else _tanh_cell
    encoded, encoder_backward = _unroll(cell_fn, weights[encoder], steps)
    decoded, decoder_backward = _unroll(
        cell_fn, weights[decoder], np.broadcast_to(encoded[-1], encoded.shape)
    )

    def backward(grad_output: np.ndarray) -> Weights:
        grad_output = grad_output[::-1]
        grad_latent, grad_decoder = decoder_backward(grad_output @ weights[readout].T)
        grad_encoded = np.zeros_like(encoded)
        grad_encoded[-1] = grad_latent.sum(axis=0)
        grad_readout = np.tensordot(decoded, grad_output, axes=([0, 1], [0, 1]))
        return {
            encoder: encoder_backward(grad_encoded)[1],
            decoder: grad_decoder,
            readout: grad_readout,
        }

    return (decoded @ weights[readout])[::-1], backward


def _unroll(cell_fn, layer: np.ndarray, steps: np.ndarray):
    """Return a layer's hidden state after each step and a function that backpropagates through time."""
    state = memory = np.zeros((steps.shape[1], HIDDEN), layer.dtype)
    bias = np.ones((steps.shape[1], 1), layer.dtype)
    states = []
    tape = []
    for step in steps:
        layer_input = np.concatenate([step, state, bias], axis=1)
        state, memory, cell_backward = cell_fn(layer_input @ layer, memory)
        states.append(state)
        tape.append((layer_input, cell_backward))

    def backward(grad_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_steps = []
        grad_layer = np.zeros_like(layer)
        grad_state = 0
        grad_memory = 0
        for grad_output, (layer_input, cell_backward) in zip(
            grad_states[::-1], tape[::-1]
        ):
            grad_gates, grad_memory = cell_backward(
                grad_output + grad_state, grad_memory
            )
            grad_layer += layer_input.T @ grad_gates
            grad_input = grad_gates @ layer[:-1].T
            grad_steps.append(grad_input[:, :-HIDDEN])
            grad_state = grad_input[:, -HIDDEN:]
        return np.stack(grad_steps[::-1]), grad_layer

    return np.stack(states), backward


def _tanh_cell(gates: np.ndarray, memory: np.ndarray):
    state = np.tanh(gates)
    return (
        state,
        memory,
        lambda grad_state, grad_memory: (grad_state * (1 - state**2), grad_memory),
    )


def _lstm_cell(gates: np.ndarray, memory: np.ndarray):
    activations = np.tanh(gates)
    candidate = activations[:, :HIDDEN]
    input_gate, forget_gate, output_gate = (
        (activations[:, i * HIDDEN : (i + 1) * HIDDEN] + 1) / 2 for i in (1, 2, 3)
    )
    cell_state = forget_gate * memory + input_gate * candidate
    cell_tanh = np.tanh(cell_state)

    def backward(
        grad_state: np.ndarray, grad_memory: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        grad_cell = grad_memory + grad_state * output_gate * (1 - cell_tanh**2)
        grad_activations = [
            grad_cell * input_gate,
            grad_cell * candidate / 2,
            grad_cell * memory / 2,
            grad_state * cell_tanh / 2,
        ]
        return (
            np.concatenate(grad_activations, axis=1) * (1 - activations**2),
            grad_cell * forget_gate,
        )

    return output_gate * cell_tanh, cell_state, backward
