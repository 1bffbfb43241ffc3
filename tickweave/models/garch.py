"""GARCH(1,1) volatility models (Bollerslev, 1986), fitted per symbol by maximum likelihood.

Optimisation starts with a grid search and continues with Fisher scoring. It needs only sums over
the returns, so long series are split into chunks whose statistics Spark aggregates after each step.
The recursion is affine, so each chunk's exact initial state follows from one summary per earlier chunk.
A series that fits in one chunk runs the same optimisation in a single UDF call, with the same result.

Internally, squared returns are normalised by their mean, and a model is a row (omega, alpha, beta).
A state has one column per model: the variance and its derivatives with respect to omega, alpha and beta.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    log,
    pandas_udf,
    size,
    sort_array,
    sqrt,
    struct,
)

from tickweave.functions.numbers import floor_div
from tickweave.plans.lookups import join_skew_aware
from tickweave.plans.ordering import BlockOrdering
from tickweave.plans.scratch import materialize
from tickweave.session import get_shuffle_partitions

LOWER_BOUNDS = np.array([1e-8, 0.0, 0.0])
MAX_PERSISTENCE = 1 - 1e-9
UPPER_BOUNDS = np.array([np.inf, MAX_PERSISTENCE, MAX_PERSISTENCE])
INITIAL_STATE = np.array([[1.0], [0.0], [0.0], [0.0]])
CHUNK_ROWS = 1 << 16

PARAM_GRID = (
    np.array(
        [
            (20 - alpha - beta, alpha, beta)
            for beta in range(20)
            for alpha in range(20 - beta)
        ]
    )
    / 20
)
STEP_SIZES = np.array([0, 2, 1, 0.4, 0.1])
MAX_SCORING_STEPS = 20
MIN_IMPROVEMENT = 1e-3
MODELS_PER_BATCH = 30

# Statistics per model: log likelihood, next variance, three gradient terms and a 3 x 3 Fisher information matrix.
NUM_STATISTICS = 14


def fit_garch(
    returns: DataFrame, min_returns: int = 100, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Fit a model for each symbol with at least `min_returns` values of `log_return`, not all zero."""
    squared_returns = materialize(
        returns.select("symbol", "idx", (col("log_return") ** 2).alias("square"))
    )
    symbol_stats = materialize(
        squared_returns.groupBy("symbol")
        .agg(count("*").alias("normal_returns"), avg("square").alias("mean_square"))
        .filter((col("normal_returns") >= min_returns) & (col("mean_square") > 0))
    )
    needs_chunking = col("normal_returns") > chunk_rows
    fitted = _fit_unchunked(squared_returns, symbol_stats.filter(~needs_chunking))
    if not symbol_stats.filter(needs_chunking).isEmpty():
        fitted = fitted.unionByName(
            _fit_chunked(
                squared_returns, symbol_stats.filter(needs_chunking), chunk_rows
            )
        )
    best, scale = col("best"), col("mean_square")
    return symbol_stats.join(fitted, "symbol").select(
        "symbol",
        "normal_returns",
        (best[0] * scale).alias("omega"),
        best[1].alias("alpha"),
        best[2].alias("beta"),
        (best[3] - col("normal_returns") * log(2 * np.pi * scale) / 2).alias(
            "log_likelihood"
        ),
        sqrt(best[4] * scale).alias("next_volatility"),
    )


def _fit_unchunked(squared_returns: DataFrame, symbol_stats: DataFrame) -> DataFrame:
    def fit_sequences(sequences: pd.Series) -> pd.Series:
        return pd.Series([_fit_sequence(sequence) for sequence in sequences])

    # Fitting is expensive relative to the data size, so set the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(squared_returns.sparkSession)
    sequences = (
        _normalise_squares(squared_returns, symbol_stats)
        .repartition(num_partitions, "symbol")
        .groupBy("symbol")
        .agg(_collect_sorted_sequence())
    )
    return sequences.select(
        "symbol", pandas_udf(fit_sequences, "array<double>")("sequence").alias("best")
    )


def _fit_chunked(
    squared_returns: DataFrame, symbol_stats: DataFrame, chunk_rows: int
) -> DataFrame:
    def run_scoring_step(batch: pd.DataFrame) -> pd.DataFrame:
        results = []
        for step, models, stats in batch.itertuples(index=False):
            models = models.reshape(-1, 3)
            stats = stats.reshape(-1, NUM_STATISTICS)
            results.append(
                (
                    _propose_models(models, stats).ravel(),
                    _select_best_model(models, stats),
                    _has_converged(step, stats),
                )
            )
        return pd.DataFrame(results, columns=["models", "best", "is_done"])

    numbered = BlockOrdering(squared_returns).numbered(
        _normalise_squares(squared_returns, symbol_stats), "position"
    )
    is_last = bool_or(col("position") == col("normal_returns") - 1).alias("is_last")
    chunk_start = (floor_div("position", chunk_rows) * chunk_rows).alias("chunk")
    chunks = materialize(
        numbered.groupBy("symbol", chunk_start).agg(_collect_sorted_sequence(), is_last)
    )
    step_udf = pandas_udf(
        run_scoring_step, "models array<double>, best array<double>, is_done boolean"
    )
    candidates = symbol_stats.select("symbol", lit(PARAM_GRID.ravel()).alias("models"))
    converged = []
    while not candidates.isEmpty():
        with_stats = candidates.hint("merge").join(
            _aggregate_chunk_statistics(chunks, candidates), "symbol"
        )
        step_results = with_stats.select(
            "symbol",
            step_udf(struct(lit(len(converged)), "models", "sums")).alias("outcome"),
        )
        step_results = materialize(step_results.select("symbol", "outcome.*"))
        candidates = step_results.filter("not is_done").select("symbol", "models")
        converged.append(step_results.filter("is_done").select("symbol", "best"))
    return reduce(DataFrame.union, converged)


def _aggregate_chunk_statistics(chunks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute `sums` for each symbol's `models`: summarise the chunks, propagate their states, then sum their statistics."""

    def summarise_chunks(sequences: pd.Series, models: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _summarise_chunk(values, params.reshape(-1, 3)).ravel()
                for values, params in zip(sequences, models)
            ]
        )

    def propagate_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = INITIAL_STATE
        for batch in batches:
            states = []
            for row in batch.itertuples():
                beta = row.models[2::3]
                states.append(
                    state if row.chunk else INITIAL_STATE.repeat(len(beta), axis=1)
                )
                state = row.summary.reshape(4, -1) + beta**row.rows * states[-1]
                state[3] += row.rows * beta ** (row.rows - 1) * states[-1][0]
            yield batch[["symbol", "chunk", "models"]].assign(
                state=[chunk_state.ravel() for chunk_state in states]
            )

    def compute_chunk_stats(batch: pd.DataFrame) -> pd.Series:
        rows = batch.itertuples(index=False)
        return pd.Series(
            [
                _compute_statistics(
                    x, params.reshape(-1, 3), state.reshape(4, -1), is_last
                ).ravel()
                for x, params, state, is_last in rows
            ]
        )

    summary = pandas_udf(summarise_chunks, "array<double>")("sequence", "models").alias(
        "summary"
    )
    initial_states = (
        join_skew_aware(chunks, candidates, "chunk", how="inner", is_cheap=True)
        .select("symbol", "chunk", "models", size("sequence").alias("rows"), summary)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "chunk")
        .mapInPandas(
            propagate_states,
            "symbol string, chunk bigint, models array<double>, state array<double>",
        )
    )
    chunk_stats = pandas_udf(compute_chunk_stats, "array<double>")(
        struct("sequence", "models", "state", "is_last")
    )
    return (
        chunks.join(initial_states, ["symbol", "chunk"])
        .select("symbol", array_to_vector(chunk_stats).alias("sums"))
        .groupBy("symbol")
        .agg(vector_to_array(Summarizer.sum(col("sums"))).alias("sums"))
    )


def _normalise_squares(
    squared_returns: DataFrame, symbol_stats: DataFrame
) -> DataFrame:
    joined = join_skew_aware(
        squared_returns, symbol_stats, "idx", how="inner", is_cheap=True
    )
    return joined.withColumn("square", col("square") / col("mean_square"))


def _collect_sorted_sequence() -> Column:
    return sort_array(collect_list(struct("idx", "square")))["square"].alias("sequence")


def _fit_sequence(squared_returns: np.ndarray) -> np.ndarray:
    """Run the grid search and Fisher scoring on one in-memory sequence."""
    step, models = 0, PARAM_GRID
    while not _has_converged(
        step,
        stats := _compute_statistics(
            squared_returns, models, INITIAL_STATE.repeat(len(models), axis=1)
        ),
    ):
        step = step + 1
        models = _propose_models(models, stats)
    return _select_best_model(models, stats)


def _has_converged(step: int, stats: np.ndarray) -> bool:
    """Return whether the step limit is reached or no model beats the first by `MIN_IMPROVEMENT`.

    Improvement is checked from step 2: step 0 ranks the grid, and step 1 only computes the gradient.
    """
    return step >= MAX_SCORING_STEPS or (
        step > 1 and bool(stats[:, 0].max() - stats[0, 0] < MIN_IMPROVEMENT)
    )


def _summarise_chunk(squared_returns: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Return the final state of a chunk, given an all-zero initial state."""
    return np.hstack(
        [
            states[:, :, -1].copy()
            for states in _iter_states(
                squared_returns, models, np.zeros((4, len(models)))
            )
        ]
    )


def _compute_statistics(
    squared_returns: np.ndarray,
    models: np.ndarray,
    initial_state: np.ndarray,
    is_last: bool = True,
) -> np.ndarray:
    """Return one row of `NUM_STATISTICS` values per model."""
    stats = []
    for states in _iter_states(squared_returns, models, initial_state):
        variance = states[0, :, :-1]
        batch_stats = np.zeros((states.shape[1], NUM_STATISTICS))
        squared_residuals = squared_returns / variance
        batch_stats[:, 0] = -(np.log(variance) + squared_residuals).sum(axis=1) / 2
        batch_stats[:, 1] = is_last * states[0, :, -1]
        if len(models) < len(PARAM_GRID):
            log_variance_grads = states[1:, :, :-1] / variance
            batch_stats[:, 2:5] = (
                np.einsum("pmt,mt->mp", log_variance_grads, squared_residuals - 1) / 2
            )
            batch_stats[:, 5:] = (
                np.einsum(
                    "pmt,qmt->mpq", log_variance_grads, log_variance_grads
                ).reshape(-1, 9)
                / 2
            )
        stats.append(batch_stats)
    return np.vstack(stats)


def _iter_states(
    squared_returns: np.ndarray, models: np.ndarray, initial_state: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the states before each return and after the last, per batch of models. The grid search skips derivatives."""
    for offset in range(0, len(models), MODELS_PER_BATCH):
        omega, alpha, beta = models[offset : offset + MODELS_PER_BATCH].T[:, :, None]
        states = np.zeros((4, len(beta), len(squared_returns) + 1))
        states[:, :, 0], states[0, :, 1:] = (
            initial_state[:, offset : offset + MODELS_PER_BATCH],
            omega + alpha * squared_returns,
        )
        _solve_linear_recurrence(states[0], beta)
        if len(models) < len(PARAM_GRID):
            states[1, :, 1:], states[2, :, 1:], states[3, :, 1:] = (
                1,
                squared_returns,
                states[0, :, :-1],
            )
            _solve_linear_recurrence(states[1:], beta)
        yield states


def _solve_linear_recurrence(values: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Solve `y[t] = values[t] + beta * y[t - 1]` in place along the last axis, by recursive doubling."""
    lag, weight = 1, beta
    while lag < values.shape[-1] and weight.max() > 1e-30:
        values[..., lag:] += weight * values[..., :-lag]
        lag, weight = 2 * lag, weight * weight
    return values


def _select_best_model(models: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Return the highest-likelihood model's parameters, followed by its log likelihood and next variance."""
    best_idx = stats[:, 0].argmax()
    return np.concatenate([models[best_idx], stats[best_idx, :2]])


def _propose_models(models: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Return the current best model and line search candidates along the Fisher scoring direction."""
    best_idx = stats[:, 0].argmax()
    model = models[best_idx]
    gradient = stats[best_idx, 2:5]
    information = stats[best_idx, 5:].reshape(3, 3)
    is_free = ~(
        ((model <= LOWER_BOUNDS) & (gradient < 0))
        | ((model >= UPPER_BOUNDS) & (gradient > 0))
    )
    direction = (
        np.linalg.pinv(
            information * np.outer(is_free, is_free), rcond=1e-10, hermitian=True
        )
        @ gradient
    )
    candidates = np.clip(
        model + STEP_SIZES[:, None] * direction, LOWER_BOUNDS, UPPER_BOUNDS
    )
    candidates[:, 2] = np.minimum(candidates[:, 2], MAX_PERSISTENCE - candidates[:, 1])
    return candidates
