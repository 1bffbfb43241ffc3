"""Data-parallel gradient descent with periodic parameter averaging (McDonald, Hall and Mann, 2010).

In each epoch, every shard trains a local copy of the weights on its own examples, and Spark
averages the copies. Only the weights, a few thousand values, ever leave the executors. Shard
assignment and row order depend only on the examples, so training is reproducible across clusters.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    lit,
    percentile,
    pmod,
    rint,
    sinh,
    xxhash64,
)

from tickweave.sources.folders import Folder

Weights = dict[str, np.ndarray]
GradientFn = Callable[..., tuple[float, Weights]]

# Moment decay rates and numerical stability term for Adam (Kingma and Ba, 2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-8

# Small datasets use up to BASE_SHARD_COUNT shards of several batches each; large ones use about SHARD_ROWS rows per shard.
BASE_SHARD_COUNT = 8
MIN_BATCHES_PER_SHARD = 8
SHARD_ROWS = 50_000
WEIGHTS_SCHEMA = "name string, shape array<int>, values array<double>"


def fit(
    examples: DataFrame,
    columns: Sequence[str],
    weights: Weights,
    gradient_fn: GradientFn,
    epochs: int,
    rate: float,
    batch_size: int,
    min_steps: int,
) -> Weights:
    """Minimise the loss of `gradient_fn(weights, *matrices) -> (loss, gradients)` over all examples.

    `columns` are fixed-length array columns that become the matrices of a mini-batch. In each epoch,
    a shard makes the fewest full passes over its examples needed for `min_steps` updates.
    """
    num_examples = examples.count()
    if num_examples == 0:
        return weights
    num_shards = max(
        min(BASE_SHARD_COUNT, 2 + num_examples // (MIN_BATCHES_PER_SHARD * batch_size)),
        math.ceil(num_examples / SHARD_ROWS),
    )
    row_hash = xxhash64(*examples.columns)
    shards = examples.repartitionById(
        num_shards, pmod(row_hash, lit(num_shards)).cast("int")
    ).sortWithinPartitions(row_hash)
    shards = shards.select(*columns).persist()
    try:
        for epoch in range(epochs):
            train_shard = _make_local_optimiser(
                weights,
                gradient_fn,
                rate * (1 - epoch / epochs),
                batch_size,
                min_steps,
                epoch,
            )
            local_weights = shards.mapInPandas(
                train_shard, "at int, value double, examples bigint"
            )
            # Sum as decimals: unlike with doubles, the result does not depend on the order in which shards arrive.
            weighted_mean = F.sum(
                (col("value") * col("examples") / num_examples).cast("decimal(28, 18)")
            )
            averaged = sorted(
                local_weights.groupBy("at").agg(weighted_mean.cast("float")).collect()
            )
            weights = _unflatten(np.array([value for _, value in averaged]), weights)
    finally:
        shards.unpersist()
    return weights


def deterministic_quantile(column: str, probability: float) -> Column:
    """Compute a quantile to about four digits. Unlike a quantile sketch, it does not depend on partitioning."""
    return sinh(percentile(rint(asinh(column) * 1e4), probability) / 1e4)


def as_matrix(column: pd.Series) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix with one row per array."""
    return np.stack(column.to_numpy())


def init_weight_matrix(
    rng: np.random.Generator, fan_in: int, fan_out: int
) -> np.ndarray:
    """Return random weights that preserve the scale of their input (LeCun normal initialisation)."""
    return rng.normal(scale=fan_in**-0.5, size=(fan_in, fan_out))


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Save named arrays as a new Parquet table, which becomes visible only once fully written."""
    rows = [
        (name, list(array.shape), array.ravel().tolist())
        for name, array in weights.items()
    ]
    parent, name = posixpath.split(path.rstrip("/"))
    weights_df = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["name", "shape", "values"]), WEIGHTS_SCHEMA
    )
    if not Folder(spark, parent or ".").write_once(name, weights_df.coalesce(1)):
        raise FileExistsError(path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load the arrays written by `save_weights`."""
    rows = spark.read.schema(WEIGHTS_SCHEMA).parquet(path).collect()
    return {name: np.reshape(values, shape) for name, shape, values in rows}


def _make_local_optimiser(
    initial_weights: Weights,
    gradient_fn: GradientFn,
    rate: float,
    batch_size: int,
    min_steps: int,
    seed: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def train_shard(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (parts := list(frames)):
            return
        shard = pd.concat(parts)
        flat_weights = _flatten(initial_weights, initial_weights)
        weights = _unflatten(flat_weights, initial_weights)
        rng = np.random.default_rng(seed)
        first_moment = np.zeros_like(flat_weights)
        second_moment = np.zeros_like(flat_weights)
        matrices = [as_matrix(shard[name]) for name in shard.columns]
        num_passes = max(1, math.ceil(min_steps * batch_size / len(shard)))
        indices = np.concatenate(
            [rng.permutation(len(shard)) for _ in range(num_passes)]
        )
        for step, batch in enumerate(
            np.array_split(indices, math.ceil(len(indices) / batch_size)), 1
        ):
            grad = _flatten(
                gradient_fn(weights, *[matrix[batch] for matrix in matrices])[1],
                initial_weights,
            )
            first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + EPSILON
            flat_weights -= rate * first_moment / (1 - MEAN_DECAY**step) / denominator
        yield pd.DataFrame(
            {
                "at": np.arange(len(flat_weights), dtype=np.int32),
                "value": flat_weights,
                "examples": len(shard),
            }
        )

    return train_shard


def _flatten(arrays: Weights, template: Weights) -> np.ndarray:
    return np.concatenate(
        [np.ravel(arrays[name]) for name in template], dtype=np.float32
    )


def _unflatten(flat_weights: np.ndarray, template: Weights) -> Weights:
    """Return views into `flat_weights` with the names and shapes of `template`."""
    segments = np.split(
        flat_weights, np.cumsum([array.size for array in template.values()])[:-1]
    )
    return {
        name: segment.reshape(array.shape)
        for (name, array), segment in zip(template.items(), segments)
    }
