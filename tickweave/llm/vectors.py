"""Validate embedding columns and convert them to and from NumPy matrices."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_max, array_min, col, size, struct

from tickweave.llm.frames import materialise


class VectorTable(NamedTuple):
    """A materialised DataFrame with `id` and `vector` columns, its row count and its maximum vector dimension."""

    rows: DataFrame
    count: int
    dimensions: int


def filter_valid_vectors(
    embeddings: DataFrame, id_col: str, vector_col: str, **extra_cols: Column
) -> VectorTable:
    """Keep rows with a non-null id and a finite, non-zero vector that contains no nulls.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vector = col("vector")
    max_value = array_max(vector).cast("double")
    min_value = array_min(vector).cast("double")
    is_finite = (
        (max_value < math.inf)
        & (min_value > -math.inf)
        & (size(array_compact(vector)) == size(vector))
    )
    columns = {"id": col(id_col).cast("long"), "vector": col(vector_col), **extra_cols}
    df = embeddings.select(*[column.alias(name) for name, column in columns.items()])
    valid_df = df.filter(
        col("id").isNotNull() & is_finite & ((max_value > 0) | (min_value < 0))
    )
    deduped_df = materialise(
        valid_df.groupBy("id")
        .agg(F.max(struct("vector", *extra_cols)).alias("row"))
        .select("id", "row.*")
    )
    count, dimensions = deduped_df.agg(F.count("*"), F.max(size(vector))).first()
    return VectorTable(deduped_df, count, dimensions or 1)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert Arrow lists to a float64 matrix, zero-padding or truncating each row to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def normalise_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their norms. Rows are rescaled first to avoid underflow and overflow."""
    scale = np.maximum(np.abs(matrix).max(axis=1, keepdims=True), math.ulp(0))
    scaled = matrix / scale
    norms = np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return scaled / norms, (scale * norms).ravel()
