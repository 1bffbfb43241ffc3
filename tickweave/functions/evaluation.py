"""Helpers that avoid re-evaluating an expensive expression that is referenced multiple times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once regardless of how often `func` references it."""
    return transform(array(expr), func)[0]


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown, so downstream filters do not recompute it.

    Spark pushes a filter below a plain projection by inlining the projected expression into the predicate.
    It does not do this for generator output, so the column is exploded from a single-element array.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
