"""DataFrame helpers shared by the corpus operators, implemented in plain Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from tickweave.plans.lookups import join_null_safe
from tickweave.plans.scratch import materialize
from tickweave.session import overridden

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and clean up its upstream shuffle files.

    Downstream stages read the stored table, so they survive executor loss. AQE can also split a
    skewed key in a join of two stored tables, which it cannot do when one side is an aggregate.
    """
    with overridden(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return materialize(df)


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def to_utf8_bytes(text_col: str) -> Column:
    """Return the UTF-8 bytes of `text_or_empty`."""
    return text_or_empty(text_col).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name = f"_{name}"
    return name


def build_schema(df: DataFrame, passthrough_col: str, extra_ddl: str) -> StructType:
    """Build a nullable schema of `passthrough_col`, with its type in `df`, followed by the `extra_ddl` columns."""
    return StructType(
        [df.schema[passthrough_col], *StructType.fromDDL(extra_ddl)]
    ).toNullable()


def draw(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `key_cols`. The result is independent of partitioning."""
    uniform_hash = xxhash64(lit("draw"), *key_cols) / 2.0**64 + 0.5
    # Pre-filter to slightly more than `max_rows` rows in total, regardless of the partition count.
    candidates = df.filter(uniform_hash <= (1.1 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(uniform_hash, *key_cols).limit(max_rows)


def with_prefix_sum(
    df: DataFrame, output_col: str, value: Column, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each key, ordered by `bucket` and then `order_by`.

    A task sorts either one bucket of a key or that key's bucket totals, but never all rows of a key.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    key_window = Window.partitionBy(key).orderBy("bucket").rowsBetween(*preceding_rows)
    bucket_window = (
        Window.partitionBy(key, "bucket")
        .orderBy(*order_by)
        .rowsBetween(*preceding_rows)
    )
    totals = df.groupBy(key, "bucket").agg(F.sum(value).alias(output_col))
    joined = join_null_safe(
        df,
        totals.withColumn(output_col, F.sum(output_col).over(key_window)),
        [key, "bucket"],
    )
    return joined.withColumn(
        output_col,
        coalesce(output_col, lit(0))
        + coalesce(F.sum(value).over(bucket_window), lit(0)),
    )
