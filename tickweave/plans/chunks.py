"""Split work into units of a known size: position chunks, ranges and partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from tickweave.functions.numbers import floor_div
from tickweave.session import get_shuffle_partitions

MAX_RANGE_ARRAY_SIZE = 2048
CPU_HEAVY_ROWS_PER_TASK = 16_000


def assign_chunks(
    df: DataFrame, position: str, size: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign each row to a `chunk` of `size` positions, replicating it into chunks that need it as overlap.

    Each chunk also includes the preceding `before` rows and the following `after` rows. `slot` is
    the offset from the chunk's start, so the chunk's own rows have slots 0 to `size - 1`.
    """
    position_col = col(position)
    first_chunk = greatest(floor_div(position_col - after, size), lit(0))
    last_chunk = floor_div(position_col + before, size)
    chunked = df.withColumn("chunk", explode(sequence(first_chunk, last_chunk)))
    return chunked.withColumn("slot", (position_col - col("chunk") * size).cast("int"))


def explode_range(
    df: DataFrame, name: str, first: Column, last: Column, share_by: str | None = None
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive. Requires `first <= last`.

    Ranges are exploded in two steps to keep the arrays small. If `share_by` names the key column, a
    repartition between the steps distributes very long ranges across all tasks.
    """
    subranges = df.withColumn(
        name, explode(sequence(first, last, lit(MAX_RANGE_ARRAY_SIZE)))
    )
    if share_by:
        subranges = subranges.repartition(
            get_shuffle_partitions(df.sparkSession), share_by, name
        )
    return subranges.withColumn(
        name,
        explode(sequence(name, least(col(name) + (MAX_RANGE_ARRAY_SIZE - 1), last))),
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, deriving the number of partitions from the row count.

    A window or aggregation on `keys` needs this shuffle anyway. Adaptive query execution coalesces
    partitions by byte size, which leaves cores idle when rows are small but expensive to process.
    """
    target_partitions = 2 + row_count // CPU_HEAVY_ROWS_PER_TASK
    return df.repartition(
        min(target_partitions, get_shuffle_partitions(df.sparkSession)), *keys
    )
