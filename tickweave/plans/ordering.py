"""Skew-resistant window calculations that never process a large key in a single task.

A window partitioned by symbol sorts each symbol in a single task. `BlockOrdering` instead splits
large keys into blocks of consecutive rows, evaluates the window per block, and gives each block only
what it needs from the others: either a carried-over aggregate or a fixed number of overlapping rows.
The results match those of a plain window regardless of where the block boundaries fall.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    product,
    row_number,
    struct,
    when,
    xxhash64,
)

from tickweave.functions.evaluation import with_column_no_pushdown
from tickweave.functions.numbers import hash_fraction
from tickweave.plans.chunks import repartition_by_row_count
from tickweave.plans.lookups import join_null_safe
from tickweave.plans.scratch import materialize
from tickweave.session import get_shuffle_partitions, get_max_task_rows

# MAX_BLOCKS bounds everything this module collects or broadcasts, regardless of input size.
MAX_BLOCKS = 1 << 16
BLOCKS_PER_PARTITION = 16
SAMPLES_PER_BLOCK = 16

_instance_counter = itertools.count()


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over a key's rows up to the current row, ignoring nulls."""

    value: Column
    in_order: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    unordered: Callable[[Column, Column], Column] | None = None
    last_row: int = Window.currentRow

    def before(self) -> RunningAggregate:
        """Return a copy of this aggregate that excludes the current row."""
        return self._replace(last_row=-1)

    def within(self, window: WindowSpec) -> Column:
        """Return the running value computed within a single block."""
        frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.in_order(self.value).over(frame)

    def total(self, order: Column) -> Column:
        """Return the grouped aggregate expression for an entire block."""
        return (
            self.unordered(self.value, order)
            if self.unordered
            else self.in_order(self.value)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum aggregate."""
    return RunningAggregate(value, F.sum, operator.add)


def running_product(value: Column) -> RunningAggregate:
    """Build a cumulative product aggregate."""
    return RunningAggregate(value, product, operator.mul)


def running_max(value: Column) -> RunningAggregate:
    """Build a cumulative maximum aggregate."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a cumulative minimum aggregate."""
    return RunningAggregate(value, F.min, least)


def running_last(value: Column) -> RunningAggregate:
    """Build an aggregate that forward-fills the most recent non-null value."""
    return RunningAggregate(
        value,
        in_order=lambda column: last(column, ignorenulls=True),
        combine=lambda previous, current: current,
        unordered=lambda column, order: max_by(column, when(column.isNotNull(), order)),
    )


class BlockOrdering:
    """A per-key row ordering that range-partitions large keys into blocks.

    `rows` is used only to choose block boundaries, so it can be a cheaper superset of the rows to
    be processed. It is counted unless `row_count` is given. The `order` columns must be non-null and
    uniquely identify a row within its key.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str] = ("idx",),
        keys: Sequence[str] = ("symbol",),
        row_count: int | None = None,
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self._block = f"_block_{next(_instance_counter)}"
        self._key_hash = xxhash64(*self.keys) if self.keys else lit(0).cast("bigint")
        self._place = struct(self._key_hash.alias("_key_hash"), *self.order)
        self.row_count = rows.count() if row_count is None else row_count
        self._cuts = self._choose_cuts(rows)

    @property
    def is_cut(self) -> bool:
        """Whether any key is large enough to be split into blocks."""
        return len(self._cuts) > 0

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify one block of one key."""
        return [*self.keys, self._block] if self.is_cut else self.keys

    @property
    def window(self) -> WindowSpec:
        """The window spec partitioned by `block_keys` and sorted by `order`."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    def blocked(self, rows: DataFrame) -> DataFrame:
        """Assign block IDs up front so that consecutive calculations share one shuffle."""
        if not self.is_cut or self._block in rows.columns:
            return rows
        # Binary search with one projection per level; each level reads only its own subset of the boundaries.
        rows = rows.withColumn("_place", self._place)
        block_id = lit(0)
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = self._cuts[(1 << level) - 1 :: 2 << level]
            table = pa.table(
                {"pivots": pa.ListArray.from_arrays([0, len(pivots)], pivots)}
            )
            pivot = get(rows.sparkSession.createDataFrame(table).scalar(), block_id)
            rows = rows.withColumn(
                self._block, 2 * block_id + when(pivot < col("_place"), 1).otherwise(0)
            )
            block_id = col(self._block)
        return with_column_no_pushdown(rows.drop("_place"), self._block, block_id)

    def staged(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if any key is split, since calculations then scan it twice."""
        return materialize(rows) if self.is_cut else rows

    def running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates over each key's full history."""
        if not self.is_cut:
            return rows.withColumns(
                {name: agg.within(self.window) for name, agg in columns.items()}
            )
        blocked_df = self.blocked(rows)
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(self._block)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_totals, carry_cols, result_cols = [], {}, {}
        for name, agg in columns.items():
            carry = col(f"_carry_{name}")
            partial = agg.within(self.window)
            block_totals.append(agg.total(sort_key).alias(f"_carry_{name}"))
            carry_cols[f"_carry_{name}"] = agg.in_order(carry).over(preceding_blocks)
            result_cols[name] = coalesce(agg.combine(carry, partial), partial, carry)
        carry_df = (
            self._of_cut_keys(blocked_df)
            .groupBy(*self.block_keys)
            .agg(*block_totals)
            .withColumns(carry_cols)
        )
        joined_df = join_null_safe(
            blocked_df, broadcast(carry_df), self.block_keys, "left"
        )
        return self._like(rows, joined_df.withColumns(result_cols).drop(*carry_cols))

    def numbered(
        self, rows: DataFrame, name: str, **columns: RunningAggregate
    ) -> DataFrame:
        """Add a zero-based row number within each key, along with any additional running aggregates."""
        counted_df = self.running(rows, _rows_so_far=running_sum(lit(1)), **columns)
        return counted_df.withColumn(name, col("_rows_so_far") - 1).drop("_rows_so_far")

    def sliding(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply `transform(rows, window)`, which adds columns computed over a sliding window per key.

        It may read at most `before` preceding and `after` following rows, including nested lags.
        """
        if not self.is_cut:
            return transform(
                repartition_by_row_count(rows, self.row_count, *self.block_keys),
                self.window,
            )
        blocked_df = self.blocked(rows)
        padded_df = blocked_df.withColumn("_borrowed", lit(False))
        if before or after:
            padded_df = padded_df.unionByName(
                self._edge_copies(blocked_df, before, after).withColumn(
                    "_borrowed", lit(True)
                )
            )
        result_df = transform(
            repartition_by_row_count(padded_df, self.row_count, *self.block_keys),
            self.window,
        )
        return self._like(rows, result_df.filter(~col("_borrowed")).drop("_borrowed"))

    def _like(self, input_df: DataFrame, result_df: DataFrame) -> DataFrame:
        return (
            result_df
            if self._block in input_df.columns
            else result_df.drop(self._block)
        )

    def _choose_cuts(self, rows: DataFrame) -> pa.Array:
        """Sample the block boundaries: sorted (key hash, order) values after which a new block begins."""
        spark = rows.sparkSession
        total_rows = self.row_count
        max_task_rows = get_max_task_rows(spark)
        if self.keys and total_rows <= max_task_rows:
            return pa.array([])
        target_blocks = min(
            BLOCKS_PER_PARTITION * get_shuffle_partitions(spark), MAX_BLOCKS // 2
        )
        # Without keys, blocks are the only source of parallelism, even for small inputs.
        rows_per_block = max(
            min(total_rows, max_task_rows) // BLOCKS_PER_PARTITION,
            total_rows // target_blocks,
            1,
        )
        stride = min(SAMPLES_PER_BLOCK, rows_per_block)
        sample_hash = hash_fraction(*self.keys, *self.order)
        sample_df = rows.filter(sample_hash <= stride / rows_per_block).select(
            self._place.alias("place")
        )
        rank = row_number().over(Window.partitionBy("place._key_hash").orderBy("place"))
        boundaries_df = (
            sample_df.withColumn("is_cut", rank % stride == 0)
            .filter("is_cut")
            .select("place.*")
        )
        table = boundaries_df.limit(MAX_BLOCKS - 1).toArrow()
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        return table.to_struct_array().combine_chunks() if len(table) else pa.array([])

    def _of_cut_keys(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        key_hashes_df = rows.sparkSession.createDataFrame(
            pa.table({"_cut_key": self._cuts.field(0).unique()})
        )
        return rows.join(
            broadcast(key_hashes_df), self._key_hash == col("_cut_key"), "left_semi"
        )

    def _edge_copies(self, blocked_df: DataFrame, before: int, after: int) -> DataFrame:
        """Replicate each block's last `before` and first `after` rows to every block whose window needs them.

        Both edges are computed in one scan, which ranks each row from both ends of its block.
        """
        edge, depth = col("_edge"), col("_depth")
        overlaps = {
            name: size for name, size in (("last", before), ("first", after)) if size
        }
        direction = {"last": desc, "first": asc}
        sort_cols = [
            direction[name](when(edge == name, col(column)))
            for name in overlaps
            for column in self.order
        ]

        def select_by_edge(build_expr: Callable[[int], Column]) -> Column:
            return coalesce(
                *[
                    when(edge == name, build_expr(size))
                    for name, size in overlaps.items()
                ]
            )

        rank = row_number().over(
            Window.partitionBy(*self.block_keys, edge).orderBy(*sort_cols)
        )
        exploded_df = self._of_cut_keys(blocked_df).withColumn(
            "_edge", explode(lit(list(overlaps)))
        )
        # Spark pushes a constant rank limit below the shuffle.
        edges_df = exploded_df.withColumn("_depth", rank).filter(
            (depth <= max(before, after)) & (depth <= select_by_edge(lit))
        )
        edge_window = Window.partitionBy(*self.keys, edge).orderBy(*sort_cols)
        target_blocks = select_by_edge(
            lambda size: collect_set(self._block).over(
                edge_window.rowsBetween(-size, -1)
            )
        )
        overlap_df = edges_df.withColumn(
            "_takers", array_remove(target_blocks, col(self._block))
        )
        return overlap_df.withColumn(self._block, explode("_takers")).drop(
            "_edge", "_depth", "_takers"
        )


def top_n_per_key(
    rows: DataFrame, order: str, n: int, rank_column: str, key: str = "symbol"
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a one-based INT rank in `rank_column`."""
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark pushes a small rank limit below the shuffle, so a hot key cannot overload one task.
        ranked_df = rows.withColumn(
            rank_column, row_number().over(Window.partitionBy(key).orderBy(order))
        )
    else:
        ranked_df = (
            BlockOrdering(rows, (order,), (key,))
            .numbered(rows, rank_column)
            .withColumn(rank_column, col(rank_column) + 1)
        )
    return ranked_df.filter(col(rank_column) <= n).withColumn(
        rank_column, col(rank_column).cast("int")
    )
