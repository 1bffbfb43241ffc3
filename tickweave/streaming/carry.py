"""Stateful streaming queries whose results depend on the order of each symbol's ticks.

`applyInPandasWithState` would send all of a symbol's ticks in a batch through one Python task,
which stalls on a backlog with a hot symbol. Instead, each micro-batch runs through the batch
operators, which split large symbols across tasks. The state needed by the next batch, a few rows
per symbol, is stored in a versioned table.

Batches are processed in arrival order. Within a batch, ticks are ordered by `order_by`: their
offset, or the topic's tags if its producer did not preserve per-symbol order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tickweave.functions.numbers import floor_div
from tickweave.functions.prices import ROWS_PER_BAR
from tickweave.operators.bars import OHLCV, merged_ohlcv
from tickweave.plans.lookups import join_skew_aware
from tickweave.plans.ordering import BlockOrdering, running_last, running_sum
from tickweave.sources.folders import Folder
from tickweave.sources.sinks import start
from tickweave.sources.versioned import VersionedTable

CacheFn = Callable[[DataFrame], DataFrame]
StepFn = Callable[[DataFrame, DataFrame, CacheFn], tuple[DataFrame, DataFrame]]

OFFSET_ORDER = ("offset_no",)
ALERT_SCHEMA = "offset_no bigint, symbol string, record_ts timestamp, price double, previous_price double, price_change double"
COUNT_BAR_SCHEMA = (
    "symbol string, bar_idx bigint, first_offset bigint, last_offset bigint, "
    "open double, high double, low double, close double, volume double"
)
LATEST_PRICE_SCHEMA = (
    "symbol string, last_price double, last_ts timestamp, last_offset bigint, "
    "high double, low double, ticks bigint, volume double"
)


def start_stateful_stream(
    stream_df: DataFrame,
    step_fn: StepFn,
    state_schema: str,
    sink: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Run `step_fn` on each micro-batch and append its output exactly once.

    `step_fn(batch_df, state_df, cache)` returns the output and the next state. It can call
    `cache(df)` to persist a reused DataFrame until the batch completes.

    The output is written before the state is committed, and both are keyed by batch ID. Retries are
    therefore idempotent: a failed batch restarts from the same state and skips completed writes.
    """
    state_table = VersionedTable(stream_df.sparkSession, f"{checkpoint}/carry")
    output_folder = Folder(stream_df.sparkSession, sink)
    output_folder.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has(str(batch_id)):
            # An upstream stateful operator commits its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with ExitStack() as cleanup:

            def cache(df: DataFrame) -> DataFrame:
                cleanup.callback(df.unpersist)
                return df.persist()

            output_df, next_state_df = step_fn(
                batch_df, state_table.read(state_schema), cache
            )
            output_folder.write_once(f"batch={batch_id}", output_df)
            state_table.commit(next_state_df, str(batch_id))
        state_table.trim()

    return start(
        stream_df.writeStream.foreachBatch(process_batch),
        f"{checkpoint}/progress",
        follow,
    )


def read_stream_output(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Read all output that `start_stateful_stream` has appended to `sink`."""
    return spark.read.schema(schema).parquet(sink).drop("batch")


def start_with_history(
    ticks: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    history_size: int,
    sink: str,
    checkpoint: str,
    follow: bool = False,
    has_copies: bool = False,
    order_by: Sequence[str] = OFFSET_ORDER,
) -> StreamingQuery:
    """Apply `transform_fn` to each micro-batch combined with recent history, and append the result.

    The history is each symbol's last `history_size` ticks by `order_by`. The `is_new` column is true
    for the batch's rows and false for the history. If `has_copies` is set, ticks are deduplicated
    by offset, both within and across batches.
    """

    def get_latest_ticks(
        df: DataFrame, order_columns: Sequence[str], limit: int
    ) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy("symbol").orderBy(*map(desc, order_columns))
        )
        return (
            df.withColumn("_age", recency_rank)
            .filter(col("_age") <= limit)
            .select(*ticks.columns)
        )

    def process_batch(
        batch_df: DataFrame, state_df: DataFrame, cache: CacheFn
    ) -> tuple[DataFrame, DataFrame]:
        if has_copies:
            max_offsets_df = state_df.groupBy("symbol").agg(
                F.max("offset_no").alias("_seen")
            )
            joined_df = join_skew_aware(
                batch_df.distinct(), max_offsets_df, "offset_no", is_cheap=True
            )
            batch_df = joined_df.filter(
                col("_seen").isNull() | (col("offset_no") > col("_seen"))
            ).drop("_seen")
        df = cache(
            batch_df.withColumn("is_new", lit(True)).unionByName(
                state_df.withColumn("is_new", lit(False))
            )
        )
        next_state_df = get_latest_ticks(df, order_by, history_size)
        if has_copies and tuple(order_by) != OFFSET_ORDER:
            next_state_df = next_state_df.union(
                get_latest_ticks(df, OFFSET_ORDER, 1)
            ).distinct()
        return transform_fn(df), next_state_df

    return start_stateful_stream(
        ticks, process_batch, ticks.schema.toDDL(), sink, checkpoint, follow
    )


def start_jump_alerts(
    ticks: DataFrame,
    sink: str,
    checkpoint: str,
    threshold: float = 0.03,
    follow: bool = False,
    order_by: Sequence[str] = OFFSET_ORDER,
) -> StreamingQuery:
    """Append an alert when a symbol's price moves by more than `threshold` relative to its previous trade."""
    output_columns = ("offset_no", "symbol", "record_ts", "price")

    def detect_jumps(df: DataFrame) -> DataFrame:
        lagged_df = BlockOrdering(df, order_by).running(
            df, previous_price=running_last(col("price")).before()
        )
        changes_df = lagged_df.withColumn(
            "price_change", col("price") / col("previous_price") - 1
        )
        jumps_df = changes_df.filter(
            col("is_new") & (F.abs("price_change") > threshold)
        )
        return jumps_df.select(*output_columns, "previous_price", "price_change")

    trades_df = ticks.filter((col("symbol") != "") & (col("price") > 0))
    projected_df = trades_df.select(*dict.fromkeys([*output_columns, *order_by]))
    return start_with_history(
        projected_df, detect_jumps, 1, sink, checkpoint, follow, order_by=order_by
    )


def start_count_bars(
    ticks: DataFrame,
    sink: str,
    checkpoint: str,
    size: int = ROWS_PER_BAR,
    follow: bool = False,
    order_by: Sequence[str] = OFFSET_ORDER,
) -> StreamingQuery:
    """Append a bar for every `size` priced ticks of a symbol. The state is each symbol's latest bar."""

    def process_batch(
        batch_df: DataFrame, state_df: DataFrame, cache: CacheFn
    ) -> tuple[DataFrame, DataFrame]:
        # The bar from the state sorts first, and its weight seeds the running count with all earlier ticks.
        seed_df = state_df.withColumns(
            {"_weight": col("bar_idx") * size + col("ticks"), "_grew": lit(False)}
        )
        tick_bars_df = cache(batch_df).select(
            "symbol",
            *order_by,
            *[col("offset_no").alias(name) for name in ("first_offset", "last_offset")],
            *[col("price").alias(name) for name in OHLCV[:4]],
            "volume",
            *[lit(1).cast("bigint").alias(name) for name in ("ticks", "_weight")],
            lit(True).alias("_grew"),
        )
        df = tick_bars_df.unionByName(
            seed_df.drop("bar_idx"), allowMissingColumns=True
        ).fillna(0, list(order_by))
        bars_df = cache(
            BlockOrdering(df, ("_grew", *order_by))
            .running(df, _seen=running_sum(col("_weight")))
            .groupBy("symbol", floor_div(col("_seen") - 1, size).alias("bar_idx"))
            .agg(
                min_by("first_offset", "_seen").alias("first_offset"),
                max_by("last_offset", "_seen").alias("last_offset"),
                *merged_ohlcv("_seen", "_seen"),
                F.sum("ticks").alias("ticks"),
                bool_or("_grew").alias("_grew"),
            )
        )
        finalized_df = bars_df.filter(col("_grew") & (col("ticks") == size)).drop(
            "ticks", "_grew"
        )
        recency_rank = row_number().over(
            Window.partitionBy("symbol").orderBy(desc("bar_idx"))
        )
        return finalized_df, bars_df.withColumn("_age", recency_rank).filter(
            col("_age") == 1
        ).drop("_age", "_grew")

    columns = dict.fromkeys(["offset_no", "symbol", "price", "volume", *order_by])
    valid_df = ticks.dropna(subset=["symbol", "price"]).select(*columns)
    return start_stateful_stream(
        valid_df,
        process_batch,
        f"{COUNT_BAR_SCHEMA}, ticks bigint",
        sink,
        checkpoint,
        follow,
    )


def start_latest_prices(
    ticks: DataFrame, table: VersionedTable, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Upsert one row per symbol into `table` with its latest price by event time and its running aggregates."""
    latest_tick = F.max(struct("last_ts", "last_offset", "last_price"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(str(batch_id)):
            return
        merged_df = (
            batch_df.unionByName(table.read(LATEST_PRICE_SCHEMA))
            .groupBy("symbol")
            .agg(
                *[
                    latest_tick[name].alias(name)
                    for name in ("last_price", "last_ts", "last_offset")
                ],
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                F.sum("ticks").alias("ticks"),
                F.sum("volume").alias("volume"),
            )
        )
        table.commit(merged_df, str(batch_id))
        table.trim()

    updates_df = ticks.filter(col("symbol").isNotNull() & (col("price") > 0)).select(
        "symbol",
        *[col("price").alias(name) for name in ("last_price", "high", "low")],
        col("record_ts").alias("last_ts"),
        col("offset_no").alias("last_offset"),
        lit(1).cast("bigint").alias("ticks"),
        "volume",
    )
    return start(updates_df.writeStream.foreachBatch(upsert_batch), checkpoint, follow)
