"""Deliver the feed through a partitioned topic, preserving the order of each symbol's trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickweave.operators.frames import FRAME_ORDER_COLUMNS
from tickweave.operators.records import decode_ticks
from tickweave.plans.ordering import BlockOrdering, running_last, running_sum
from tickweave.sources.topics import Topic
from tickweave.streaming.carry import CacheFn, start_stateful_stream
from tickweave.streaming.live import run_producer_and_consumer, start_ingestion

DELIVERED_SCHEMA = (
    "frame_id bigint, trade_no int, symbol string, price double, partition_no int, offset_no bigint, "
    "tick_no bigint, previous_price double"
)
LAST_TICK_SCHEMA = "symbol string, offset_no bigint, price double, ticks bigint"


def run_delivery(
    frames: DataFrame, topic: Topic, sink: str, checkpoint: str, follow: bool = False
) -> None:
    """Publish a stream of frames to a topic tagged with `FRAME_ORDER_COLUMNS`, and consume it into `sink`."""
    run_producer_and_consumer(
        start_ingestion(frames, topic, f"{checkpoint}/producer", follow=follow),
        lambda: start_numbered_ticks(
            topic.read_stream(frames.sparkSession),
            sink,
            f"{checkpoint}/consumer",
            follow,
        ),
        follow,
    )


def start_numbered_ticks(
    records: DataFrame, sink: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Append each record with its per-symbol sequence number `tick_no` and its `previous_price`.

    Null prices are not skipped when looking up the previous price. Each symbol maps to a single
    partition, so offsets define its order. Both columns are null for records without a symbol.
    """

    def process_batch(
        batch_df: DataFrame, state_df: DataFrame, cache: CacheFn
    ) -> tuple[DataFrame, DataFrame]:
        batch_df = cache(batch_df)
        has_symbol = coalesce(col("symbol") != "", lit(False))
        # The state row seeds the running count with the number of earlier ticks.
        new_ticks_df = batch_df.filter(has_symbol).withColumns(
            {"ticks": lit(1), "_is_new": lit(True)}
        )
        combined_df = new_ticks_df.unionByName(state_df, allowMissingColumns=True)
        lagged_df = BlockOrdering(combined_df, ("offset_no",)).running(
            combined_df,
            _seen=running_sum(col("ticks")),
            _previous=running_last(struct("price")).before(),
        )
        derived_columns = [
            (col("_seen") - 1).alias("tick_no"),
            col("_previous.price").alias("previous_price"),
        ]
        numbered_df = lagged_df.filter("_is_new").select(
            *batch_df.columns, *derived_columns
        )
        next_state_df = combined_df.groupBy("symbol").agg(
            F.max("offset_no").alias("offset_no"),
            max_by("price", "offset_no").alias("price"),
            F.sum("ticks").alias("ticks"),
        )
        return (
            numbered_df.unionByName(
                batch_df.filter(~has_symbol), allowMissingColumns=True
            ),
            next_state_df,
        )

    ticks = decode_ticks(records, keep=(*FRAME_ORDER_COLUMNS, "partition_no"))
    projected_df = ticks.select(
        "frame_id",
        col("trade_no").cast("int"),
        "symbol",
        "price",
        "partition_no",
        "offset_no",
    )
    return start_stateful_stream(
        projected_df, process_batch, LAST_TICK_SCHEMA, sink, checkpoint, follow
    )
