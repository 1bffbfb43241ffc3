"""Live pipeline: publish feed frames to a trade topic and aggregate the topic into finalized bars."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickweave.operators.bars import BAR_WIDTH
from tickweave.operators.frames import frames_to_records
from tickweave.operators.records import decode_ticks
from tickweave.operators.watchlist import filter_watchlist
from tickweave.plans.scratch import materialize
from tickweave.sources.sinks import append_stream
from tickweave.sources.topics import Topic
from tickweave.streaming.windows import DEFAULT_LATENESS, stream_bars


def start_ingestion(
    frames: DataFrame,
    topic: Topic,
    checkpoint: str,
    watchlist: DataFrame | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Publish one record per trade in a stream of frames. The optional watchlist is read once, at startup."""
    records = frames_to_records(frames)
    if watchlist is not None:
        records = filter_watchlist(records, materialize(watchlist), on="record_key")
    return topic.publish_stream(records, checkpoint, follow)


def start_live_bars(
    spark: SparkSession,
    topic: Topic,
    sink: str,
    checkpoint: str,
    width: str = BAR_WIDTH,
    lateness: str = DEFAULT_LATENESS,
    follow: bool = False,
) -> StreamingQuery:
    """Append finalized bars from a trade topic, ordering ticks by its tags, or by offset if it has none."""
    ticks = decode_ticks(topic.read_stream(spark), keep=topic.tags)
    return append_stream(
        stream_bars(ticks, width, lateness, topic.tags or ("offset_no",)),
        sink,
        checkpoint,
        follow,
    )


def run_live_flow(
    frames: DataFrame,
    watchlist: DataFrame | None,
    topic: Topic,
    sink: str,
    checkpoint: str,
    width: str = BAR_WIDTH,
    lateness: str = DEFAULT_LATENESS,
    follow: bool = False,
) -> None:
    """Publish a stream of frames to a topic, and append that topic's finalized bars to `sink`."""
    run_producer_and_consumer(
        start_ingestion(frames, topic, f"{checkpoint}/ingestion", watchlist, follow),
        lambda: start_live_bars(
            frames.sparkSession,
            topic,
            sink,
            f"{checkpoint}/bars",
            width,
            lateness,
            follow,
        ),
        follow,
    )


def run_producer_and_consumer(
    producer: StreamingQuery, start_consumer: Callable[[], StreamingQuery], follow: bool
) -> None:
    """Run the producer and consumer until all available data is processed or, with `follow`, until either stops."""
    try:
        if not follow:
            producer.awaitTermination()
        consumer = start_consumer()
        try:
            while not consumer.awaitTermination(1) and not (
                follow and producer.awaitTermination(1)
            ):
                pass
        finally:
            consumer.stop()
    finally:
        producer.stop()
