"""Streaming jobs over the feed and the trade topic.

Each job processes the backlog, stops, and returns all output written so far. When rerun with the
same `output`, it resumes from the `checkpoint` directory there and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.jobs.ingestion import parse_watchlist
from tickweave.jobs.inputs import read_table_stream
from tickweave.operators.frames import FRAME_ORDER_COLUMNS
from tickweave.operators.records import decode_ticks
from tickweave.plans.scratch import new_scratch_path
from tickweave.sources.sinks import drain_to_parquet
from tickweave.sources.tables import get_table_path
from tickweave.sources.topics import FolderTopic
from tickweave.sources.versioned import VersionedTable
from tickweave.streaming import bar_alerts, carry, live, windows


def feed_to_trade_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each trade in the feed to the `topic` directory as a record keyed by symbol."""
    output = output or new_scratch_path(spark, "ingestion")
    topic = FolderTopic(f"{output}/topic", FRAME_ORDER_COLUMNS)
    frames = read_table_stream(spark, data_dir, "feed_frames")
    live.start_ingestion(frames, topic, f"{output}/checkpoint").awaitTermination()
    return topic.read(spark).select(
        "frame_id",
        col("trade_no").cast("int"),
        col("record_key").cast("string"),
        col("record_value").cast("string"),
        "record_ts",
    )


def live_ohlcv_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the trade topic into 15-second bars and append each to `bars` once it is finalized."""
    output = output or new_scratch_path(spark, "live-bars")
    topic = FolderTopic(get_table_path(data_dir, "trade_records"))
    live.start_live_bars(
        spark, topic, f"{output}/bars", f"{output}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(windows.BAR_SCHEMA).parquet(f"{output}/bars")


def watchlist_feed_to_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish feed trades for watchlist symbols to `topic`, and append their finalized bars to `bars`."""
    output = output or new_scratch_path(spark, "live-flow")
    frames = read_table_stream(spark, data_dir, "feed_frames")
    watchlist = parse_watchlist(spark, data_dir)
    topic = FolderTopic(f"{output}/topic", FRAME_ORDER_COLUMNS)
    live.run_live_flow(
        frames, watchlist, topic, f"{output}/bars", f"{output}/checkpoint"
    )
    return spark.read.schema(windows.BAR_SCHEMA).parquet(f"{output}/bars")


def stream_dedup_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate trades resent by the producer and append the result to `ticks`."""
    output = output or new_scratch_path(spark, "unique-trades")
    ticks = windows.unique_trades(read_table_stream(spark, data_dir, "trade_records"))
    return drain_to_parquet(
        ticks, f"{output}/ticks", f"{output}/checkpoint", windows.ROCKSDB_STATE_SETTINGS
    )


def stream_trading_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each closed session window to `sessions`; an inactivity gap of over a minute ends a session."""
    output = output or new_scratch_path(spark, "sessions")
    sink = f"{output}/sessions"
    windows.start_sessions(
        _read_tick_stream(spark, data_dir), sink, f"{output}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(windows.SESSION_SCHEMA).parquet(sink)


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each symbol's latest price and running totals into the `prices` table."""
    output = output or new_scratch_path(spark, "latest-prices")
    table = VersionedTable(spark, f"{output}/prices")
    carry.start_latest_prices(
        _read_tick_stream(spark, data_dir), table, f"{output}/checkpoint"
    ).awaitTermination()
    return table.read(carry.LATEST_PRICE_SCHEMA)


def stream_count_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append a bar to `bars` for every 60 trades of a symbol."""
    output = output or new_scratch_path(spark, "count-bars")
    sink = f"{output}/bars"
    carry.start_count_bars(
        _read_tick_stream(spark, data_dir), sink, f"{output}/checkpoint"
    ).awaitTermination()
    return carry.read_stream_output(spark, sink, carry.COUNT_BAR_SCHEMA)


def stream_jump_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append an alert to `alerts` for each trade that moves its symbol's price by more than 3%."""
    output = output or new_scratch_path(spark, "jump-alerts")
    sink = f"{output}/alerts"
    carry.start_jump_alerts(
        _read_tick_stream(spark, data_dir), sink, f"{output}/checkpoint"
    ).awaitTermination()
    return carry.read_stream_output(spark, sink, carry.ALERT_SCHEMA)


def live_bar_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each finalized bar to `bars`, flagged if its return is an outlier relative to the previous 60."""
    output = output or new_scratch_path(spark, "bar-anomalies")
    records = read_table_stream(spark, data_dir, "trade_records")
    sink = f"{output}/bars"
    bar_alerts.start_bar_anomalies(
        records, sink, f"{output}/checkpoint"
    ).awaitTermination()
    return carry.read_stream_output(spark, sink, bar_alerts.SCORED_BAR_SCHEMA)


def _read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_ticks(read_table_stream(spark, data_dir, "trade_records"))
