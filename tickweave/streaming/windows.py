"""Event-time operators whose state is managed by Spark and evicted as the watermark advances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    session_window,
    sha2,
    to_json,
    unhex,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tickweave.operators.bars import BAR_WIDTH, time_bars, window_bars
from tickweave.operators.records import TICK_COLUMNS, parse_trades
from tickweave.operators.replay import decode_replay
from tickweave.session import overridden
from tickweave.sources.sinks import append_stream

DEFAULT_LATENESS = "15 seconds"
TOPIC_RETENTION = "24 hours"
MERGE_LOCAL_SESSIONS_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

# Start queries that hold per-record state with these settings to keep that state off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

BAR_SCHEMA = (
    "symbol string, window_start timestamp, window_end timestamp, "
    "open double, high double, low double, close double, volume double"
)
SESSION_SCHEMA = (
    "symbol string, first_ts timestamp, last_ts timestamp, ticks bigint, volume double"
)


def stream_bars(
    ticks: DataFrame,
    width: str = BAR_WIDTH,
    lateness: str = DEFAULT_LATENESS,
    order_by: Sequence[str] = ("offset_no",),
) -> DataFrame:
    """Aggregate ticks into bars, emitting each bar once when the watermark passes its end.

    The watermark trails the latest event time across all symbols by `lateness`. A late tick is
    included while its window is open, and is dropped afterwards.
    """
    return time_bars(
        ticks.withWatermark("record_ts", lateness), width, order_by=order_by
    )


def replay_bars(
    records: DataFrame, width: str = BAR_WIDTH, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Aggregate replayed rows into finalized bars, deduplicating records that were archived twice.

    Offsets are tracked per window, so a record is dropped as late only after its bar is finalized.
    """
    ticks = decode_replay(records).withWatermark("record_ts", lateness)
    windowed_df = ticks.select(
        window("record_ts", width),
        "partition_no",
        "offset_no",
        "symbol",
        "price",
        "volume",
    )
    return window_bars(
        windowed_df.dropDuplicates(["window", "partition_no", "offset_no"]),
        col("window"),
    )


def unique_trades(records: DataFrame, retention: str = TOPIC_RETENTION) -> DataFrame:
    """Deduplicate records by key, value and timestamp, ignoring offsets, and parse them into ticks.

    The state holds each distinct record's timestamp and SHA-256 digest until it is `retention`
    behind the latest event time.
    """
    payload_columns = ("record_key", "record_value")
    length_prefix = to_json(array(*map(octet_length, payload_columns))).cast("binary")
    digest = unhex(
        sha2(
            concat(
                length_prefix, *[coalesce(name, lit(b"")) for name in payload_columns]
            ),
            256,
        )
    )
    keyed_df = records.select(
        *payload_columns, "record_ts", digest.alias("_digest")
    ).withWatermark("record_ts", retention)
    deduplicated_df = keyed_df.dropDuplicates(["record_ts", "_digest"])
    return parse_trades(deduplicated_df).select(
        *[name for name in TICK_COLUMNS if name != "offset_no"]
    )


def start_sessions(
    ticks: DataFrame,
    sink: str,
    checkpoint: str,
    gap_duration: str = "60 seconds",
    lateness: str = DEFAULT_LATENESS,
    follow: bool = False,
) -> StreamingQuery:
    """Append each symbol's finalized session windows, split by inactivity longer than `gap_duration`."""
    sessions_df = (
        ticks.withWatermark("record_ts", lateness)
        .groupBy("symbol", session_window("record_ts", gap_duration))
        .agg(
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
            count("*").alias("ticks"),
            F.sum("volume").alias("volume"),
        )
        .drop("session_window")
    )
    # Sessions are shuffled by symbol alone. This setting, which the query captures at startup, merges
    # them before the shuffle, so a hot symbol sends a few sessions instead of all its ticks.
    with overridden(ticks.sparkSession, {MERGE_LOCAL_SESSIONS_SETTING: "true"}):
        return append_stream(sessions_df, sink, checkpoint, follow)
