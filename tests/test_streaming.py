"""Tests for streaming jobs with late data, restarts and failures."""

from __future__ import annotations

import json
import threading
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    run_duckdb_query,
    make_record,
)
from tickweave.jobs import live, live_sql, models
from tickweave.jobs.inputs import read_table_stream
from tickweave.operators.frames import FRAME_ORDER_COLUMNS
from tickweave.sources.topics import FolderTopic
from tickweave.sources.versioned import VersionedTable
from tickweave.streaming.live import run_live_flow, start_live_bars
from tickweave.streaming.windows import BAR_SCHEMA


def trade(offset, symbol, seconds, price, volume):
    return make_record(offset, symbol, json.dumps({"p": price, "v": volume}), seconds)


def split_into_batches(source_dir, table_name, sort_column, pieces=3):
    table = pq.read_table(f"{source_dir}/{table_name}.parquet").sort_by(sort_column)
    batch_size = -(-len(table) // pieces)
    return [
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    ]


def test_late_ticks_are_dropped_after_watermark_closes_bar(spark, tmp_path):
    batches = [
        [
            ("A", 1, 10, 1),
            ("A", 7, 12, 2),
            ("A", 14, 9, 3),
            ("B", 3, 50, 1),
            ("A", 15, 11, 1),
            ("A", 29, 13, 1),
        ],
        [("B", 20, 51, 2), ("A", 5, 8, 4), ("A", 31, 14, 1), ("A", 45, 15, 1)],
        [("A", 2, 999, 9), ("C", 29.999, 999, 9)],
    ]
    offsets = iter(range(99))
    topic = FolderTopic(f"{tmp_path}/trade_records.parquet")
    for batch in batches:
        append_rows(
            tmp_path, "trade_records", [trade(next(offsets), *tick) for tick in batch]
        )
        query = start_live_bars(
            spark, topic, f"{tmp_path}/bars", f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
    expected = [
        ("A", at(0), at(15), 10, 12, 8, 8, 10),
        ("B", at(0), at(15), 50, 50, 50, 50, 1),
        ("A", at(15), at(30), 11, 13, 11, 13, 2),
        ("B", at(15), at(30), 51, 51, 51, 51, 2),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/bars"), expected)
    state_metrics = query.lastProgress.stateOperators[0]
    assert (state_metrics.numRowsTotal, state_metrics.numRowsDroppedByWatermark) == (
        2,
        2,
    )


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (live.stream_count_bars, "offset_no"),
        (live.stream_jump_alerts, "offset_no"),
        (live.stream_dedup_trades, "offset_no"),
        (live.stream_latest_prices, "record_value"),
        (live.stream_trading_sessions, "record_ts"),
        (live.live_bar_anomalies, "record_ts"),
    ],
)
def test_restarts_do_not_change_the_result(spark, awkward_dir, tmp_path, job, order):
    for batch in split_into_batches(awkward_dir, "trade_records", order):
        append_rows(tmp_path, "trade_records", batch)
        result = job(spark, tmp_path, f"{tmp_path}/out")
    assert_rows_equal(
        result, run_duckdb_query(awkward_dir, getattr(live_sql, job.__name__.upper()))
    )


def test_both_live_flow_stages_resume_from_checkpoint(spark, awkward_dir, tmp_path):
    append_rows(
        tmp_path,
        "watchlist_lines",
        pq.read_table(f"{awkward_dir}/watchlist_lines.parquet"),
    )
    for batch in split_into_batches(
        awkward_dir, "feed_frames", "received_at", pieces=2
    ):
        append_rows(tmp_path, "feed_frames", batch)
        result = live.watchlist_feed_to_bars(spark, tmp_path, f"{tmp_path}/out")
    assert_rows_equal(
        result, run_duckdb_query(awkward_dir, live_sql.WATCHLIST_FEED_TO_BARS)
    )


def test_follow_mode_emits_bars_as_frames_arrive(spark, tmp_path):
    payload = json.dumps(
        {
            "type": "trade",
            "data": [{"s": "A", "p": 2, "v": 1}, {"s": "A", "p": 1, "v": 1}],
        }
    )
    append_rows(tmp_path, "feed_frames", [(1, at(1), payload)])
    frames = read_table_stream(spark, tmp_path, "feed_frames")
    topic = FolderTopic(f"{tmp_path}/topic", FRAME_ORDER_COLUMNS)
    flow_args = (frames, None, topic, f"{tmp_path}/bars", f"{tmp_path}/checkpoint")
    flow_thread = threading.Thread(
        target=run_live_flow, args=flow_args, kwargs={"follow": True}
    )
    (tmp_path / "bars").mkdir()
    flow_thread.start()
    try:
        append_rows(tmp_path, "feed_frames", [(2, at(31), payload)])
        deadline = time.monotonic() + 120
        while (
            bars := spark.read.schema(BAR_SCHEMA).parquet(f"{tmp_path}/bars")
        ).isEmpty():
            assert time.monotonic() < deadline
            time.sleep(0.5)
        assert_rows_equal(bars, [("A", at(0), at(15), 2, 2, 1, 1, 2)])
    finally:
        spark.streams.active[0].stop()
        flow_thread.join(60)
    assert spark.streams.active == []


def test_deduplicates_trades_across_restarts(spark, tmp_path):
    for rows in (
        [trade(1, "A", 0, 1, 1), trade(2, "A", 7200, 1, 1)],
        [trade(3, "A", 0, 1, 1), trade(4, "A", 1, 1, 1)],
    ):
        append_rows(tmp_path, "trade_records", rows)
        result = live.stream_dedup_trades(spark, tmp_path, f"{tmp_path}/out")
    assert_rows_equal(result.select("record_ts"), [(at(0),), (at(1),), (at(7200),)])


@pytest.mark.parametrize(
    ("job", "failing_step"),
    [
        (live.stream_count_bars, "commit"),
        (live.stream_jump_alerts, "trim"),
        (live.stream_latest_prices, "trim"),
        (live.live_bar_anomalies, "trim"),
    ],
)
def test_retry_after_partial_batch_failure_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job, failing_step
):
    def fail(*_):
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, failing_step, fail)
        job(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        job(spark, awkward_dir, str(tmp_path)),
        run_duckdb_query(awkward_dir, getattr(live_sql, job.__name__.upper())),
    )


def test_committed_batch_is_not_republished_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def commit_and_fail(*args, original_commit=VersionedTable.commit):
        original_commit(*args)
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", commit_and_fail)
        live.feed_to_trade_topic(spark, awkward_dir, str(tmp_path))
    resumed = live.feed_to_trade_topic(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(resumed, live.feed_to_trade_topic(spark, awkward_dir))


@pytest.mark.parametrize(
    ("job", "table", "operator", "key"),
    [
        (live.stream_dedup_trades, "trade_records", 0, {"record_ts", "_digest"}),
    ],
)
def test_dedup_state_uses_rocksdb_with_compact_keys_and_expires(
    spark, tmp_path, job, table, operator, key
):
    append_rows(
        tmp_path,
        table,
        [trade(1, "A", 0, 1, 1), trade(2, "A", 9, 1, 1), trade(3, "A", 90_000, 1, 1)],
    )
    job(spark, tmp_path, f"{tmp_path}/out")
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )
    state_keys = spark.read.load(
        f"{tmp_path}/out/checkpoint", "statestore", operatorId=operator
    ).select("key.*")
    assert (set(state_keys.columns), state_keys.count()) == (key, 1)


def test_live_scores_ignore_batch_boundaries_and_late_duplicates(
    spark, awkward_dir, tmp_path
):
    append_rows(
        tmp_path,
        "training_series",
        pq.read_table(f"{awkward_dir}/training_series.parquet"),
    )
    first, second = split_into_batches(
        awkward_dir, "replay_records", "offset_no", pieces=2
    )
    for batches in ([first], [first.slice(10, 20), second]):
        for batch in batches:
            append_rows(tmp_path, "replay_records", batch)
        result = models.stream_model_scores(spark, tmp_path, f"{tmp_path}/out")
    assert_rows_equal(result, models.stream_model_scores(spark, awkward_dir))
