"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    make_record,
    collect_tuples,
)
from tickweave.cli import main
from tickweave.jobs.models import stream_model_scores
from tickweave.operators.replay import decode_replay
from tickweave.sources import sinks
from tickweave.sources.topics import FolderTopic
from tickweave.sources.versioned import VersionedTable


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(
        [arg.replace("~", str(tmp_path)).replace("+", " ") for arg in command.split()]
    )


@pytest.fixture
def flat_series(spark, tmp_path):
    append_rows(
        tmp_path, "price_series", [(idx, "A", 0, 100.0, 1.0) for idx in range(400)]
    )


def test_live_matches_ingest_followed_by_live_bars(spark, run, tmp_path):
    trades = [
        {"s": "A", "p": 3, "v": 1},
        {"s": "B", "p": 9, "v": 1},
        {"s": "A", "p": 2, "v": 1},
    ]
    frame_text = json.dumps({"type": "trade", "data": trades})
    append_rows(
        tmp_path,
        "feed_frames",
        [(2**50 + second, at(second), frame_text) for second in (59, 1, 61)],
    )
    (tmp_path / "watchlist.txt").write_text("Alpha, A\n")
    source_args = "--frames ~/feed_frames.parquet --watchlist ~/watchlist.txt"
    bar_args = "--width 1+minute --lateness 1+second"
    run(
        f"live {source_args} {bar_args} --topic ~/topic1 --sink ~/bars1 --checkpoint ~/both"
    )
    run(f"ingest {source_args} --topic ~/topic2 --checkpoint ~/first")
    run(f"live-bars {bar_args} --topic ~/topic2 --sink ~/bars2 --checkpoint ~/second")
    for name in ("bars1", "bars2"):
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{name}"),
            [("A", at(0), at(60), 3, 3, 2, 2, 4)],
        )


def test_log_topic_logs_replayed_csv_records(spark, run, tmp_path):
    (tmp_path / "prices.csv").write_text(",Price,Volume\n0,150.01,4100.5\n1,149.98,\n")
    run(
        "replay --files ~/prices.csv --topic ~/prices --ticker A --start 2024-01-01T00:00 --delay 0.25"
    )
    run("log-topic --topic ~/prices --sink ~/log --checkpoint ~/checkpoint")
    expected = [
        ("prices[0@0]", "A", ["0", "150.01", "4100.5", "A", "2024-01-01T00:00:00"]),
        ("prices[0@1]", "A", ["1", "149.98", "", "A", "2024-01-01T00:00:00.250000"]),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/log").select(
            "locator", "key_text", "field_values"
        ),
        expected,
    )


def test_partitioned_feed_preserves_order_across_restarts(spark, run, tmp_path):
    batches = [
        {2: [("A", None), ("", 7)], 1: [("A", 1), ("B", 5)]},
        {3: [("A", 3), ("B", 6), ("A", 4)]},
    ]
    for batch in batches:
        data = {
            frame_id: [{"s": symbol, "p": price} for symbol, price in trades]
            for frame_id, trades in batch.items()
        }
        append_rows(
            tmp_path,
            "feed_frames",
            [(n, at(-n), json.dumps({"type": "trade", "data": data[n]})) for n in data],
        )
        run(
            "deliver --frames ~/feed_frames.parquet --topic ~/topic --partitions 4 --output ~/out --checkpoint ~/saved"
        )
    ticks = spark.read.parquet(f"{tmp_path}/out").drop(
        "partition_no", "offset_no", "batch"
    )
    expected = [
        (1, 0, "A", 1, 0, None),
        (2, 0, "A", None, 1, 1),
        (3, 0, "A", 3, 2, None),
        (3, 2, "A", 4, 3, 3),
    ]
    assert_rows_equal(
        ticks,
        [
            *expected,
            (1, 1, "B", 5, 0, None),
            (3, 1, "B", 6, 1, 5),
            (2, 1, "", 7, None, None),
        ],
    )


def test_kafka_url_adds_connector_package(run, monkeypatch):
    def fake_build_session(settings):
        raise ConnectionError(settings)

    monkeypatch.setattr("tickweave.cli.build_session", fake_build_session)
    with pytest.raises(
        ConnectionError, match="spark.jars.packages.*spark-sql-kafka-0-10_2.13"
    ):
        run("log-topic --topic kafka://broker:9092/trades --checkpoint ~/checkpoint")


def test_live_bars_defaults_to_console_sink(run, tmp_path, monkeypatch):
    queries = []
    monkeypatch.setattr(
        sinks,
        "start",
        lambda *args, start=sinks.start: queries.append(start(*args)) or queries[-1],
    )
    append_rows(
        tmp_path,
        "trade_records",
        [make_record(1, "A", '{"p":1}', 0), make_record(2, "A", '{"p":1}', 30)],
    )
    run("live-bars --topic ~/trade_records.parquet --checkpoint ~/checkpoint")
    sink = queries[0].lastProgress.sink
    assert "Console" in sink.description and sink.numOutputRows == 1


def test_watch_bars_writes_output(spark, run, tmp_path):
    append_rows(
        tmp_path,
        "trade_records",
        [make_record(second, "A", '{"p":2}', second) for second in range(4)],
    )
    run(
        "watch-bars --topic ~/trade_records.parquet --output ~/out --checkpoint ~/saved --width 1+second "
        "--lateness 1+second"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").drop("batch"),
        [("A", at(1), 2, 0, None, False)],
    )


def test_incidents_without_labels(spark, run, tmp_path):
    append_rows(
        tmp_path, "training_series", [("A", idx, 1.0, 1.0) for idx in range(10)]
    )
    run("incidents --history ~/training_series.parquet --output ~/out")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        ("A", 0, 10, 1, ["detect_halts"], [])
    ]


def test_two_replays_with_same_ticker_are_both_scored(
    spark, run, awkward_dir, tmp_path
):
    append_rows(
        tmp_path,
        "training_series",
        pq.read_table(f"{awkward_dir}/training_series.parquet"),
    )
    (tmp_path / "prices.csv").write_text(
        "Price,Volume\n" + "".join(f"{price},1\n" for price in range(100, 120))
    )
    for _ in range(2):
        run("replay --files ~/prices.csv --topic ~/replay_records.parquet --ticker A")
        scores = stream_model_scores(spark, tmp_path, f"{tmp_path}/out")
    assert_rows_equal(scores.select("offset_no"), zip(range(1, 40)))


def test_replaying_export_preserves_symbols_and_order(spark, run, tmp_path):
    append_rows(
        tmp_path,
        "price_series",
        [(idx, symbol, 0, 100.0, 1.0) for idx in range(12) for symbol in ("A", 'b,"')],
    )
    run("inject --series ~/price_series.parquet --output ~/out")
    for command in ("replay", "replay-series"):
        run(
            f"{command} --files ~/out/series --topic ~/{command} --start 2024-01-01T00:00 --delay 2"
        )
        ticks = decode_replay(FolderTopic(f"{tmp_path}/{command}").read(spark)).orderBy(
            "symbol", "offset_no"
        )
        expected = [
            (symbol, idx, at(2 * idx)) for symbol in ("A", 'b,"') for idx in range(12)
        ]
        assert collect_tuples(ticks.select("symbol", "idx", "record_ts")) == expected


def test_inject_defaults_to_standard_scenario(spark, run, flat_series, tmp_path):
    run("inject --series ~/price_series.parquet --output ~/out")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/labels").select("spec_id"),
        [(0,), (1,), (7,), (10,)],
    )
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == 12


def test_inject_random_applies_requested_anomalies(spark, run, flat_series, tmp_path):
    run(
        "inject-random --series ~/price_series.parquet --output ~/out --count 2 --kinds gap --min-gap 5 --seed 1"
    )
    assert (
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/out/labels").select("label_type")
        )
        == [("gap_spike",)] * 2
    )
    prices = (
        spark.read.csv(f"{tmp_path}/out/series", header=True).select("Price").distinct()
    )
    assert_rows_equal(prices, [("100.0",), ("150.0",), ("225.0",)])


def test_replay_scenario_writes_injected_ticks(spark, run, flat_series, tmp_path):
    append_rows(tmp_path, "injection_specs", [(1, "A", "gap", 399)])
    input_args = "--series ~/price_series.parquet --scenario ~/injection_specs.parquet"
    run(
        f"replay-scenario {input_args} --topic ~/topic --output ~/out --start 2024-01-01T00:00Z --delay 2"
    )
    expected = [("A", idx, 100, 1, at(2 * idx)) for idx in range(399)] + [
        ("A", 399, 150, 8, at(798))
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/ticks"), expected)


def test_run_executes_job_by_name(spark, run, flat_series, tmp_path):
    run("run day_ends --data ~ --output ~/out")
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/out/result").read(), [("A", 0, 0, 399, 400)]
    )
