"""Test versioned tables, bar upserts, and folder-backed and Kafka topics."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    make_df,
    make_record,
    settings,
    collect_tuples,
)
from tickweave.jobs.bars import backfill_ohlcv_bars
from tickweave.operators.bar_table import BarTable
from tickweave.sources.topics import FolderTopic, KafkaTopic, resolve_topic
from tickweave.sources.versioned import VersionedTable

TICKS_SCHEMA = (
    "offset_no bigint, symbol string, record_ts timestamp, price double, volume double"
)
DAY = 86_400


def test_backfill_rerun_overwrites_previous_output(spark, small_dir, tmp_path):
    first_run_rows = collect_tuples(
        backfill_ohlcv_bars(spark, small_dir, str(tmp_path))
    )
    backfill_ohlcv_bars(spark, small_dir, str(tmp_path))
    assert_rows_equal(VersionedTable(spark, f"{tmp_path}/bars").read(), first_run_rows)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bars").drop("version"), first_run_rows
    )


def test_merge_skips_retried_batch_after_its_version_is_trimmed(spark, tmp_path):
    table = BarTable(spark, str(tmp_path))
    batches = [make_df(spark, [(i, "A", at(i), i, 1)], TICKS_SCHEMA) for i in range(4)]
    assert [
        table.merge(batches[batch_id], batch_id) for batch_id in (0, 1, 2, 3, 0)
    ] == [True] * 4 + [False]
    assert not BarTable(spark, str(tmp_path)).merge(batches[0], 0)
    assert_rows_equal(table.read(), [("A", at(0), at(15), 0, 3, 0, 3, 4, 4, 0, 3)])


def test_late_ticks_update_bars_and_rewrite_only_their_day_partition(spark, tmp_path):
    table = BarTable(spark, str(tmp_path))
    assert table.read().isEmpty()
    table.merge(
        make_df(
            spark,
            [(5, None, at(1), 10.0, 1.0), (6, "A", at(DAY), 3.0, None)],
            TICKS_SCHEMA,
        ),
        7,
    )
    late_ticks_df = make_df(
        spark, [(2, None, at(9), None, 2.0), (9, None, at(0), 12.0, None)], TICKS_SCHEMA
    )
    assert table.merge(late_ticks_df, 3)
    assert not BarTable(spark, str(tmp_path)).merge(late_ticks_df, 3)
    expected = [
        (None, at(0), at(15), None, 12, 10, 12, 3, 3, 3, 7),
        ("A", at(DAY), at(DAY + 15), 3, 3, 3, 3, None, 1, 7, 7),
    ]
    assert_rows_equal(table.read(), expected)
    assert [
        len(list(version.glob("epoch_day=*")))
        for version in sorted(tmp_path.glob("version=*"))
    ] == [2, 1]


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(2), "good")
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(9).select(
                when(col("id") == 8, raise_error("stop")).otherwise(1)
            ),
            "bad",
        )
    assert not table.has("bad")
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_trim_retains_versions_from_earlier_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit(spark.range(1), "earlier")
    table = VersionedTable(spark, str(tmp_path))
    for label in "abc":
        table.commit(spark.range(1), label)
    table.trim(keep=1)
    assert [path.name.split("-")[1] for path in sorted(tmp_path.glob("version=*"))] == [
        "earlier",
        "c",
    ]


def make_keyed_records(spark, seq_nos):
    rows = [
        (
            seq_no,
            [None, "", "hot", "hot", f"S{seq_no % 97}"][seq_no % 5],
            "{}",
            at(-seq_no),
        )
        for seq_no in seq_nos
    ]
    return make_df(
        spark,
        rows,
        "sent bigint, record_key string, record_value string, record_ts timestamp",
    ).repartition(5)


def test_offsets_are_contiguous_and_preserve_per_key_order_across_publishers(
    spark, tiny_tasks, tmp_path
):
    for seq_nos in (range(400), (), range(400, 700)):
        FolderTopic(str(tmp_path), ("sent",), partitions=4).publish(
            make_keyed_records(spark, seq_nos)
        )
    records_df = FolderTopic(str(tmp_path), ("sent",)).read(spark)
    rows = sorted(
        collect_tuples(
            records_df.select("sent", "record_key", "partition_no", "offset_no")
        )
    )
    assert [row[0] for row in rows] == list(range(700))
    for partition in range(4):
        offsets = [
            offset for _, _, partition_no, offset in rows if partition_no == partition
        ]
        assert offsets and offsets == list(range(len(offsets)))
    assert len({row[1:3] for row in rows if row[1]}) == len(
        {row[1] for row in rows if row[1]}
    )
    with pytest.raises(ValueError, match="has 4 partitions"):
        FolderTopic(str(tmp_path), ("sent",)).publish(make_keyed_records(spark, [700]))


def test_publish_to_archive_continues_from_last_offset(spark, tmp_path):
    append_rows(tmp_path, "trade_records", [make_record(2**40, "A", "{}")])
    topic = FolderTopic(f"{tmp_path}/trade_records.parquet")
    topic.publish(make_keyed_records(spark, range(2)))
    assert_rows_equal(
        topic.read(spark).select("offset_no"), zip(range(2**40, 2**40 + 3))
    )


def test_kafka_records_are_partitioned_by_key_and_sorted_in_send_order(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ordered_df = KafkaTopic("broker:9092", "trades", ("sent",)).in_sending_order(
            make_keyed_records(spark, range(500))
        )
        rows = collect_tuples(
            ordered_df.select("record_key", spark_partition_id(), "sent")
        )
    hot_rows = [row for row in rows if row[0] == "hot"]
    assert hot_rows == sorted(hot_rows) and len(
        {row[1] for row in hot_rows}
    ) == 1 < len({row[1] for row in rows if not row[0]})


def test_resolve_topic_parses_paths_and_kafka_uris():
    assert resolve_topic("/data/trades") == FolderTopic("/data/trades")
    topic = resolve_topic("kafka://one:9092,two:9092/trades")
    assert topic.write_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "topic": "trades",
    }
    assert (topic.read_options["subscribe"], topic.read_options["startingOffsets"]) == (
        "trades",
        "earliest",
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        resolve_topic("kafka://one:9092")


def test_kafka_row_round_trip_preserves_timestamp_and_tags(spark):
    topic = KafkaTopic("broker:9092", "trades", tags=("frame_id",))
    schema = (
        "record_key string, record_value string, record_ts timestamp, frame_id bigint"
    )
    records_df = make_df(spark, [("é", "{}", at(1.5), 2**40)], schema)
    broker_metadata = {
        "topic": "trades",
        "partition": 3,
        "offset": 17,
        "timestamp": at(9),
        "timestampType": 0,
    }
    produced_df = topic.to_kafka_rows(records_df)
    consumed_df = produced_df.withColumns(
        {name: lit(value) for name, value in broker_metadata.items()}
    )
    assert collect_tuples(topic.from_kafka_rows(consumed_df)) == [
        (17, "é".encode(), b"{}", "trades", 3, at(1.5), 0, 2**40)
    ]
    no_headers_df = consumed_df.withColumn("headers", when(lit(False), col("headers")))
    assert collect_tuples(
        topic.from_kafka_rows(no_headers_df).select("record_ts", "frame_id")
    ) == [(at(9), None)]
