"""Tests for order-dependent streams on a topic whose offset order differs from the producer's send order."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql.functions import col

from tests.support import (
    SMALL_TASK_CONF,
    append_rows,
    make_arrow_table,
    assert_rows_equal,
    at,
    settings,
)
from tickweave.models.features import HISTORY_ROWS
from tickweave.operators.frames import FRAME_ORDER_COLUMNS
from tickweave.streaming import carry
from tickweave.streaming.scoring import SCORE_SCHEMA, start_scoring

TICKS_SCHEMA = "offset_no long, frame_id long, trade_no long, price double, symbol string, volume double, record_ts timestamp"
RECORDS_SCHEMA = "offset_no long, row_no long, record_key binary, record_value binary"

# Ordered by (frame_id, trade_no), the prices are 10, 10, 20, 20 in the first batch and 20, 5, 5 in the second.
MICRO_BATCHES = [
    [(*tick, "A", 1, at(0)) for tick in ticks]
    for ticks in (
        [(0, 2**50, 0, 20), (1, 1, 1, 10), (2, 2**50, 1, 20), (3, 1, 0, 10)],
        [(4, 2**51, 2, 5), (5, 2**51, 1, 5), (6, 2**51, 0, 20)],
    )
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that restarts a streaming query after appending each batch and returns the sink path."""

    def run_batches(batches, schema, start_query):
        for rows in batches:
            append_rows(tmp_path, "topic", make_arrow_table(rows, schema))
            stream_df = spark.readStream.schema(schema).parquet(
                f"{tmp_path}/topic.parquet"
            )
            start_query(
                stream_df, f"{tmp_path}/sink", f"{tmp_path}/checkpoint"
            ).awaitTermination()
        return f"{tmp_path}/sink"

    return run_batches


def test_jump_alerts_use_order_columns(spark, deliver):
    sink = deliver(
        MICRO_BATCHES,
        TICKS_SCHEMA,
        lambda *args: carry.start_jump_alerts(*args, order_by=FRAME_ORDER_COLUMNS),
    )
    expected = [(0, "A", at(0), 20, 10, 1.0), (5, "A", at(0), 5, 20, -0.75)]
    assert_rows_equal(
        carry.read_stream_output(spark, sink, carry.ALERT_SCHEMA), expected
    )


@pytest.mark.parametrize("tuning", [{}, SMALL_TASK_CONF])
def test_count_bars_use_order_columns(spark, deliver, tuning):
    with settings(spark, tuning):
        sink = deliver(
            MICRO_BATCHES,
            TICKS_SCHEMA,
            lambda *args: carry.start_count_bars(
                *args, size=3, order_by=FRAME_ORDER_COLUMNS
            ),
        )
    expected = [("A", 0, 3, 0, 10, 20, 10, 20, 3), ("A", 1, 2, 5, 20, 20, 5, 5, 3)]
    assert_rows_equal(
        carry.read_stream_output(spark, sink, carry.COUNT_BAR_SCHEMA), expected
    )


def test_scores_use_order_columns_and_deduplicate_late_records(spark, deliver):
    class PriceScorer:
        def score(self, df):
            return df.withColumn("score", col("price"))

    def make_replay_record(offset, row_no):
        return (
            offset,
            row_no,
            b"A",
            json.dumps({"Price": str(row_no + 1), "Volume": "1"}).encode(),
        )

    def start_query(records, *paths):
        return start_scoring(records, PriceScorer(), *paths, order_by=("row_no",))

    last_row_no = HISTORY_ROWS + 5
    reversed_records = [
        make_replay_record(offset, last_row_no - offset)
        for offset in range(last_row_no + 1)
    ]
    sink = deliver(
        [
            reversed_records,
            [
                reversed_records[-1],
                make_replay_record(last_row_no + 1, last_row_no + 1),
            ],
        ],
        RECORDS_SCHEMA,
        start_query,
    )
    expected = [
        (price, math.log(price / (price - 1))) for price in range(2, last_row_no + 3)
    ]
    assert_rows_equal(
        carry.read_stream_output(spark, sink, SCORE_SCHEMA).select(
            "score", "log_return"
        ),
        expected,
    )
