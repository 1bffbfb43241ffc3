"""Test series calculations and bar aggregation against hand-computed values and invariants."""

from __future__ import annotations

import math

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from tests.support import append_rows, assert_rows_equal, at, make_df, collect_tuples
from tickweave.detection.statistics import score_returns, compute_ewma_volatility
from tickweave.jobs.inputs import history
from tickweave.operators.bars import (
    gap_filled_minute_bars,
    row_bars,
    tick_count,
    time_bars,
)
from tickweave.operators.labels import add_bar_label_types, join_bars_with_labels
from tickweave.operators.series import (
    assign_day,
    compound,
    rebase_price,
    derive_volume_from_returns,
)

TICKS_SCHEMA = (
    "offset_no bigint, symbol string, record_ts timestamp, price double, volume double"
)
PRICES = [
    100.0,
    102.0,
    100.0,
    80.0,
    105.0,
    125.0,
    120.0,
    110.0,
    200.0,
    160.0,
    150.0,
    100.0,
]


@pytest.fixture(scope="module")
def series(spark):
    return make_df(
        spark,
        [("A", idx, price, 10.0) for idx, price in enumerate(PRICES)],
        "training_series",
    )


@pytest.mark.parametrize(
    ("start", "expected"), [(8, [*PRICES[:8], 100, 80, 75, 50]), (12, PRICES)]
)
def test_rebase_price_preserves_subsequent_returns(series, start, expected):
    assert_rows_equal(
        rebase_price(series, start, 100).select("idx", "price"), enumerate(expected)
    )


def test_prices_and_volumes_are_derived_from_returns(spark):
    returns = [
        ("A", 10 * i, step * math.log(2)) for i, step in enumerate([1, -1, 0, 2])
    ] + [("flat", 5, 0.0)]
    prices_df = compound(
        make_df(spark, returns, "symbol string, id bigint, log_return double"),
        100,
        ["id"],
    )
    expected = [
        ("A", 0, 200, 1000),
        ("A", 1, 100, 1000),
        ("A", 2, 100, 400),
        ("A", 3, 400, 1600),
    ]
    expected.append(("flat", 0, 100, 1000))
    assert_rows_equal(
        derive_volume_from_returns(prices_df, 1000).select(
            "symbol", "idx", "price", "volume"
        ),
        expected,
    )


def test_assign_day_uses_23400_rows_per_day(spark):
    assert_rows_equal(
        assign_day(make_df(spark, [(23_399,), (23_400,)], "idx bigint")),
        [(23_399, 0), (23_400, 1)],
    )


def test_row_bars_drop_incomplete_last_bar_and_join_to_labels(spark, series):
    bars_df = row_bars(series, size=5, bars_per_day=1)
    assert_rows_equal(
        bars_df,
        [
            ("A", 0, 0, 4, 0, 100, 105, 80, 105, 50),
            ("A", 1, 5, 9, 1, 125, 200, 110, 160, 50),
        ],
    )
    labels_df = make_df(
        spark, [(1, "A", "x", 2, 5), (2, "A", "y", 2, 8)], "anomaly_labels"
    )
    overlaps_df = join_bars_with_labels(bars_df, labels_df, size=5).select(
        "bar_idx", "label_id", "covered_rows"
    )
    assert_rows_equal(overlaps_df, [(0, 1, 3), (0, 2, 3), (1, 2, 3)])


def test_large_bars_count_each_anomalous_row_once(spark):
    bars_df = make_df(
        spark, [("A", 0), ("A", 1), ("A", 2)], "symbol string, bar_idx bigint"
    )
    labels_df = make_df(
        spark, [(1, "A", "y", 10, 200), (2, "A", "x", 190, 310)], "anomaly_labels"
    )
    expected = [("A", 0, 290, ["x", "y"]), ("A", 1, 10, ["x"]), ("A", 2, 0, [])]
    assert_rows_equal(add_bar_label_types(bars_df, labels_df, size=300), expected)


@example_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    trades=st.lists(
        st.tuples(
            st.sampled_from(["A", "", None]),
            st.integers(0, 59),
            st.floats(0, 1e6),
            st.integers(0, 99),
        ),
        min_size=20,
        max_size=60,
    ),
    partitions=st.integers(1, 4),
)
def test_time_bars_aggregate_all_ticks_regardless_of_partitioning(
    spark, trades, partitions
):
    rows = [
        (offset, symbol, at(second), price, float(size))
        for offset, (symbol, second, price, size) in enumerate(trades)
    ]
    bars = collect_tuples(
        time_bars(
            make_df(spark, rows, TICKS_SCHEMA).repartition(partitions),
            extra=[tick_count()],
        )
    )
    assert sum(bar[-1] for bar in bars) == len(rows)
    for symbol, start, end, *values in bars:
        *_, prices, sizes = zip(
            *[row for row in rows if row[1] == symbol and start <= row[2] < end]
        )
        assert values == [
            prices[0],
            max(prices),
            min(prices),
            prices[-1],
            sum(sizes),
            len(prices),
        ]


def test_multi_day_gaps_are_forward_filled(spark):
    ticks_df = make_df(
        spark,
        [(1, "A", at(30), 5.0, None), (2, "A", at(60 * 3000), 7.0, 2.0)],
        TICKS_SCHEMA,
    )
    filled_bars = [
        ("A", at(60 * idx), idx, 5, 5, 5, 5, 0, int(idx == 0)) for idx in range(3000)
    ]
    assert_rows_equal(
        gap_filled_minute_bars(ticks_df),
        [*filled_bars, ("A", at(60 * 3000), 3000, 7, 7, 7, 7, 2, 1)],
    )


def test_ewma_volatility_matches_recurrence_across_chunks(spark, tmp_path):
    prices = [
        100 * math.exp(0 if 700 < idx < 900 else math.sin(idx**2) / 50)
        for idx in range(7000)
    ]
    append_rows(
        tmp_path,
        "training_series",
        [("A", 3 * idx, price, None) for idx, price in enumerate(prices)],
    )
    expected = []
    variance = None
    prev_volatility = math.inf
    for idx in range(1, len(prices)):
        log_return = math.log(prices[idx] / prices[idx - 1])
        variance = (
            log_return**2 if variance is None else 0.2 * variance + 0.8 * log_return**2
        )
        volatility = 0 if math.sqrt(variance) < 1e-12 else math.sqrt(variance)
        expected.append(
            ("A", 3 * idx, volatility, abs(log_return) > 4 * prev_volatility)
        )
        prev_volatility = volatility
    assert_rows_equal(
        compute_ewma_volatility(history(spark, tmp_path), decay=0.2), expected
    )


def test_zscore_is_null_for_constant_returns(spark):
    constant_growth_df = make_df(
        spark, [("A", idx, 3.0**idx, None) for idx in range(200)], "training_series"
    )
    assert_rows_equal(
        score_returns(constant_growth_df).select("zscore", "flagged").distinct(),
        [(None, False)],
    )
