"""Test anomaly spacing rules and random placement."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import (
    SMALL_TASK_CONF,
    append_rows,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    run_duckdb_query,
    settings,
    read_input_rows,
    collect_tuples,
)
from tickweave.anomalies.outline import SeriesDayIndex
from tickweave.anomalies.placement import (
    PLACEMENT_COLUMNS,
    place,
    generate_random_attempts,
)
from tickweave.anomalies.shapes import SHAPES
from tickweave.jobs import injection_sql
from tickweave.jobs.injection import random_training_set
from tickweave.jobs.inputs import load_clean_series
from tickweave.operators.labels import filter_by_label_gap
from tickweave.sources.series_csv import read_series_csv


@pytest.fixture(scope="module")
def series(spark):
    lengths = {"too short": 80, "just enough": 81, "long": 4000, "twin": 4000}
    rows = [
        (symbol, idx, idx // 500)
        for symbol, length in lengths.items()
        for idx in range(length)
    ]
    return make_df(spark, rows, "symbol string, idx bigint, day_no int")


@pytest.fixture(scope="module")
def outline(series):
    return SeriesDayIndex(series)


@pytest.mark.parametrize("tuning", [{}, SMALL_TASK_CONF])
def test_day_end_lookup_handles_long_and_non_contiguous_days(spark, tuning):
    days_by_symbol = {"A": [0] * 9000 + [1] * 10, "B": [0, 1, 0, 2, 2, None, 1, None]}
    rows = [
        (symbol, idx, day)
        for symbol, days in days_by_symbol.items()
        for idx, day in enumerate(days)
    ]
    expected = [
        ("A", 0, 8999),
        ("A", 4096, 8999),
        ("A", 8999, 8999),
        ("A", 9000, 9009),
        ("A", 9010, None),
    ]
    expected += [
        ("B", idx, end) for idx, end in enumerate([2, 6, 2, 4, 4, 7, 6, 7])
    ] + [("B", None, None)]
    positions_df = make_df(
        spark, [row[:2] for row in expected], "symbol string, at bigint"
    )
    with settings(spark, tuning):
        day_index = SeriesDayIndex(
            make_df(spark, rows, "symbol string, idx bigint, day_no int")
        )
        assert_rows_equal(day_index.with_day_end(positions_df, col("at")), expected)
        assert_rows_equal(day_index.lengths(), [("A", 9010), ("B", 8)])


def test_random_placement_does_not_shuffle_attempts_or_scan_series(outline):
    plan_tree = get_physical_plan(
        place(outline, generate_random_attempts(outline))
    ).split("\n\n")[0]
    assert "Exchange" not in plan_tree.split("BroadcastHashJoin")[0]
    assert plan_tree.count("Scan") == plan_tree.count("Scan parquet") == 2


@pytest.mark.parametrize(
    ("min_gap", "kept"), [(5, [90, 120]), (0, [90, 91, 105, 119, 120])]
)
def test_min_gap_pads_both_candidate_and_label(spark, min_gap, kept):
    candidates_df = make_df(
        spark,
        [(idx, "A", "gap", idx) for idx in (90, 91, 105, 119, 120)],
        "candidate_starts",
    )
    labels_df = make_df(
        spark,
        [(1, "A", "gap_spike", 100, 110), (2, "B", "gap_spike", 0, 2**63 - 1)],
        "anomaly_labels",
    )
    assert_rows_equal(
        filter_by_label_gap(candidates_df, labels_df, min_gap).select("start_idx"),
        [(idx,) for idx in kept],
    )


def test_random_attempts_are_uniform_deterministic_and_independent(series, outline):
    attempts = sorted(collect_tuples(generate_random_attempts(outline)))
    assert attempts == sorted(
        collect_tuples(generate_random_attempts(SeriesDayIndex(series.repartition(7))))
    )
    assert attempts != sorted(collect_tuples(generate_random_attempts(outline, seed=1)))
    starts = defaultdict(list)
    for symbol, _, _, _, start in attempts:
        starts[symbol].append(start)
    assert {symbol: len(values) for symbol, values in starts.items()} == {
        "just enough": 240,
        "long": 240,
        "twin": 240,
    }
    assert set(starts["just enough"]) == {20}
    assert starts["long"] != starts["twin"]
    assert 20 <= min(starts["long"]) < 200 and 3700 < max(starts["long"]) < 3940
    kind_counts = Counter(kind for _, _, _, kind, _ in attempts)
    assert kind_counts.keys() == SHAPES.keys() and all(
        60 < count < 120 for count in kind_counts.values()
    )


@pytest.mark.parametrize(
    ("count", "min_gap", "expected"),
    [
        (8, 30, {"just enough": 1, "long": 8, "twin": 8}),
        (3, 0, {"just enough": 3, "long": 3, "twin": 3}),
        (0, 30, {}),
    ],
)
def test_placement_stops_at_requested_count_or_when_series_is_full(
    outline, count, min_gap, expected
):
    placed_df = place(
        outline,
        generate_random_attempts(outline, count, ["gap", "liquidity_halt"]),
        count,
        min_gap,
    )
    assert dict(collect_tuples(placed_df.groupBy("symbol").count())) == expected


def test_random_attempts_reject_unknown_kinds(outline):
    with pytest.raises(ValueError, match="Choose kinds"):
        generate_random_attempts(outline, kinds=["gaps"])


def test_random_training_set_matches_sql_reference(spark, data_dir, tmp_path):
    labels_df = random_training_set(spark, data_dir, f"{tmp_path}/out")
    attempts_df = generate_random_attempts(
        SeriesDayIndex(load_clean_series(spark, data_dir))
    )
    append_rows(
        tmp_path,
        "candidate_starts",
        collect_tuples(
            attempts_df.select("attempt_no", "symbol", "kind", "drawn_start")
        ),
    )
    append_rows(
        tmp_path,
        "price_series",
        [tuple(row.values()) for row in read_input_rows(data_dir, "price_series")],
    )
    assert_rows_equal(
        labels_df,
        run_duckdb_query(tmp_path, injection_sql.PLACE_CANDIDATES).select(
            ["symbol", *PLACEMENT_COLUMNS]
        ),
    )
    rows_in_file_order = collect_tuples(
        labels_df.select("symbol", "start_idx", "attempt_no")
    )
    assert rows_in_file_order == sorted(rows_in_file_order)
    exported_df = read_series_csv(spark, f"{tmp_path}/out/series").select(
        "symbol",
        col("idx").cast("bigint"),
        col("price").cast("double"),
        col("volume").try_cast("double"),
    )
    assert_rows_equal(
        exported_df,
        run_duckdb_query(tmp_path, injection_sql.INJECT_PLACED_CANDIDATES).drop_columns(
            "label_count"
        ),
    )
