"""Test that skew-safe operations return the same results as their naive equivalents."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    product,
    row_number,
    when,
)

from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    settings,
    collect_tuples,
)
from tickweave.plans.chunks import assign_chunks
from tickweave.plans.intervals import (
    join_covering_intervals,
    group_overlapping_intervals,
    add_coverage_flags,
)
from tickweave.plans.lookups import join_skew_aware
from tickweave.plans.ordering import (
    BlockOrdering,
    top_n_per_key,
    running_last,
    running_max,
    running_min,
    running_product,
    running_sum,
)
from tickweave.plans.scratch import (
    materialize,
    materialize_with_metrics,
    get_scratch_root,
)
from tickweave.session import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING

INTERVALS_SCHEMA = "symbol string, first_idx bigint, last_idx bigint"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    positions = rng.sample(range(-500, 500), 300) + [2**62, -(2**62)]
    symbols = ["a", "a", None, "b"]
    values = [None, None, 0.5, 2.0, -1.0]
    data = [(rng.choice(symbols), idx, rng.choice(values)) for idx in positions]
    return make_df(
        spark, [*data, ("lone", 0, 1.0)], "symbol string, idx bigint, value double"
    ).repartition(3)


@pytest.mark.parametrize("keys", [("symbol",), ()])
def test_running_aggregates_match_native_window(rows, tiny_tasks, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("idx")
    rows = rows.dropDuplicates(["idx"]).transform(materialize)
    ordering = BlockOrdering(rows, keys=keys)
    assert ordering.is_cut
    actual = ordering.numbered(
        rows,
        "position",
        total=running_sum(value),
        product=running_product(value),
        lowest=running_min(value),
        highest=running_max(value).before(),
        previous=running_last(value).before(),
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*",
        *[agg_fn(value).over(window) for agg_fn in (F.sum, product, F.min)],
        F.max(value).over(preceding_window),
        F.last(value, ignorenulls=True).over(preceding_window),
        row_number().over(window) - 1,
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 2), (25, 9)])
def test_sliding_frames_span_small_and_empty_blocks(rows, tiny_tasks, before, after):
    def collect_neighbors(df, window):
        return df.withColumn(
            "near", collect_list("idx").over(window.rowsBetween(-before, after))
        )

    non_null_df = rows.filter(col("value").isNotNull())
    expected = collect_neighbors(
        non_null_df, Window.partitionBy("symbol").orderBy("idx")
    )
    assert_rows_equal(
        BlockOrdering(rows).sliding(non_null_df, collect_neighbors, before, after),
        expected,
    )


def test_sliding_frame_boundary_rows_share_one_scan_and_are_limited_before_shuffle(
    rows, tiny_tasks
):
    def add_rolling_sum(df, window):
        return df.withColumn("near", F.sum("value").over(window.rowsBetween(-3, 2)))

    materialized_df = materialize(rows)
    plan_tree = get_physical_plan(
        BlockOrdering(materialized_df).sliding(materialized_df, add_rolling_sum, 3, 2)
    ).split("\n\n")[0]
    assert (
        plan_tree.count("Scan parquet") == 2
        and plan_tree.count("WindowGroupLimit") == 2
    )


@pytest.mark.parametrize(
    ("wanted", "sizes"), [("id < 7", [7, 6]), ("id < 0", [0, 0]), ("false", [0, 0])]
)
def test_metrics_are_collected_during_materialization(spark, wanted, sizes):
    df, *metrics = materialize_with_metrics(
        spark.range(10).filter(wanted).repartition(3), count("*"), F.max("id")
    )
    assert metrics == sizes and df.count() == sizes[0]


def test_hot_key_is_split_evenly_regardless_of_index_distribution(spark):
    is_hot = col("id") % 3 == 0
    skewed_df = spark.range(60_000).select(
        when(is_hot, "hot").otherwise((col("id") % 997).cast("string")).alias("symbol"),
        when(col("id") < 50_000, col("id")).otherwise(col("id") * 2**40).alias("idx"),
    )
    with settings(spark, {TASK_ROWS_SETTING: "8000"}):
        ordering = BlockOrdering(skewed_df)
    block_sizes = collect_tuples(
        ordering.blocked(skewed_df).groupBy(*ordering.block_keys).count()
    )
    assert max(size for _, _, size in block_sizes) < 1500
    assert sum(symbol != "hot" for symbol, _, _ in block_sizes) == 997


def test_small_key_groups_use_single_shuffle_and_no_join(rows):
    plan = get_physical_plan(
        BlockOrdering(rows).numbered(materialize(rows), "position")
    )
    assert plan.count("hashpartitioning") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_key_matches_row_number_filter(spark, rows, tiny_tasks, threshold):
    ranked_df = rows.withColumn(
        "rank", row_number().over(Window.partitionBy("symbol").orderBy("idx"))
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        assert_rows_equal(
            top_n_per_key(rows, "idx", 5, "rank"), ranked_df.filter("rank <= 5")
        )


@pytest.mark.parametrize(("limit", "broadcasts"), [("100", True), ("2", False)])
def test_lookup_table_is_broadcast_only_when_small(spark, rows, limit, broadcasts):
    lookup = {"a": 1, None: 2, "unused": 3}
    with settings(
        spark,
        {BROADCAST_ROWS_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = join_skew_aware(
            rows, make_df(spark, lookup.items(), "symbol string, fact int"), "idx"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcasts
        assert_rows_equal(
            joined_df, [(*row, lookup.get(row[0])) for row in collect_tuples(rows)]
        )


def test_interval_joins_match_brute_force(spark):
    rng = random.Random(2)
    positions = [*rng.sample(range(-200, 400), 150), 70_000, 2**40, 2**63 - 1, -(2**63)]
    points = [(symbol, idx) for idx in positions for symbol in rng.sample("abc", 2)]
    starts = rng.sample(range(-200, 400), 40)
    intervals = [
        (rng.choice("ab"), start, start + rng.choice([-1, 0, 1, 63, 64, 130]))
        for start in starts
    ]
    intervals += [
        ("a", 300, 2**63 - 1),
        ("b", 390, 70_000),
        ("c", -(2**63), -150),
        ("d", 0, 2**50),
    ]
    points_df = make_df(spark, points, "symbol string, idx bigint")
    intervals_df = make_df(spark, intervals, INTERVALS_SCHEMA)
    matches_by_point = {
        (symbol, idx): [
            (first, last)
            for key, first, last in intervals
            if key == symbol and first <= idx <= last
        ]
        for symbol, idx in points
    }
    expected = [
        (*point, *bounds)
        for point, matches in matches_by_point.items()
        for bounds in matches or [(None, None)]
    ]
    for limit, uses_bitmask in (("100000", False), ("100", True)):
        with settings(spark, {TASK_ROWS_SETTING: limit}):
            joined_df = join_covering_intervals(
                points_df, intervals_df, keep_uncovered=True
            )
        assert ("bit_or" in get_physical_plan(joined_df)) == uses_bitmask
        assert_rows_equal(joined_df, expected)
    assert_rows_equal(
        add_coverage_flags(points_df, intervals_df, hit=lit(True)),
        [(*point, bool(matches)) for point, matches in matches_by_point.items()],
    )


@pytest.mark.parametrize(
    ("length", "join"), [(60, "BroadcastHashJoin"), (16_000, "SortMergeJoin")]
)
def test_join_strategy_depends_on_bin_count_not_interval_count(spark, length, join):
    points_df = make_df(spark, [("a", 1)], "symbol string, idx bigint")
    intervals_df = make_df(spark, [("a", 0, length)], INTERVALS_SCHEMA)
    with settings(spark, {BROADCAST_ROWS_SETTING: "100"}):
        assert join in get_physical_plan(
            add_coverage_flags(points_df, intervals_df, hit=lit(True))
        )


def test_overlapping_intervals_are_grouped_transitively(spark, tiny_tasks):
    spans = [
        (0, 50),
        (3, 4),
        (10, 11),
        (20, 21),
        (50, 52),
        (53, 53),
        (53, 60),
        (61, 62),
    ]
    intervals_df = make_df(
        spark,
        [("a", *span, i) for i, span in enumerate(spans)],
        f"{INTERVALS_SCHEMA}, id int",
    )
    grouped_df = group_overlapping_intervals(
        intervals_df, "first_idx", "last_idx", "id"
    )
    assert_rows_equal(
        grouped_df.select("id", "group_start"), enumerate([0, 0, 0, 0, 0, 53, 53, 61])
    )


def test_chunks_include_overlap_rows_from_adjacent_chunks(spark):
    chunks_df = assign_chunks(spark.range(7), "id", size=3, before=1, after=2)
    expected = [
        (idx, chunk, idx - 3 * chunk)
        for chunk in range(3)
        for idx in range(7)
        if -1 <= idx - 3 * chunk < 5
    ]
    assert_rows_equal(chunks_df, expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
