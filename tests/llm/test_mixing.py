"""Tests for source mixing: targets checked against an iterative reference, and weighted sampling."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, element_at, lit

from tests.llm.corpus import random_text, table
from tests.support import (
    SMALL_TASK_CONF,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    settings,
    read_input_rows,
)
from tickweave.llm.frames import with_prefix_sum
from tickweave.llm.jobs import source_mix
from tickweave.llm.mixing import apply_mix, plan_mix


def reference_mix_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[name] for name in sizes if name not in capped)
        shares = {
            name: remaining_budget * weights[name] / (total_weight or 1)
            for name in sizes
            if name not in capped
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in shares
                if shares[name] > 2 * sizes[name]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(
    rows: list, weights: dict | None = None, budget: float = 1.5
) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_mix_targets(
        sizes,
        defaultdict(int, weights or zip(sorted_sources, cycle([3, 1, 2]))),
        budget,
    )
    for name, source_rows in by_source.items():
        assert all(
            row.source_size == sizes[name]
            and row.target == pytest.approx(targets[name])
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copies = {row.copies for row in source_rows}
        assert copies <= {0, 1, 2} and max(copies) - min(copies) <= 1


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["B", "a", "é", "￮", "😀", "", None]
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 80)), rng.choice(sources))
        for doc_id in range(600)
    ]
    rows += [
        (600, None, "silent"),
        (601, "", "silent"),
        (602, None, "hot"),
        (None, "no id", None),
        *rows[:5],
    ]
    return [*rows, (603, random_text(rng, 50_000), "long")]


def test_edge_case_rows_meet_targets_regardless_of_order_and_partitioning(spark):
    plan_df = plan_mix(table(spark, make_edge_case_rows()), (3, 1, 2), 1.5)
    rows = plan_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(plan_df)
    )
    assert_meets_targets(rows)
    with settings(spark, SMALL_TASK_CONF):
        assert_rows_equal(
            plan_mix(table(spark, make_edge_case_rows()[::-1]), (3, 1, 2), 1.5), rows
        )


@pytest.mark.parametrize("budget", [0.1, 3.0])
def test_weights_by_source_name(spark, budget):
    weights = {"hot": 1, "a": 5, None: 2, "absent": 9}
    assert_meets_targets(
        plan_mix(table(spark, make_edge_case_rows()), weights, budget).collect(),
        weights,
        budget,
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = table(spark, [(doc_id, "word", "only") for doc_id in range(15_000)])
    quality = element_at(
        lit([1.0, 3.0, float("nan")]), (col("doc_id") % 3 + 1).cast("int")
    )
    sample_counts = Counter(
        row.doc_id % 3
        for row in plan_mix(docs, [1], 0.06, quality=quality)
        .filter("copies > 0")
        .collect()
    )
    assert (
        sample_counts.total() == 900
        and sample_counts[2] == 0
        and 2.3 < sample_counts[1] / sample_counts[0] < 3.5
    )


def test_prefix_sums_are_independent_of_bucketing(spark):
    values = [(key, i // 7, i) for key in ("a", None) for i in range(50)]
    df = make_df(spark, values, "key string, bucket int, at int")
    totals_df = with_prefix_sum(df, "before", col("at"), "key", ["at"]).select(
        "key", "at", "before"
    )
    assert_rows_equal(
        totals_df, [(key, i, sum(range(i))) for key in ("a", None) for i in range(50)]
    )


def test_apply_mix_replicates_whole_rows(spark):
    docs = table(spark, make_edge_case_rows())
    plan_df = plan_mix(docs, (3, 1, 2), 0.8)
    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan_df.collect() for _ in range(row.copies)],
    )


def test_empty_input(spark):
    assert plan_mix(table(spark, []), (3, 1, 2)).collect() == []


def test_job_on_sample_documents(spark, data_dir):
    rows = source_mix(spark, data_dir).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_input_rows(data_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert_meets_targets(rows)
