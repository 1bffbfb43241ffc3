"""Tests for anomaly shapes against hand-computed values, and for the invariants of composing multiple anomalies."""

from __future__ import annotations

import csv
import io
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    SMALL_TASK_CONF,
    append_rows,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    run_duckdb_query,
    settings,
    collect_tuples,
)
from tickweave.anomalies import injection
from tickweave.anomalies.injection import apply_scenario
from tickweave.anomalies.scales import ScaleTree
from tickweave.anomalies.scenarios import (
    STANDARD_SCENARIO,
    Anomaly,
    build_scenario_specs,
)
from tickweave.anomalies.segments import segments_of
from tickweave.anomalies.shapes import SHAPES, Shape
from tickweave.jobs import injection as jobs
from tickweave.jobs import injection_sql
from tickweave.jobs.inputs import materialize_clean_series
from tickweave.plans.scratch import materialize
from tickweave.session import BROADCAST_ROWS_SETTING
from tickweave.sources.tables import SCHEMAS, read_table

PRICES = "100 102 100 80 105 125 120 110 200 160 150 100"
PARAMETERS = [
    column.split()[0] for column in SCHEMAS["injection_specs"].split(", ")[4:]
]

SPOOF = Anomaly("spoofing_oscillation", 2, duration=3, amplitude_pct=0.1)
CRASH = Anomaly("flash_crash", 2, duration=3, drop_pct=0.4)
HALT = Anomaly("liquidity_halt", 4, duration=3)

# Each case is (anomalies, expected prices, volume multipliers by row index (default 1), expected label ranges).
CASES = {
    "gap": (
        [Anomaly("gap", 2)],
        "100 102 150 120 157.5 187.5 180 165 300 240 225 150",
        {2: 8},
        [(2, 3)],
    ),
    "halt past the end": (
        [Anomaly("liquidity_halt", 10, duration=5)],
        "100 102 100 80 105 125 120 110 200 160 150 150",
        {10: 0.02, 11: 0.02},
        [(10, 15)],
    ),
    "momentum": (
        [Anomaly("momentum_ignition", 2, duration=3, magnitude=0.2)],
        "100 102 100 110 120 120 112.5 105 105 84 78.75 52.5",
        dict.fromkeys(range(2, 5), 4),
        [(2, 8)],
    ),
    "spoof": (
        [SPOOF],
        "100 102 90 110 90 100 96 88 160 128 120 80",
        dict.fromkeys(range(2, 5), 5),
        [(2, 5)],
    ),
    "close": (
        [Anomaly("closing_imbalance", 5, duration=3, magnitude=0.1)],
        "100 102 100 105 110 110 105.6 96.8 176 140.8 132 88",
        dict.fromkeys(range(2, 5), 5),
        [(2, 5)],
    ),
    "close at the first row": (
        [Anomaly("closing_imbalance", 0, magnitude=1)],
        "200 204 200 160 210 250 240 220 400 320 300 200",
        {},
        [(0, 0)],
    ),
    "crash": (
        [CRASH],
        "100 102 100 80 60 60 75 90 90 72 67.5 45",
        dict.fromkeys(range(2, 8), 6),
        [(2, 8)],
    ),
    "one-row crash": (
        [Anomaly("flash_crash", 2, duration=1, drop_pct=0.4)],
        "100 102 100 60 75 90 90 82.5 150 120 112.5 75",
        dict.fromkeys(range(2, 6), 6),
        [(2, 6)],
    ),
    "squeezed crash": (
        [Anomaly("flash_crash", 7, duration=3, drop_pct=0.4)],
        "100 102 100 80 105 125 120 110 88 66 66 99",
        dict.fromkeys(range(7, 12), 6),
        [(7, 12)],
    ),
    "overlong crash": ([Anomaly("flash_crash", 10, duration=3)], PRICES, {}, []),
    "spike": (
        [Anomaly("flash_spike", 2, duration=3, spike_pct=0.4)],
        "100 102 100 120 140 140 125 110 110 88 82.5 55",
        dict.fromkeys(range(2, 8), 6),
        [(2, 8)],
    ),
    "even fat finger": (
        [Anomaly("fat_finger", 2)],
        "100 102 85 100 131.25 156.25 150 137.5 250 200 187.5 125",
        {2: 15},
        [(2, 3)],
    ),
    "odd fat finger": (
        [Anomaly("fat_finger", 7)],
        "100 102 100 80 105 125 120 126.5 110 88 82.5 55",
        {7: 15},
        [(7, 8)],
    ),
    "gap after a spoof": (
        [SPOOF, Anomaly("gap", 5)],
        "100 102 90 110 90 150 144 132 240 192 180 120",
        {2: 5, 3: 5, 4: 5, 5: 8},
        [(2, 5), (5, 6)],
    ),
    "spoof erases a gap": (
        [Anomaly("gap", 5), SPOOF],
        "100 102 90 110 90 100 96 88 160 128 120 80",
        {2: 5, 3: 5, 4: 5, 5: 8},
        [(5, 6), (2, 5)],
    ),
    "halt within a crash": (
        [CRASH, HALT],
        "100 102 100 80 60 60 60 90 90 72 67.5 45",
        {2: 6, 3: 6, 4: 0.12, 5: 0.12, 6: 0.12, 7: 6},
        [(2, 8), (4, 7)],
    ),
    "crash over a halt": (
        [HALT, CRASH],
        "100 102 100 80 60 60 75 90 90 72 67.5 45",
        {2: 6, 3: 6, 4: 0.12, 5: 0.12, 6: 0.12, 7: 6},
        [(4, 7), (2, 8)],
    ),
}


def parse_floats(text):
    return [float(token) for token in text.split()]


def make_series_df(spark, *symbols):
    rows = [
        (symbol, idx, price, 10.0)
        for symbol in symbols
        for idx, price in enumerate(parse_floats(PRICES))
    ]
    return make_df(spark, rows, "training_series")


@pytest.fixture(scope="module")
def worked_cases(spark):
    specs = [
        (
            spec_id,
            name,
            anomaly.kind,
            anomaly.pos,
            *map(anomaly.parameters.get, PARAMETERS),
        )
        for name, (anomalies, *_) in CASES.items()
        for spec_id, anomaly in enumerate(anomalies)
    ]
    injected = apply_scenario(
        make_series_df(spark, *CASES), make_df(spark, specs, "injection_specs")
    )
    return sorted(collect_tuples(injected.series)), sorted(
        collect_tuples(injected.labels)
    )


@pytest.mark.parametrize("name", CASES)
def test_injection_matches_hand_computed_values(worked_cases, name):
    _, prices, volume_factors, label_ranges = CASES[name]
    rows = [row[2:] for row in worked_cases[0] if row[0] == name]
    assert [price for price, _, _ in rows] == pytest.approx(
        parse_floats(prices), rel=1e-12
    )
    assert [volume for _, volume, _ in rows] == pytest.approx(
        [10 * volume_factors.get(idx, 1) for idx in range(12)]
    )
    assert [count for _, _, count in rows] == [
        sum(start <= idx < end for start, end in label_ranges) for idx in range(12)
    ]
    assert [label[-2:] for label in worked_cases[1] if label[1] == name] == label_ranges


def test_single_anomaly_is_applied_to_every_symbol(spark):
    injected = injection.inject_flash_crash(
        make_series_df(spark, "A", "B"), 2, duration=3, drop_pct=0.4
    )
    expected = [
        (symbol, idx, price)
        for symbol in "AB"
        for idx, price in enumerate(parse_floats(CASES["crash"][1]))
    ]
    assert_rows_equal(injected.series.select("symbol", "idx", "price"), expected)
    with pytest.raises(TypeError, match="no parameter drop"):
        injection.inject_gap(make_series_df(spark, "A"), 2, drop=0.1)


def test_small_scenario_does_not_shuffle_long_series(spark):
    series = spark.range(20_000).select(
        lit("A").alias("symbol"), col("id").alias("idx")
    )
    series = materialize(series.withColumns({"price": lit(2.0), "volume": lit(1.0)}))
    with settings(
        spark,
        {BROADCAST_ROWS_SETTING: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        injected = injection.inject_gap(series, 15_000).series
        assert "SortMergeJoin" not in get_physical_plan(injected)
    assert_rows_equal(injected.groupBy("price").count(), [(2, 15_000), (3, 5_000)])


def test_strict_mode_raises_on_invalid_specs(spark):
    series = make_series_df(spark, "A")
    with pytest.raises(ValueError, match="too_long"):
        apply_scenario(
            series,
            build_scenario_specs(series, [Anomaly("flash_crash", 10)]),
            strict=True,
        )


def test_raises_on_missing_indices_or_duplicate_spec_ids(spark):
    series = make_series_df(spark, "A")
    with pytest.raises(PySparkException, match="have holes"):
        injection.inject_gap(series.filter("idx != 5"), 2)
    duplicate_id_specs = make_df(
        spark, [(1, "A", "gap", 2), (1, "A", "fat_finger", 3)], "injection_specs"
    )
    with pytest.raises(Exception, match="its own spec_id"):
        apply_scenario(series, duplicate_id_specs).series.collect()


def test_custom_shape_composes_with_built_in_shapes(spark):
    class Doubling(Shape):
        label_type = "doubling"
        defaults = {"duration": 3, "growth": 2.0}

        def price(self, spec, step):
            return F.pow(spec.growth, step)

    series = make_series_df(spark, "A")
    specs = build_scenario_specs(
        series, [Anomaly("doubling", 0), Anomaly("liquidity_halt", 2, duration=2)]
    )
    injected = apply_scenario(series, specs, {**SHAPES, "doubling": Doubling()})
    assert_rows_equal(
        injected.series.select("idx", "price"),
        enumerate([100, 200, 400, 400, *parse_floats(PRICES)[4:]]),
    )
    assert "doubling" not in SHAPES


@pytest.mark.parametrize("specs_per_fold", [1000, 25])
def test_overlapping_specs_match_sequential_application(
    spark, tmp_path, specs_per_fold
):
    rng = random.Random(4)
    rows, specs = [], []
    for i in range(40):
        prices = [
            rng.choice([0.0, -3.0, *range(5, 5 + i)]) if i % 2 else 9.0 + idx
            for idx in range(70)
        ]
        rows += [(idx, f"S{i}", 0, price, 1.0) for idx, price in enumerate(prices)]
        for spec_id in range(60 if i < 2 else 8):
            magnitudes = [
                rng.choice([0.125, 0.25, 0.5, 1.0 if i % 4 == 3 else None])
                for _ in PARAMETERS[1:]
            ]
            duration = rng.choice([1, 2, 5, 9, 20, 2**31 - 1])
            specs.append(
                (
                    spec_id,
                    f"S{i}",
                    rng.choice(list(SHAPES)),
                    rng.randrange(71),
                    duration,
                    *magnitudes,
                )
            )
    append_rows(tmp_path, "price_series", rows)
    append_rows(tmp_path, "injection_specs", specs)
    series = materialize_clean_series(spark, tmp_path, *jobs.TRAINING_COLUMNS)
    injected = apply_scenario(
        series,
        read_table(spark, tmp_path, "injection_specs"),
        specs_per_fold=specs_per_fold,
    )
    assert_rows_equal(
        injected.series.drop("label_count"),
        run_duckdb_query(tmp_path, injection_sql.SCENARIO_TRAINING_SET),
    )


@pytest.mark.parametrize("size", [1, 3, 4, 5, 64, 203])
def test_scale_tree_matches_reference_array(size):
    rng = random.Random(size)
    tree = ScaleTree(size, fan_out_bits=2)
    expected = np.ones(size)
    for _ in range(400):
        start, end = sorted(rng.choices(range(size), k=2))
        value = rng.choice([1.0, -4.0, 0.25])
        factor = rng.choice([0.0, *[0.5, 2.0, -1.0] * 5])
        tree.overwrite(start, end, value)
        tree.multiply_from(end, factor)
        expected[start:end] = value
        expected[end:] *= factor
        assert (
            tree[start] == expected[start]
            and tree.to_array().tolist() == expected.tolist()
        )


def test_long_halt_does_not_merge_overlapping_short_specs_into_one_group(
    spark, monkeypatch
):
    rng = random.Random(6)
    prices = 100 + np.sin(np.arange(60_000))
    max_group_sizes = []
    series = materialize(
        make_df(
            spark,
            [("A", idx, price, 1.0) for idx, price in enumerate(prices)],
            "training_series",
        )
    )
    specs = [
        ("A", rng.choice(["gap", "liquidity_halt"]), rng.randrange(60_000), 9, 0.001)
        for _ in range(3000)
    ]
    specs[1500] = ("A", "liquidity_halt", 5000, 50_000, None)
    for _, kind, pos, duration, pct in specs:
        if kind == "gap":
            prices[pos:] *= 1 + pct
        else:
            prices[pos : pos + duration] = prices[pos]

    def spy_segments_of(df, injections, *args):
        assert df.count() <= 2 * len(specs)
        max_group_sizes.append(
            max(count for _, count in injections.groupBy("group").count().collect())
        )
        return segments_of(df, injections, *args)

    monkeypatch.setattr(injection, "segments_of", spy_segments_of)
    scenario = make_df(
        spark,
        [(spec_id, *spec) for spec_id, spec in enumerate(specs)],
        "injection_specs",
    )
    injected = apply_scenario(series, scenario, specs_per_fold=1000).series
    assert_rows_equal(injected.select("idx", "price"), enumerate(prices.tolist()))
    assert len(max_group_sizes) == 3 and max(max_group_sizes) < 300


def test_export_file_layout_is_identical_for_small_and_large_data_plans(
    spark, awkward_dir, tmp_path
):
    def export_and_read_layout(name, conf):
        with settings(spark, conf):
            jobs.scenario_training_set(spark, awkward_dir, f"{tmp_path}/{name}")
        files = [
            io.StringIO(path.read_bytes().decode())
            for path in sorted(tmp_path.glob(f"{name}/series/*.csv"))
        ]
        return [
            [(row["Symbol"], int(row[""])) for row in csv.DictReader(file)]
            for file in files
        ]

    small_layout = export_and_read_layout("small", {})
    assert small_layout == export_and_read_layout("large", SMALL_TASK_CONF) and all(
        rows == sorted(rows) for rows in small_layout
    )
    symbols = [symbol for rows in small_layout for symbol in dict(rows)]
    assert len(symbols) == len(set(symbols))


def test_standard_scenario_on_ten_full_trading_days(spark, tmp_path):
    append_rows(
        tmp_path,
        "price_series",
        [(idx, "A", idx // 23_400, 150 + idx % 7 / 100, 1.0) for idx in range(234_000)],
    )
    result = jobs.standard_scenario_training_set(spark, tmp_path, f"{tmp_path}/out")
    assert_rows_equal(
        result, run_duckdb_query(tmp_path, injection_sql.STANDARD_SCENARIO_TRAINING_SET)
    )
    labels = collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/labels").select(
            "kind", "start_idx", "end_idx"
        )
    )
    assert [kind for kind, _, _ in labels] == [
        anomaly.kind for anomaly in STANDARD_SCENARIO
    ]
    assert [label[1:] for label in labels[:2] + labels[-2:]] == [
        (15, 75),
        (30, 150),
        (25115, 25130),
        (29970, 30000),
    ]


def test_training_set_export_includes_labels_and_rejected_specs(
    spark, awkward_dir, tmp_path
):
    result = jobs.scenario_training_set(spark, awkward_dir, str(tmp_path))
    exported = []
    for path in (tmp_path / "series").glob("*.csv"):
        with path.open(newline="") as file:
            for row in csv.DictReader(file):
                volume = row["Volume"] and float(row["Volume"])
                exported.append(
                    (row["Symbol"], int(row[""]), float(row["Price"]), volume)
                )
    expected = result.select("symbol", "idx", "price", "volume")
    assert sorted(exported) == sorted(
        (*row[:3], "" if row[3] is None else row[3]) for row in collect_tuples(expected)
    )
    rejected_sql = (
        f"SELECT * FROM ({injection_sql.VALIDATE_SPECS}) WHERE status <> 'ok'"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/labels"),
        run_duckdb_query(awkward_dir, injection_sql.SCENARIO_LABELS),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected"),
        run_duckdb_query(awkward_dir, rejected_sql),
    )
