"""Jobs that inject anomalies into series and export them as labelled training data.

Jobs that take an `output` directory write their labels to `labels` and any skipped specs to
`rejected`. The training set jobs also export their series as CSV to `series`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tickweave.anomalies import placement, scenarios
from tickweave.anomalies.export import (
    export_placement_result,
    export_training_set,
    write_ground_truth,
)
from tickweave.anomalies.injection import apply_scenario
from tickweave.anomalies.outline import SeriesDayIndex
from tickweave.anomalies.shapes import SHAPES, Shape, Shapes, only
from tickweave.anomalies.specs import (
    STATUS_COLUMNS,
    with_spec_status,
    extract_labels,
    resolve_specs,
    find_overlap_groups,
)
from tickweave.jobs.inputs import (
    SERIES_COLUMNS,
    load_priced_rows,
    materialize_clean_series,
    load_tick_series,
    apply_full_scenario,
)
from tickweave.operators.bars import OHLCV, row_bars, time_bars
from tickweave.operators.labels import add_bar_label_types, number_labels
from tickweave.plans.scratch import materialize, new_scratch_path
from tickweave.sources.tables import read_table

TRAINING_COLUMNS = ("symbol", "idx", "row_id", "day_no", "price", "volume")


class Staircase(Shape):
    """Example custom shape: a permanent price increase of `pct` every three rows, with volume doubled."""

    label_type = "staircase"
    defaults = {"duration": 10, "pct": 0.01}

    def price(self, spec, step):
        return 1 + spec.pct * (1 + floor(step / 3))

    def level(self, spec):
        return self.price(spec, self.stop(spec) - spec.pos - 1)

    def volume_factor(self, spec):
        return 2.0


def inject_gap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the scenario's gaps: price jumps that do not revert."""
    return _inject_kinds(spark, data_dir, only("gap"), output)


def inject_liquidity_halt(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the scenario's liquidity halts: intervals with a constant price and near-zero volume."""
    return _inject_kinds(spark, data_dir, only("liquidity_halt"), output)


def inject_momentum_ignition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the scenario's momentum ignitions: run-ups that partially reverse."""
    return _inject_kinds(spark, data_dir, only("momentum_ignition"), output)


def inject_spoofing_oscillation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the scenario's spoofing oscillations: prices that alternate down and up on consecutive rows."""
    return _inject_kinds(spark, data_dir, only("spoofing_oscillation"), output)


def inject_closing_imbalance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the scenario's closing imbalances: price ramps into the market close."""
    return _inject_kinds(spark, data_dir, only("closing_imbalance"), output)


def inject_flash_crash(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the scenario's flash crashes: sharp price drops that mostly recover."""
    return _inject_kinds(spark, data_dir, only("flash_crash"), output)


def inject_flash_spike(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the scenario's flash spikes: sharp price rises that mostly revert."""
    return _inject_kinds(spark, data_dir, only("flash_spike"), output)


def inject_fat_finger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the scenario's fat-finger errors: single mispriced trades with very high volume."""
    return _inject_kinds(spark, data_dir, only("fat_finger"), output)


def inject_custom_shape(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shapes: Shapes | None = None,
) -> DataFrame:
    """Apply the scenario's specs for user-defined `shapes`, defaulting to `Staircase`."""
    return _inject_kinds(spark, data_dir, shapes or {"staircase": Staircase()}, output)


def inject_at_day_ends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject a closing imbalance at the end of each trading day in every series."""
    series = materialize_clean_series(
        spark, data_dir, "symbol", "idx", "day_no", "price", "volume"
    )
    result = apply_scenario(
        series, scenarios.build_day_end_specs(series), only("closing_imbalance")
    )
    write_ground_truth(result, output or new_scratch_path(spark, "injected"))
    return result.series.drop("label_count")


def validate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario spec's validation status, including the reason for any rejection."""
    return _load_checked_specs(spark, data_dir).select(*STATUS_COLUMNS)


def scenario_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label interval for each valid spec, numbered per symbol in order of start index."""
    return number_labels(
        extract_labels(resolve_specs(_load_checked_specs(spark, data_dir))), "spec_id"
    )


def overlapping_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which the scenario's anomalies overlap."""
    return find_overlap_groups(
        extract_labels(resolve_specs(_load_checked_specs(spark, data_dir)))
    )


def scenario_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the full scenario and export the series with its labels."""
    result = apply_full_scenario(spark, data_dir, *TRAINING_COLUMNS)
    return export_training_set(
        result, output or new_scratch_path(spark, "training-set")
    ).select(*TRAINING_COLUMNS)


def standard_scenario_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the sixteen standard anomalies into every series, where they fit, and export the result."""
    series = materialize_clean_series(spark, data_dir, *TRAINING_COLUMNS)
    result = apply_scenario(
        series, scenarios.build_scenario_specs(series, scenarios.STANDARD_SCENARIO)
    )
    return export_training_set(
        result, output or new_scratch_path(spark, "training-set")
    ).select(*TRAINING_COLUMNS)


def random_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject random anomalies into every series, export the result and return its labels."""
    placement_result = placement.inject_random(
        materialize_clean_series(spark, data_dir, *SERIES_COLUMNS, "day_no")
    )
    return export_placement_result(
        placement_result, output or new_scratch_path(spark, "training-set")
    )


def place_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept up to eight candidates per series that meet the minimum spacing, in the order they were proposed."""
    series = materialize_clean_series(spark, data_dir, "symbol", "idx", "day_no")
    return _compute_placements(spark, data_dir, series).select(
        "candidate_id", "symbol", *placement.PLACEMENT_COLUMNS
    )


def inject_placed_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject the accepted candidates to reproduce a training set from its recorded random draws."""
    series = materialize_clean_series(spark, data_dir, *SERIES_COLUMNS, "day_no")
    placement_result = placement.inject_placements(
        series.drop("day_no"), _compute_placements(spark, data_dir, series)
    )
    placement_result.labels.write.parquet(
        f"{output or new_scratch_path(spark, 'injected')}/labels"
    )
    return placement_result.series


def scenario_labelled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full scenario and build 60-row bars labelled with the anomaly types they contain."""
    result = apply_full_scenario(spark, data_dir, *SERIES_COLUMNS)
    return add_bar_label_types(
        row_bars(result.series).select("symbol", "bar_idx", *OHLCV), result.labels
    )


def crash_test_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-second bars after injecting a flash crash at the midpoint of each symbol's ticks."""
    series = materialize(load_tick_series(spark, data_dir).drop("offset_no"))
    min_rows = 2 * SHAPES["flash_crash"].defaults["duration"]
    specs_df = scenarios.build_midpoint_specs(series, "flash_crash", min_rows=min_rows)
    injected_df = apply_scenario(series, specs_df, only("flash_crash")).series
    return time_bars(
        injected_df,
        order_by=("idx",),
        extra=[F.sum("label_count").alias("crash_ticks")],
    )


def _load_checked_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_spec_status(
        load_priced_rows(spark, data_dir),
        read_table(spark, data_dir, "injection_specs"),
    )


def _inject_kinds(
    spark: SparkSession, data_dir: str, shapes: Shapes, output: str | None
) -> DataFrame:
    specs_df = read_table(spark, data_dir, "injection_specs").filter(
        col("kind").isin(list(shapes))
    )
    result = apply_scenario(
        materialize_clean_series(spark, data_dir, *SERIES_COLUMNS), specs_df, shapes
    )
    write_ground_truth(result, output or new_scratch_path(spark, "injected"))
    return result.series.select(*SERIES_COLUMNS)


def _compute_placements(
    spark: SparkSession, data_dir: str, series: DataFrame
) -> DataFrame:
    day_index = SeriesDayIndex(series)
    candidates_df = read_table(spark, data_dir, "candidate_starts")
    return placement.place(
        day_index, placement.attempts_from_candidates(day_index, candidates_df)
    )
