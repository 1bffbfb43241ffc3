"""Inject anomalies into time series.

A series has `symbol`, a contiguous zero-based `idx`, a non-null `price` and a `volume`; other columns pass
through. It is scanned more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from tickweave.anomalies.scenarios import Anomaly, build_scenario_specs
from tickweave.anomalies.segments import EXTENT_COLUMNS, segments_of, compose_segments
from tickweave.anomalies.shapes import SHAPES, Shapes, only, relative_price
from tickweave.anomalies.specs import (
    STATUS_OK,
    STATUS_COLUMNS,
    with_spec_status,
    extract_labels,
    resolve_specs,
)
from tickweave.functions.numbers import floor_div
from tickweave.plans.chunks import explode_range
from tickweave.plans.intervals import group_overlapping_intervals
from tickweave.plans.lookups import join_skew_aware, apply_join_hint
from tickweave.plans.ordering import BlockOrdering, running_sum
from tickweave.plans.scratch import materialize, materialize_with_metrics
from tickweave.session import get_max_broadcast_rows, get_max_task_rows

# Clusters of overlapping or adjacent injections that start in the same bucket of this many rows are folded together.
GROUP_STRETCH = 4096
GROUP = ("symbol", "group")
SPECS_PER_FOLD = 100_000
OVERLAY_CELL = 128


class Injected(NamedTuple):
    """The result of applying a scenario, including the total label count.

    `series` gains `label_count`, the number of labels on each row. Evaluating it requires one join between
    the original series and a materialized segment table.
    """

    series: DataFrame
    labels: DataFrame
    rejected: DataFrame
    label_total: int


class _MaterializedSegments(NamedTuple):
    """Materialized segments with their total count, maximum count per symbol and number of range-join buckets."""

    rows: DataFrame
    total: int
    most_per_symbol: int
    cells: int


def apply_scenario(
    series: DataFrame,
    specs: DataFrame,
    shapes: Shapes = SHAPES,
    strict: bool = False,
    specs_per_fold: int = SPECS_PER_FOLD,
) -> Injected:
    """Apply each symbol's specs cumulatively in `spec_id` order.

    Specs may overlap. Invalid ones are skipped and reported, or raise an error if `strict`. At most
    `specs_per_fold` specs are folded together, which limits task size without affecting the result.
    """
    is_valid = col("status") == STATUS_OK
    resolved_specs, valid_count = materialize_with_metrics(
        resolve_specs(with_spec_status(series, specs, shapes), shapes),
        count_if(is_valid),
    )
    rejected = resolved_specs.filter(~is_valid).select(*STATUS_COLUMNS)
    if strict and (example := rejected.first()):
        raise ValueError(f"The scenario has invalid specs, such as {example.asDict()}.")
    injected = apply_resolved_specs(
        series, resolved_specs.filter(is_valid), valid_count, shapes, specs_per_fold
    )
    return Injected(injected, extract_labels(resolved_specs), rejected, valid_count)


def apply_resolved_specs(
    series: DataFrame,
    injections: DataFrame,
    spec_count: int,
    shapes: Shapes = SHAPES,
    specs_per_fold: int = SPECS_PER_FOLD,
) -> DataFrame:
    """Apply `spec_count` valid, materialized specs from `resolve_specs` to the series.

    If too many specs overlap, they are processed in multiple passes. Each pass reads only the prices at the
    spec endpoints, and the resulting segments are composed, so the full series is rewritten only once.
    """
    if "label_count" not in series.columns:
        series = series.withColumn("label_count", lit(0).cast("bigint"))
    clipped = injections.withColumns(
        {name: least(name, "series_rows") for name in EXTENT_COLUMNS}
    )
    first_pass, *later_passes = _split_into_passes(
        clipped.withColumn("reach", greatest(*EXTENT_COLUMNS)),
        spec_count,
        specs_per_fold,
    )
    prices = (
        materialize(_select_referenced_rows(series, clipped, spec_count))
        if later_passes
        else series
    )
    segments = _materialize_segments(
        segments_of(prices, first_pass, shapes, spec_count)
    )
    for next_pass in later_passes:
        updated_prices = _apply_segments(prices, segments, shapes)
        segments = _materialize_segments(
            compose_segments(
                segments.rows,
                segments_of(updated_prices, next_pass, shapes, spec_count),
            )
        )
    return _apply_segments(series, segments, shapes)


def inject(kind: str, series: DataFrame, pos: int, **parameters: float) -> Injected:
    """Inject one built-in anomaly at the same position into every series that is long enough."""
    specs = build_scenario_specs(series, [Anomaly(kind, pos, **parameters)])
    return apply_scenario(series, specs, only(kind))


inject_flash_crash = partial(inject, "flash_crash")
inject_flash_spike = partial(inject, "flash_spike")
inject_gap = partial(inject, "gap")
inject_liquidity_halt = partial(inject, "liquidity_halt")
inject_momentum_ignition = partial(inject, "momentum_ignition")
inject_spoofing_oscillation = partial(inject, "spoofing_oscillation")
inject_fat_finger = partial(inject, "fat_finger")
inject_closing_imbalance = partial(inject, "closing_imbalance")


def _materialize_segments(segments: DataFrame) -> _MaterializedSegments:
    bucket_count = (
        floor_div("last_idx", OVERLAY_CELL) - floor_div("first_idx", OVERLAY_CELL) + 1
    )
    return _MaterializedSegments(
        *materialize_with_metrics(
            segments, F.count("*"), F.max("segment_no") + 1, F.sum(bucket_count)
        )
    )


def _split_into_passes(
    injections: DataFrame,
    spec_count: int,
    max_group_size: int,
    allow_staging: bool = True,
) -> Iterator[DataFrame]:
    """Yield the injections with a `group` column, in enough passes to keep groups within `max_group_size`.

    An oversized group is first split into stages at its long specs, because the short specs applied between two
    long ones separate into smaller groups. Groups that are still too large are batched by `max_group_size`.
    """
    clustered = group_overlapping_intervals(
        injections, "start_idx", "reach", "spec_id", spec_count
    )
    grouped = clustered.withColumn("group", floor_div("group_start", GROUP_STRETCH))
    if spec_count > min(max_group_size, get_max_task_rows(injections.sparkSession)):
        grouped = materialize(grouped)
    largest_group_size = (
        spec_count
        if spec_count <= max_group_size
        else grouped.groupBy(*GROUP).count().agg(F.max("count")).first()[0]
    )
    if largest_group_size <= max_group_size:
        yield grouped
    elif allow_staging:
        staged = _assign_stages(grouped, spec_count, max_group_size // 4)
        for stage, count in sorted(staged.groupBy("stage").count().collect()):
            yield from _split_into_passes(
                staged.filter(col("stage") == stage).select(*injections.columns),
                count,
                max_group_size,
                False,
            )
    else:
        numbered = materialize(
            BlockOrdering(grouped, ("spec_id",), GROUP, spec_count).numbered(
                grouped, "turn"
            )
        )
        for offset in range(0, largest_group_size, max_group_size):
            yield numbered.filter(
                col("turn").between(offset, offset + max_group_size - 1)
            )


def _assign_stages(
    grouped: DataFrame, spec_count: int, min_run_length: int
) -> DataFrame:
    """Add a non-decreasing `stage`, isolating each run of at least `min_run_length` short specs in its own stage."""
    ordering = BlockOrdering(grouped, ("spec_id",), GROUP, spec_count)
    is_long = col("reach") - col("start_idx") > GROUP_STRETCH
    specs_with_run = materialize(
        ordering.running(grouped, run=running_sum(is_long.cast("int")))
    )
    runs = materialize(
        specs_with_run.groupBy(*GROUP, "run").agg(
            (count_if(~is_long) >= min_run_length).alias("is_apart")
        )
    )
    # An isolated run ends a stage. It also starts one, unless it is the first run and has no preceding long spec.
    ends_stage = col("is_apart").cast("int")
    starts_stage = (col("is_apart") & (col("run") > 0)).cast("int")
    runs = BlockOrdering(runs, ("run",), GROUP).running(
        runs, earlier=running_sum(starts_stage + ends_stage).before()
    )
    stage = zeroifnull("earlier") + when(is_long, 0).otherwise(starts_stage)
    return materialize(
        join_skew_aware(specs_with_run, runs, "spec_id", [*GROUP, "run"]).withColumn(
            "stage", stage
        )
    )


def _select_referenced_rows(
    series: DataFrame, injections: DataFrame, spec_count: int
) -> DataFrame:
    endpoints = [
        least(name, col("series_rows") - 1) for name in ("start_idx", "price_stop")
    ]
    lookup_keys = apply_join_hint(
        injections.select("symbol", explode(array(*endpoints)).alias("idx")),
        2 * spec_count,
    )
    return series.select("symbol", "idx", "price", "volume", "label_count").join(
        lookup_keys, ["symbol", "idx"], "left_semi"
    )


def _join_segments(series: DataFrame, segments: _MaterializedSegments) -> DataFrame:
    """Left join each row to the segment that contains it, prefixing the segment columns with an underscore.

    If every symbol has only a few segments, they are broadcast to avoid shuffling the series,
    regardless of its size. Otherwise a range join on fixed-width buckets is used.
    """
    spark, idx = series.sparkSession, col("idx")
    segments_df = segments.rows.toDF(*[f"_{name}" for name in segments.rows.columns])
    join_conditions = [
        col("symbol") == col("_symbol"),
        idx.between(col("_first_idx"), col("_last_idx")),
    ]
    if (
        segments.most_per_symbol <= OVERLAY_CELL
        and segments.total <= get_max_broadcast_rows(spark)
    ):
        return series.join(broadcast(segments_df), join_conditions, "left")
    first_bucket, last_bucket = (
        floor_div(name, OVERLAY_CELL) for name in ("_first_idx", "_last_idx")
    )
    bucketed = explode_range(
        segments_df,
        "_cell",
        first_bucket,
        last_bucket,
        share_by="_symbol" if segments.cells > get_max_task_rows(spark) else None,
    )
    bucketed = apply_join_hint(bucketed, segments.cells)
    return series.join(
        bucketed,
        [*join_conditions, floor_div(idx, OVERLAY_CELL) == col("_cell")],
        "left",
    )


def _apply_segments(
    series: DataFrame, segments: _MaterializedSegments, shapes: Shapes
) -> DataFrame:
    idx, spec = col("idx"), col("_spec")
    unscaled_price = when(spec.isNull(), col("price")).otherwise(
        relative_price(shapes, spec, idx)
    )
    updated_columns = {
        "price": unscaled_price * coalesce("_scale", lit(1.0)),
        "volume": col("volume") * coalesce("_volume_factor", lit(1.0)),
        "label_count": col("label_count") + zeroifnull("_label_count"),
    }
    return (
        _join_segments(series, segments)
        .withColumns(updated_columns)
        .select(*series.columns)
    )
