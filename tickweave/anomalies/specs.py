"""Validation and resolution of specs, which define the anomalies to inject and their positions.

A spec has `symbol`, `kind`, `pos` and a `spec_id` that is unique per symbol and determines the order
of application. Parameters are additional columns; null or missing values use the kind's default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    struct,
    when,
)

from tickweave.anomalies.shapes import SHAPES, Shape, Shapes, Spec, dispatch_by_kind
from tickweave.functions.evaluation import with_column_no_pushdown
from tickweave.operators.series import compute_series_lengths
from tickweave.plans.intervals import group_overlapping_intervals
from tickweave.plans.lookups import join_skew_aware

STATUS_OK = "ok"
STATUS_COLUMNS = ("spec_id", "symbol", "kind", "series_rows", "status")
LABEL_COLUMNS = ("spec_id", "symbol", "kind", "label_type", "start_idx", "end_idx")
LAYOUT_TYPE = (
    "struct<label_type: string, start_idx: bigint, end_idx: bigint, price_stop: bigint, "
    "volume_stop: bigint, volume_factor: double, level: double>"
)


def with_spec_status(
    series: DataFrame, specs: DataFrame, shapes: Shapes = SHAPES
) -> DataFrame:
    """Validate specs, adding `series_rows`, the `spec` struct used by shapes, and `status`.

    The status is `ok` or the first applicable error among `unknown_kind`, `no_series`, `bad_position`,
    `bad_duration` and `too_long`. The series is not read if the specs already have `series_rows`.
    """
    if "series_rows" not in specs.columns:
        specs = join_skew_aware(
            specs, compute_series_lengths(series), "spec_id"
        ).fillna({"series_rows": 0})
    status = coalesce(
        dispatch_by_kind(shapes, col("spec"), _spec_status), lit("unknown_kind")
    )
    return with_column_no_pushdown(
        specs.withColumn("spec", _build_spec_struct(specs, shapes)), "status", status
    )


def resolve_specs(validated_specs: DataFrame, shapes: Shapes = SHAPES) -> DataFrame:
    """Add each spec's label and the bounds and factors of its effects. These are null unless the status is `ok`."""
    layout = when(
        col("status") == STATUS_OK, dispatch_by_kind(shapes, col("spec"), _layout)
    )
    return with_column_no_pushdown(validated_specs, "_layout", layout).select(
        *validated_specs.columns, "_layout.*"
    )


def extract_labels(resolved_specs: DataFrame) -> DataFrame:
    """Return one label per valid spec."""
    return resolved_specs.filter(col("status") == STATUS_OK).select(*LABEL_COLUMNS)


def find_overlap_groups(labels: DataFrame) -> DataFrame:
    """Return one row per group of two or more labels from `extract_labels` that transitively overlap or adjoin."""
    groups = (
        group_overlapping_intervals(labels, "start_idx", "end_idx", "spec_id")
        .groupBy("symbol", "group_start")
        .agg(
            F.max("end_idx").alias("group_end"),
            count("*").alias("injections"),
            size(collect_set("kind")).cast("bigint").alias("kinds"),
            F.min("spec_id").alias("first_spec_id"),
            F.max("spec_id").alias("last_spec_id"),
        )
    )
    return groups.filter(col("injections") > 1)


def _spec_status(shape: Shape, spec: Spec) -> Column:
    is_invalid_position = spec.pos.isNull() | ~spec.pos.between(
        0, shape.last_position(spec)
    )
    status = when(spec.n == 0, "no_series").when(is_invalid_position, "bad_position")
    if "duration" in shape.defaults:
        status = status.when(spec.duration < 1, "bad_duration")
    return status.when(lit(shape.fits(spec)), STATUS_OK).otherwise("too_long")


def _layout(shape: Shape, spec: Spec) -> Column:
    getters = (
        shape.start,
        shape.label_stop,
        shape.stop,
        shape.volume_stop,
        shape.volume_factor,
        shape.level,
    )
    return struct(
        lit(shape.label_type), *[lit(getter(spec)) for getter in getters]
    ).cast(LAYOUT_TYPE)


def _build_spec_struct(specs: DataFrame, shapes: Shapes) -> Column:
    parameters = []
    for name in dict.fromkeys(
        name for shape in shapes.values() for name in shape.defaults
    ):
        explicit_value = col(name) if name in specs.columns else lit(None)
        value = when(explicit_value.isNotNull(), explicit_value)
        for kind, shape in shapes.items():
            if name in shape.defaults:
                value = value.when(col("kind") == kind, shape.defaults[name])
        parameters.append(
            value.cast("bigint" if name == "duration" else "double").alias(name)
        )
    position = col("pos").cast("bigint").alias("pos")
    return struct("kind", position, col("series_rows").alias("n"), *parameters)
