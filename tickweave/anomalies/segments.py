"""Reduce sequential injections to segments that can be applied in a single pass.

An injection reads only two prices: one at its start and one at its stop. Between two adjacent
breakpoints (starts or stops), the result of any number of injections is therefore a constant times
either the original prices or the shape last written there. Computing those constants requires
the specs and two original prices per spec, but none of the rows in between.

Injections that neither overlap nor adjoin commute, and scaling a series scales their result. Each group of
overlapping or adjacent injections is therefore computed independently and propagates one factor to all later rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    least,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tickweave.anomalies.scales import ScaleTree
from tickweave.anomalies.shapes import Shapes, relative_price
from tickweave.functions.evaluation import with_column_no_pushdown
from tickweave.plans.chunks import repartition_by_row_count
from tickweave.plans.lookups import apply_join_hint
from tickweave.plans.ordering import BlockOrdering, running_last, running_product
from tickweave.plans.scratch import materialize_with_metrics

EXTENT_COLUMNS = ("start_idx", "price_stop", "volume_stop", "end_idx")
PIECE_FIELDS = {
    "until": "bigint",
    "writer": "int",
    "scale": "double",
    "volume_factor": "double",
    "label_count": "bigint",
    "tail_factor": "double",
}
NO_WRITER = -1


def segments_of(
    series: DataFrame, injections: DataFrame, shapes: Shapes, spec_count: int
) -> DataFrame:
    """Split each series that has an injection into contiguous segments from `first_idx` to `last_idx`.

    The injections are resolved specs in which overlapping or adjacent ones share a `group`. A segment's
    prices are `scale` times the shape of its `spec`, or times the original prices if `spec` is null.
    Its volumes are multiplied by `volume_factor`, and `label_count` labels cover it. `segment_no` increases
    within each symbol.
    """
    identity_values = {
        "scale": 1.0,
        "volume_factor": 1.0,
        "label_count": 0,
        "tail_factor": 1.0,
    }
    tail_segments = injections.groupBy("symbol").agg(
        (F.max("series_rows") + 1).alias("until"),
        *[lit(value).alias(name) for name, value in identity_values.items()],
    )
    group_segments = _fold_groups(
        _collect_group_steps(series, injections, spec_count), shapes
    )
    all_segments = group_segments.unionByName(tail_segments, allowMissingColumns=True)
    ordering = BlockOrdering(
        injections.withColumn("until", col("start_idx")),
        ("until",),
        row_count=spec_count,
    )
    numbered = ordering.numbered(
        ordering.staged(all_segments),
        "segment_no",
        since=running_last(col("until")).before(),
        inherited=running_product(col("tail_factor")).before(),
    )
    segments = numbered.select(
        "symbol",
        zeroifnull("since").alias("first_idx"),
        (col("until") - 1).alias("last_idx"),
        "spec",
        (col("scale") * coalesce("inherited", lit(1.0))).alias("scale"),
        "volume_factor",
        "label_count",
        "segment_no",
    )
    return segments.filter(col("last_idx") >= 0)


def compose_segments(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two sets of segments into one that is equivalent to applying `earlier` and then `later`."""
    base, overlay = (
        df.select("symbol", "first_idx", struct(*df.columns[2:]).alias(name))
        for name, df in (("below", earlier), ("above", later))
    )
    boundaries, boundary_count = materialize_with_metrics(
        base.join(overlay, ["symbol", "first_idx"], "full"), count("*")
    )
    base, overlay = col("_below"), col("_above")
    forward_fills = {
        "_below": running_last(col("below")),
        "_above": running_last(col("above")),
    }
    aligned = BlockOrdering(
        boundaries, ("first_idx",), row_count=boundary_count
    ).numbered(boundaries, "segment_no", **forward_fills)

    def multiply_ignoring_nulls(left: Column, right: Column) -> Column:
        return coalesce(left * right, left, right)

    return aligned.select(
        "symbol",
        "first_idx",
        least(base.last_idx, overlay.last_idx).alias("last_idx"),
        coalesce(overlay.spec, base.spec).alias("spec"),
        multiply_ignoring_nulls(
            overlay.scale, when(overlay.spec.isNull(), base.scale)
        ).alias("scale"),
        multiply_ignoring_nulls(overlay.volume_factor, base.volume_factor).alias(
            "volume_factor"
        ),
        (zeroifnull(base.label_count) + zeroifnull(overlay.label_count)).alias(
            "label_count"
        ),
        "segment_no",
    )


def _fold_groups(groups: DataFrame, shapes: Shapes) -> DataFrame:
    """Compute each group's segments. A pandas UDF finds each read's last writer, and Spark evaluates its shape."""
    steps = col("steps")
    find_writers_udf = pandas_udf(_find_last_writers_batch, "array<int>")
    fold_udf = pandas_udf(
        _fold_group_batch,
        ", ".join(
            f"{name} array<{data_type}>" for name, data_type in PIECE_FIELDS.items()
        ),
    )

    def get_unscaled_price(read: Column, writer: Column) -> Column:
        shape_price = relative_price(shapes, get(steps, writer)["spec"], read["at"])
        return when(writer == NO_WRITER, read["price"]).otherwise(shape_price)

    groups_with_writers = with_column_no_pushdown(
        groups, "writers", find_writers_udf(steps["start_idx"], steps["price_stop"])
    )
    step_fields = [
        steps[name].alias(name)
        for name in ("spec_id", *EXTENT_COLUMNS, "volume_factor", "level")
    ]
    return (
        with_column_no_pushdown(
            groups_with_writers,
            "units",
            zip_with("reads", "writers", get_unscaled_price),
        )
        .select(
            "symbol", "steps", fold_udf(struct(*step_fields, "units")).alias("folded")
        )
        .select("symbol", "steps", "folded.*")
        .withColumn(
            "spec", transform("writer", lambda writer: get(steps, writer)["spec"])
        )
        .select("symbol", inline(arrays_zip(*PIECE_FIELDS, "spec")))
        .drop("writer")
    )


def _collect_group_steps(
    series: DataFrame, injections: DataFrame, spec_count: int
) -> DataFrame:
    """Return one row per group with its `steps` in application order and two price lookups per step in `reads`."""
    spec = (
        col("spec")
        .withField("start", col("start_idx"))
        .withField("stop", col("price_stop"))
    )
    step = struct(
        "spec_id", *EXTENT_COLUMNS, "volume_factor", "level", spec.alias("spec")
    )
    endpoints = injections.select(
        "*", posexplode(array("start_idx", "price_stop")).alias("read_no", "at")
    )
    lookups = endpoints.select(
        "symbol",
        "group",
        "spec_id",
        "read_no",
        "at",
        least("at", col("series_rows") - 1).alias("idx"),
        when(col("read_no") == 0, step).alias("step"),
    )
    # A stop past the last row gets a price of 0, which signals that there is nothing to rescale.
    price = when(col("at") == col("idx"), col("price")).otherwise(0.0).alias("price")
    endpoint_prices = apply_join_hint(lookups, 2 * spec_count).join(
        series.select("symbol", "idx", "price"), ["symbol", "idx"]
    )
    return (
        repartition_by_row_count(endpoint_prices, 2 * spec_count, "symbol", "group")
        .groupBy("symbol", "group")
        .agg(
            sort_array(collect_list("step")).alias("steps"),
            sort_array(collect_list(struct("spec_id", "read_no", "at", price))).alias(
                "reads"
            ),
        )
    )


def _find_last_writers_batch(starts: pd.Series, stops: pd.Series) -> pd.Series:
    return pd.Series([_find_last_writers(*group) for group in zip(starts, stops)])


def _fold_group_batch(groups: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        [_fold_group(group) for group in groups.itertuples()],
        columns=list(PIECE_FIELDS),
    )


def _find_last_writers(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """For each step's start and stop, return the most recent earlier step that overwrote that position."""
    breakpoints, breakpoint_indices = np.unique([starts, stops], return_inverse=True)
    last_writer = np.full(len(breakpoints), NO_WRITER, dtype=np.int32)
    endpoint_writers = np.empty((len(starts), 2), dtype=np.int32)
    for step, (start, stop) in enumerate(breakpoint_indices.reshape(2, -1).T.tolist()):
        endpoint_writers[step] = last_writer[start], last_writer[stop]
        last_writer[start:stop] = step
    return endpoint_writers.ravel()


def _fold_group(group) -> tuple[np.ndarray, ...]:
    """Apply a group's steps over its breakpoints; `group.units` holds the unscaled endpoint prices.

    The result describes the segment that ends at each breakpoint. The group does not affect the first segment.
    """
    if (group.spec_id[1:] == group.spec_id[:-1]).any():
        raise ValueError("Each spec of a symbol needs its own spec_id.")
    breakpoints, breakpoint_indices = np.unique(
        [getattr(group, name) for name in EXTENT_COLUMNS], return_inverse=True
    )
    scale_tree = ScaleTree(len(breakpoints))
    tail_factor, volume_factor = np.ones((2, len(breakpoints)))
    last_writer = np.full(len(breakpoints), NO_WRITER, dtype=np.int32)
    label_count = np.zeros(len(breakpoints), dtype=np.int64)
    unscaled_prices = np.reshape(group.units, (-1, 2))
    levels = np.asarray(group.level, dtype=float)
    with np.errstate(all="ignore"):
        for step, (start, price_stop, volume_stop, label_stop) in enumerate(
            breakpoint_indices.reshape(4, -1).T.tolist()
        ):
            base_price, resume_price = (
                scale_tree[start] * unscaled_prices[step, 0],
                scale_tree[price_stop] * unscaled_prices[step, 1],
            )
            scale_tree.overwrite(start, price_stop, base_price)
            last_writer[start:price_stop] = step
            if resume_price != 0 and not np.isnan(levels[step]):
                scale_tree.multiply_from(
                    price_stop, base_price * levels[step] / resume_price
                )
            volume_factor[start:volume_stop] *= group.volume_factor[step]
            label_count[start:label_stop] += 1
    scale = scale_tree.to_array()
    tail_factor[-1], scale[-1] = scale[-1], 1.0
    return (
        breakpoints,
        *(
            np.roll(values, 1)
            for values in (last_writer, scale, volume_factor, label_count)
        ),
        tail_factor,
    )
