"""Interval labels and their joins to ticks and bars.

A label has `symbol`, `label_type`, `start_idx` and `end_idx`. It covers the half-open interval
`[start_idx, end_idx)`; an empty interval still covers its start position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    try_add,
    when,
    zeroifnull,
)

from tickweave.functions.prices import ROWS_PER_BAR
from tickweave.plans.intervals import (
    CELL_WIDTH,
    cell_mask,
    cell_index,
    expand_to_cells,
    prepare_cells_for_join,
    join_covering_intervals,
    mask_covers,
)
from tickweave.plans.lookups import join_skew_aware, salt_bucket
from tickweave.plans.ordering import BlockOrdering

MAX_POSITION = 2**63 - 1


def with_interval_bounds(labels: DataFrame) -> DataFrame:
    """Add `first_idx` and `last_idx`, the inclusive bounds of each label."""
    start, end = col("start_idx"), col("end_idx")
    return labels.withColumns(
        {"first_idx": start, "last_idx": when(end > start, end - 1).otherwise(start)}
    )


def saturating_add(position: str, offset: int) -> Column:
    """Add a constant offset to a position, clamping to +/-`MAX_POSITION` on BIGINT overflow."""
    return coalesce(
        try_add(position, lit(offset)),
        lit(MAX_POSITION if offset > 0 else -MAX_POSITION),
    )


def number_labels(
    labels: DataFrame, tiebreaker: str, label_count: int | None = None
) -> DataFrame:
    """Add `label_no`, the zero-based row number within each symbol, ordered by start and `tiebreaker`."""
    return BlockOrdering(
        labels, order=("start_idx", tiebreaker), row_count=label_count
    ).numbered(labels, "label_no")


def sort_labels(labels: DataFrame, tiebreaker: str) -> DataFrame:
    """Sort labels by symbol, start and `tiebreaker`."""
    return labels.orderBy("symbol", "start_idx", tiebreaker)


def join_ticks_with_labels(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join each tick to the labels that cover it; unmatched ticks get null label columns."""
    labelled = join_covering_intervals(
        series,
        with_interval_bounds(labels).drop("start_idx", "end_idx"),
        keep_uncovered=True,
    )
    return labelled.drop("first_idx", "last_idx")


def join_bars_with_labels(
    bars: DataFrame, labels: DataFrame, size: int = ROWS_PER_BAR
) -> DataFrame:
    """Left join each bar of `size` rows to the labels that overlap it, adding a `covered_rows` count.

    An unmatched bar appears once, with null label columns. The join is salted by `label_id` so that
    a bar with very many labels is distributed across tasks.
    """
    bar_starts = bars.select("symbol", (col("bar_idx") * size).alias("idx"))
    bar_start = col("cell") * size
    covered_rows = (
        least("last_idx", bar_start + (size - 1)) - greatest("first_idx", bar_start) + 1
    )
    overlaps = (
        prepare_cells_for_join(with_interval_bounds(labels), bar_starts, size)
        .withColumns({"covered_rows": covered_rows, "bar_idx": col("cell")})
        .drop("start_idx", "end_idx", "first_idx", "last_idx", "cell")
    )
    salted = overlaps.withColumn("_slice", salt_bucket("label_id"))
    salted_keys = salted.select("symbol", "bar_idx", "_slice").distinct()
    joined = bars.join(salted_keys, ["symbol", "bar_idx"], "left").join(
        salted, salted_keys.columns, "left"
    )
    return joined.drop("_slice").fillna({"covered_rows": 0})


def add_bar_label_types(
    bars: DataFrame, labels: DataFrame, size: int = ROWS_PER_BAR
) -> DataFrame:
    """Add the `anomalous_rows` count and sorted `label_types` to each bar of `size` rows."""
    cell_width = max(
        divisor for divisor in range(1, CELL_WIDTH + 1) if size % divisor == 0
    )
    cell_starts = sequence(
        col("bar_idx") * size, (col("bar_idx") + 1) * size - 1, lit(cell_width)
    )
    cells = prepare_cells_for_join(
        with_interval_bounds(labels),
        bars.select("symbol", explode(cell_starts).alias("idx")),
        cell_width,
    )
    label_stats = (
        cells.groupBy("symbol", "cell")
        .agg(
            bit_count(bit_or(cell_mask(cell_width))).alias("_rows"),
            collect_set("label_type").alias("_types"),
        )
        .groupBy("symbol", cell_index("cell", size // cell_width).alias("bar_idx"))
        .agg(
            F.sum("_rows").alias("anomalous_rows"),
            sort_array(array_distinct(flatten(collect_list("_types")))).alias(
                "label_types"
            ),
        )
    )
    return bars.join(label_stats, ["symbol", "bar_idx"], "left").withColumns(
        {
            "anomalous_rows": zeroifnull("anomalous_rows"),
            "label_types": coalesce("label_types", array()),
        }
    )


def add_tick_label_types(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `label_types`, the distinct types of the labels covering each row; empty for unlabelled rows."""
    masks = (
        prepare_cells_for_join(with_interval_bounds(labels), series)
        .groupBy("symbol", "cell", "label_type")
        .agg(bit_or(cell_mask()).alias("mask"))
        .groupBy("symbol", "cell")
        .agg(collect_list(struct("label_type", "mask")).alias("_masks"))
    )
    label_types = F.filter("_masks", lambda entry: mask_covers(entry["mask"]))[
        "label_type"
    ]
    joined = series.withColumn("cell", cell_index()).join(
        masks, ["symbol", "cell"], "left"
    )
    return joined.select(
        *series.columns, coalesce(label_types, array()).alias("label_types")
    )


def compute_label_coverage(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute tick count, share and mean volume per symbol and label type (null for unlabelled ticks)."""
    counts = (
        add_tick_label_types(series, labels)
        .select(
            "symbol",
            "volume",
            posexplode_outer("label_types").alias("_copy", "label_type"),
        )
        .groupBy("symbol", "label_type")
        .agg(
            count("*").alias("ticks"),
            count_if(zeroifnull("_copy") == 0).alias("_first_copies"),
            avg("volume").alias("mean_volume"),
        )
    )
    share = col("ticks") / F.sum("_first_copies").over(Window.partitionBy("symbol"))
    return counts.select(
        "symbol", "label_type", "ticks", share.alias("share"), "mean_volume"
    )


def filter_by_label_gap(
    candidates: DataFrame, labels: DataFrame, min_gap: int
) -> DataFrame:
    """Keep candidates whose `start_idx` overlaps no label when both are padded by `min_gap`.

    A gap of 0 makes the candidate's padded interval empty, which disables the check.
    """
    if min_gap <= 0:
        return candidates
    padding = 2 * min_gap - 1
    exclusion_zones = labels.select(
        "symbol",
        saturating_add("start_idx", -padding).alias("first_idx"),
        saturating_add("end_idx", padding).alias("last_idx"),
    )
    candidate_starts = candidates.select("symbol", col("start_idx").alias("idx"))
    cells, _ = expand_to_cells(exclusion_zones, candidate_starts)
    masks = cells.groupBy("symbol", "cell").agg(bit_or(cell_mask()).alias("_taken"))
    with_cell = candidates.withColumn("cell", cell_index("start_idx"))
    joined = join_skew_aware(with_cell, masks, "candidate_id", keys=("symbol", "cell"))
    return joined.filter(~mask_covers("_taken", "start_idx")).select(
        *candidates.columns
    )
