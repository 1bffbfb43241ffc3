"""Range joins between points and intervals of the same symbol, implemented as equi-joins.

Positions are binned into cells, and each interval is exploded into one row per cell it overlaps. The join
key (symbol, cell) distributes a hot symbol evenly. For cells of up to 64 positions, an interval's coverage
is a bitmask, so any number of intervals can be pre-aggregated with `bit_or` before a shuffle.

Points have the columns `symbol` and `idx`. Intervals have `symbol` and the inclusive bounds
`first_idx` and `last_idx`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    log2,
    nullifzero,
    pmod,
    sequence,
    try_subtract,
    when,
    zeroifnull,
)

from tickweave.functions.numbers import floor_div
from tickweave.plans.lookups import apply_join_hint
from tickweave.plans.ordering import BlockOrdering, running_last, running_max
from tickweave.session import get_max_task_rows

CELL_WIDTH = 64
FAN_OUT_BITS = 8


def cell_index(position: Column | str = "idx", width: int = CELL_WIDTH) -> Column:
    """Return the index of the cell that contains a position."""
    return floor_div(position, width)


def mask_covers(mask: Column | str, position: Column | str = "idx") -> Column:
    """Return whether a position's bit is set in its cell's bitmask; false if the mask is null."""
    return coalesce(
        getbit(mask, pmod(position, lit(CELL_WIDTH)).cast("int")) == 1, lit(False)
    )


def cell_mask(width: int = CELL_WIDTH) -> Column:
    """Return a bitmask of the positions that an interval covers within its `cell`."""
    cell_start = col("cell") * width
    low_bit = (greatest("first_idx", cell_start) - cell_start).cast("int")
    high_bit = (least("last_idx", cell_start + (width - 1)) - cell_start).cast("int")
    all_ones = lit(-1).cast("bigint")
    return call_function("shiftleft", all_ones, low_bit).bitwiseAND(
        call_function("shiftrightunsigned", all_ones, 63 - high_bit)
    )


def prepare_cells_for_join(
    intervals: DataFrame, points: DataFrame, width: int = CELL_WIDTH
) -> DataFrame:
    """Explode intervals into one row per overlapping `cell` and apply a size-based join hint."""
    return apply_join_hint(*expand_to_cells(intervals, points, width))


def expand_to_cells(
    intervals: DataFrame, points: DataFrame, width: int = CELL_WIDTH
) -> tuple[DataFrame, float]:
    """Return one row per interval and overlapping `cell`, and an upper bound on the resulting row count.

    Long intervals are expanded only to cells that contain one of `points`, so the cost of an open-ended
    interval is bounded by the rows it covers. Those cells are found by joining on zones: coarser bins
    scaled to the interval's length.
    """
    intervals = intervals.filter(col("first_idx") <= col("last_idx"))
    first_cell = cell_index("first_idx", width)
    last_cell = cell_index("last_idx", width)
    cell_count = coalesce(
        try_subtract(last_cell, first_cell).cast("double") + 1, lit(2.0**63)
    )
    scale = (floor(log2(cell_count) / FAN_OUT_BITS) * FAN_OUT_BITS).cast("int")
    max_rows, scales = intervals.agg(
        zeroifnull(F.sum(cell_count)), collect_set(nullifzero(scale))
    ).first()
    short_interval_cells = intervals.filter(scale == 0).withColumn(
        "cell", explode(sequence(first_cell, last_cell))
    )
    if not scales:
        return short_interval_cells, max_rows

    def zone_index(cell: Column) -> Column:
        return call_function("shiftright", cell, col("_scale"))

    occupied_cells = (
        points.select("symbol", cell_index("idx", width).alias("cell"))
        .distinct()
        .withColumn("_scale", explode(lit(scales)))
        .withColumn("_zone", zone_index(col("cell")))
    )
    interval_zones = (
        intervals.filter(scale > 0)
        .withColumn("_scale", scale)
        .withColumn(
            "_zone", explode(sequence(zone_index(first_cell), zone_index(last_cell)))
        )
    )
    long_interval_cells = interval_zones.join(
        occupied_cells, ["symbol", "_scale", "_zone"]
    ).filter(col("cell").between(first_cell, last_cell))
    return (
        short_interval_cells.unionByName(long_interval_cells.drop("_scale", "_zone")),
        max_rows,
    )


def add_coverage_flags(
    points: DataFrame, intervals: DataFrame, **conditions: Column
) -> DataFrame:
    """Add a boolean column per named condition, true if an interval that satisfies it covers the point."""
    mask = cell_mask()
    masks = (
        prepare_cells_for_join(intervals, points)
        .groupBy("symbol", "cell")
        .agg(
            *[
                bit_or(when(condition, mask)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    joined = points.withColumn("cell", cell_index()).join(
        masks, ["symbol", "cell"], "left"
    )
    return joined.select(
        *points.columns, *[mask_covers(name).alias(name) for name in conditions]
    )


def join_covering_intervals(
    points: DataFrame, intervals: DataFrame, keep_uncovered: bool = False
) -> DataFrame:
    """Join each point to the intervals that cover it, as a left join if `keep_uncovered` is set.

    Adaptive query execution can split a cell skewed on the interval side in an inner join, but not in
    an outer join. If such a cell exists, the uncovered points are therefore computed separately.
    """
    cells, max_rows = expand_to_cells(intervals, points)
    hinted_cells = apply_join_hint(
        cells.withColumnRenamed("symbol", "_symbol"), max_rows
    )
    join_conditions = [
        col("symbol") == col("_symbol"),
        cell_index() == col("cell"),
        col("idx").between(col("first_idx"), col("last_idx")),
    ]
    if keep_uncovered and _has_skewed_cell(cells, max_rows):
        uncovered = add_coverage_flags(points, intervals, _covered=lit(True)).filter(
            ~col("_covered")
        )
        joined = points.join(hinted_cells, join_conditions).unionByName(
            uncovered.drop("_covered"), allowMissingColumns=True
        )
    else:
        joined = points.join(
            hinted_cells, join_conditions, "left" if keep_uncovered else "inner"
        )
    return joined.drop("_symbol", "cell")


def group_overlapping_intervals(
    intervals: DataFrame,
    start: str,
    end: str,
    unique_id: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add `group_start`, shared by a symbol's intervals that overlap or touch, directly or transitively."""
    ordering = BlockOrdering(intervals, order=(start, unique_id), row_count=row_count)
    with_max_end = ordering.running(
        ordering.blocked(intervals), _reach=running_max(col(end)).before()
    )
    is_group_start = col("_reach").isNull() | (col(start) > col("_reach"))
    with_group_start = ordering.running(
        with_max_end, group_start=running_last(when(is_group_start, col(start)))
    )
    return with_group_start.select(*intervals.columns, "group_start")


def _has_skewed_cell(cells: DataFrame, max_rows: float) -> bool:
    skew_threshold = get_max_task_rows(cells.sparkSession) / CELL_WIDTH
    return (
        max_rows > skew_threshold
        and not cells.groupBy("symbol", "cell")
        .count()
        .filter(col("count") > skew_threshold)
        .isEmpty()
    )
