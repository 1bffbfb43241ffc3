"""Detectors for the price patterns of specific anomaly types.

They process rows with a positive price in `idx` order; gaps in `idx` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    signum,
    struct,
    try_divide,
    when,
)

from tickweave.anomalies.shapes import FatFinger, FlashCrash, FlashSpike, Gap
from tickweave.operators.series import log_return_over, filter_positive_prices
from tickweave.plans.ordering import BlockOrdering, running_last


def find_jumps(series: DataFrame, jump: float = 0.03, calm: float = 0.005) -> DataFrame:
    """Find absolute returns above `jump` that follow an absolute return of at most `calm`.

    A jump is classified as a fat finger if the price reverts on the next row, or as a gap if it holds.
    """
    log_return = col("log_return")
    next_return = col("_following")

    def add_adjacent_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("log_return", log_return_over(window)).withColumns(
            {
                "_preceding": lag(log_return).over(window),
                "_following": lead(log_return).over(window),
            }
        )

    prices = filter_positive_prices(series).select("symbol", "idx", "price")
    label_type = when(
        F.abs(log_return + next_return) <= calm, FatFinger.label_type
    ).when(F.abs(next_return) <= calm, Gap.label_type)
    return (
        BlockOrdering(prices)
        .sliding(prices, add_adjacent_returns, before=2, after=1)
        .filter(
            (F.abs(log_return) > jump)
            & (F.abs("_preceding") <= calm)
            & label_type.isNotNull()
        )
        .select("symbol", "idx", label_type.alias("label_type"), "log_return")
    )


def find_flash_moves(
    series: DataFrame, reach: int = 50, move: float = 0.1, recovery: float = 0.5
) -> DataFrame:
    """Find flash crashes and spikes as local price extrema within `reach` rows on either side.

    The relative price change must exceed `move`, and the fraction then reversed must exceed `recovery`.
    """
    price = col("price")

    def add_rolling_extrema(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback_window = window.rowsBetween(-reach, -1)
        lookahead_window = window.rowsBetween(1, reach)
        return df.withColumns(
            {
                "_low_before": F.min(price).over(lookback_window),
                "_high_before": F.max(price).over(lookback_window),
                "_low_after": F.min(price).over(lookahead_window),
                "_high_after": F.max(price).over(lookahead_window),
            }
        )

    def build_turning_point(
        label_type: str, from_price_col: str, to_price_col: str
    ) -> Column:
        return struct(
            lit(label_type).alias("label_type"),
            price,
            col(from_price_col).alias("from_price"),
            col(to_price_col).alias("to_price"),
        )

    is_trough = (price < col("_low_before")) & (price <= col("_low_after"))
    is_peak = (price > col("_high_before")) & (price >= col("_high_after"))
    crash = build_turning_point(FlashCrash.label_type, "_high_before", "_high_after")
    spike = build_turning_point(FlashSpike.label_type, "_low_before", "_low_after")
    prices = filter_positive_prices(series).select("symbol", "idx", "price")
    return (
        BlockOrdering(prices)
        .sliding(prices, add_rolling_extrema, before=reach, after=reach)
        .filter(is_trough | is_peak)
        .withColumn("_turn", when(is_trough, crash).otherwise(spike))
        .select("symbol", "idx", "_turn.*")
        .withColumn("price_change", price / col("from_price") - 1)
        .withColumn(
            "recovery", try_divide(col("to_price") - price, col("from_price") - price)
        )
        .filter((F.abs("price_change") > move) & (col("recovery") > recovery))
    )


def find_halts(series: DataFrame, min_rows: int = 10) -> DataFrame:
    """Find runs of at least `min_rows` rows with an identical price."""
    aggregates = [F.min("price").alias("price"), avg("volume").alias("mean_volume")]
    return _find_runs(
        series,
        col("price"),
        lambda previous, price: previous == price,
        min_rows,
        aggregates,
    )


def find_oscillations(
    series: DataFrame, swing: float = 0.01, min_swings: int = 6
) -> DataFrame:
    """Find runs of at least `min_swings` returns that exceed `swing` in magnitude and alternate in sign."""
    aggregates = [avg(F.abs("log_return")).alias("mean_swing")]
    runs = _find_runs(
        series,
        _return_direction(swing),
        lambda previous, sign: previous != sign,
        min_swings,
        aggregates,
    )
    return runs.withColumnRenamed("ticks", "swings")


def find_ramps(series: DataFrame, step: float = 0.001, min_rows: int = 6) -> DataFrame:
    """Find runs of at least `min_rows` returns that exceed `step` in magnitude and have the same sign."""
    aggregates = [
        F.sum("log_return").alias("total_return"),
        F.sum("volume").alias("volume"),
    ]
    runs = _find_runs(
        series,
        _return_direction(step),
        lambda previous, sign: previous == sign,
        min_rows,
        aggregates,
    )
    direction = when(col("total_return") > 0, "up").otherwise("down").alias("direction")
    return runs.select(
        "symbol", "start_idx", "end_idx", direction, "ticks", "total_return", "volume"
    )


def _return_direction(threshold: float) -> Column:
    return when(F.abs("log_return") > threshold, signum("log_return"))


def _find_runs(
    series: DataFrame,
    state: Column,
    continues_run: Callable[[Column, Column], Column],
    min_rows: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Find maximal runs in which `continues_run` holds for the previous and current `state` (gaps and islands).

    Rows with a null state belong to no run. Each run is keyed by its first position and aggregated
    with a regular group-by, so run length is unbounded.
    """
    is_continuation = col("_linked")

    def add_run_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        continues_previous = continues_run(lag("_state").over(window), col("_state"))
        return (
            df.withColumn("log_return", log_return_over(window))
            .withColumn("_state", state)
            .withColumn("_linked", coalesce(continues_previous, lit(False)))
            .withColumn(
                "_alone",
                ~is_continuation & ~lead(is_continuation, 1, False).over(window),
            )
        )

    prices = filter_positive_prices(series).select("symbol", "idx", "price", "volume")
    ordering = BlockOrdering(prices)
    run_rows = ordering.sliding(prices, add_run_flags, before=2, after=1).filter(
        col("_state").isNotNull()
    )
    if min_rows > 1:
        run_rows = run_rows.filter(~col("_alone"))
    return (
        ordering.running(
            ordering.staged(run_rows),
            start_idx=running_last(when(~is_continuation, col("idx"))),
        )
        .groupBy("symbol", "start_idx")
        .agg(
            (F.max("idx") + 1).alias("end_idx"), count("*").alias("ticks"), *aggregates
        )
        .filter(col("ticks") >= min_rows)
    )
