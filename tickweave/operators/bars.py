"""Open, high, low, close and volume (OHLCV) bars.

Every bar is a plain grouped aggregate, so ticks are partially aggregated before the shuffle and
hot symbols do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from tickweave.functions.numbers import floor_div
from tickweave.functions.prices import BARS_PER_DAY, ROWS_PER_BAR
from tickweave.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    is_epoch_within_tolerance,
)
from tickweave.operators.series import assign_day
from tickweave.plans.chunks import explode_range
from tickweave.plans.ordering import BlockOrdering, running_last, running_min
from tickweave.plans.scratch import materialize

BAR_WIDTH = "15 seconds"
OHLCV = ("open", "high", "low", "close", "volume")


def order_key(order_by: Sequence[str]) -> Column:
    """Build a sort key from the given columns. A single column is left unwrapped to allow hash aggregation."""
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def with_time_order(ticks: DataFrame, time_col: str) -> DataFrame:
    """Add `_order`, a sort key on `time_col` and then offset. Unlike a struct, it allows hash aggregation."""
    micros = unix_micros(time_col).cast("decimal(18, 0)")
    return ticks.withColumn("_order", micros * lit(Decimal(2**64)) + col("offset_no"))


def ohlcv(*order_by: str) -> list[Column]:
    """Return the OHLCV aggregates over ticks. Open and close may be null; the others skip nulls."""
    sort_key = order_key(order_by)
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def merged_ohlcv(open_order_col: str, close_order_col: str) -> list[Column]:
    """Return the OHLCV aggregates that merge smaller bars, given the columns that order their opens and closes."""
    return [
        min_by("open", open_order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", close_order_col).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def tick_count() -> Column:
    """Return the row count aggregate, aliased as `ticks`."""
    return count("*").alias("ticks")


def time_bars(
    ticks: DataFrame,
    width: str = BAR_WIDTH,
    time_col: str = "record_ts",
    order_by: Sequence[str] = ("offset_no",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Build one bar per symbol and non-empty, epoch-aligned, half-open window. Supports batch and streaming."""
    return window_bars(ticks, F.window(time_col, width), order_by, extra)


def window_bars(
    ticks: DataFrame,
    window: Column,
    order_by: Sequence[str] = ("offset_no",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Build one bar per symbol and time window. The window column must be named `window`."""
    bars = ticks.groupBy("symbol", window).agg(*ohlcv(*order_by), *extra)
    return bars.select(
        "symbol",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *bars.columns[2:],
    )


def bars_by_trade_time(
    ticks: DataFrame, width: str = BAR_WIDTH, max_skew_seconds: int = DAY
) -> DataFrame:
    """Build bars by exchange trade time, dropping ticks more than `max_skew_seconds` from their record time."""
    valid_ticks = ticks.filter(
        is_epoch_within_tolerance(col("unix_timestamp"), "record_ts", max_skew_seconds)
    )
    with_trade_ts = valid_ticks.withColumn(
        "trade_ts", timestamp_micros(try_multiply("unix_timestamp", lit(1000)))
    )
    return time_bars(
        with_time_order(with_trade_ts, "trade_ts"),
        width,
        "trade_ts",
        ("_order",),
        [tick_count()],
    )


def roll_up_bars(
    bars: DataFrame, widths: Sequence[int] = (MINUTE, 5 * MINUTE, HOUR)
) -> DataFrame:
    """Roll up bars to each of `widths`, in seconds, counting the source bars in `bars`."""
    return (
        bars.withColumnRenamed("window_start", "_start")
        .withColumn("width_seconds", explode(lit(list(widths))))
        .groupBy(
            "symbol",
            "width_seconds",
            floor_time("_start", col("width_seconds")).alias("window_start"),
        )
        .agg(
            *merged_ohlcv("_start", "_start"),
            F.sum("ticks").alias("ticks"),
            count("*").alias("bars"),
        )
    )


def row_bars(
    series: DataFrame, size: int = ROWS_PER_BAR, bars_per_day: int = BARS_PER_DAY
) -> DataFrame:
    """Build one bar per `size` consecutive positions of a series, dropping incomplete bars."""
    bars = (
        series.groupBy("symbol", floor_div("idx", size).alias("bar_idx"))
        .agg(
            F.min("idx").alias("first_idx"),
            F.max("idx").alias("last_idx"),
            *ohlcv("idx"),
            tick_count(),
        )
        .filter(col("ticks") == size)
    )
    return assign_day(bars, "bar_idx", bars_per_day, "bar_day").select(
        "symbol", "bar_idx", "first_idx", "last_idx", "bar_day", *OHLCV
    )


def day_bars(df: DataFrame, order_by: str = "idx") -> DataFrame:
    """Build one bar per symbol and `day_no`, with the relative gap from the previous day's close."""
    bars = df.groupBy("symbol", "day_no").agg(*ohlcv(order_by), tick_count())
    ordering = BlockOrdering(df, order=("day_no",))
    with_prev_close = ordering.running(
        ordering.staged(bars), _last_close=running_last(col("close")).before()
    )
    return with_prev_close.withColumn(
        "overnight_gap", try_divide("open", "_last_close") - 1
    ).drop("_last_close")


def gap_filled_minute_bars(ticks: DataFrame) -> DataFrame:
    """Build a bar for every minute between a symbol's first and last tick, numbered by `idx`.

    Minutes without ticks are forward-filled with the previous close and have zero volume. Each
    traded minute generates the empty ones before it, which avoids joining a calendar to the symbols.
    """
    epoch_minute = floor_div(unix_seconds("record_ts"), MINUTE).alias("_traded")
    grouped = with_time_order(ticks, "record_ts").groupBy("symbol", epoch_minute)
    traded_bars = materialize(grouped.agg(*ohlcv("_order"), tick_count()))
    traded_minute = col("_traded")
    with_prev_bar = BlockOrdering(traded_bars, order=("_traded",)).running(
        traded_bars,
        _last_traded=running_last(traded_minute).before(),
        _last_close=running_last(col("close")).before(),
        _first=running_min(traded_minute),
    )
    filled = explode_range(
        with_prev_bar,
        "_minute",
        coalesce(col("_last_traded") + 1, traded_minute),
        traded_minute,
        share_by="symbol",
    )
    has_ticks = col("_minute") == traded_minute
    return filled.select(
        "symbol",
        timestamp_seconds(col("_minute") * MINUTE).alias("minute_start"),
        (col("_minute") - col("_first")).alias("idx"),
        *[
            when(has_ticks, col(name)).otherwise(col("_last_close")).alias(name)
            for name in OHLCV[:4]
        ],
        *[
            zeroifnull(when(has_ticks, col(name))).alias(name)
            for name in ("volume", "ticks")
        ],
    )
