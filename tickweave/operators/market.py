"""Market statistics over ticks and bars: VWAP, volatility and top movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    log,
    max_by,
    min_by,
    row_number,
    sqrt,
)

from tickweave.functions.times import DAY, HOUR, MINUTE, floor_time
from tickweave.operators.bars import ohlcv, with_time_order


def compute_minute_vwap(ticks: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price per symbol and minute, and cumulatively per UTC day."""
    valid_ticks = ticks.filter((col("price") > 0) & (col("volume") > 0))
    minute_totals = valid_ticks.groupBy(
        "symbol", floor_time("record_ts", MINUTE).alias("minute_start")
    ).agg(
        F.sum("volume").alias("volume"),
        F.sum(col("price") * col("volume")).alias("turnover"),
    )
    # Each window partition (symbol and day) holds at most 1,440 rows.
    day_window = Window.partitionBy("symbol", floor_time("minute_start", DAY)).orderBy(
        "minute_start"
    )
    return minute_totals.withColumns(
        {
            "vwap": col("turnover") / col("volume"),
            "day_vwap": F.sum("turnover").over(day_window)
            / F.sum("volume").over(day_window),
        }
    )


def compute_hourly_volatility(bars: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol and UTC hour from bar closes.

    Bars are sorted only within each hour. The return across the hour boundary is added afterwards
    from the hourly aggregates, which have under 9,000 rows per symbol a year regardless of activity.
    """
    hour_window = Window.partitionBy("symbol", "hour_start").orderBy("window_start")
    close = col("close")
    bar_returns = (
        bars.filter(close > 0)
        .withColumn("hour_start", floor_time("window_start", HOUR))
        .withColumns(
            {
                "_return": log(close / lag(close).over(hour_window)),
                "_peak": F.max(close).over(hour_window),
            }
        )
    )
    hourly_stats = bar_returns.groupBy("symbol", "hour_start").agg(
        count("*").alias("bars"),
        F.sum(col("_return") ** 2).alias("_inside"),
        F.max(1 - close / col("_peak")).alias("max_drawdown"),
        min_by(close, "window_start").alias("_first"),
        max_by(close, "window_start").alias("_last"),
    )
    previous_close = lag("_last").over(
        Window.partitionBy("symbol").orderBy("hour_start")
    )
    boundary_var = col("_entering")
    intra_hour_var = col("_inside")
    return hourly_stats.withColumn(
        "_entering", log(col("_first") / previous_close) ** 2
    ).select(
        "symbol",
        "hour_start",
        "bars",
        sqrt(
            coalesce(boundary_var + intra_hour_var, boundary_var, intra_hour_var)
        ).alias("realised_vol"),
        "max_drawdown",
    )


def rank_hourly_top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` symbols per UTC hour, ranked by absolute open-to-close return."""
    price_changes = (
        with_time_order(ticks.filter(col("price") > 0), "record_ts")
        .groupBy(floor_time("record_ts", HOUR).alias("hour_start"), "symbol")
        .agg(*ohlcv("_order"))
        .withColumn("price_change", col("close") / col("open") - 1)
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.abs("price_change").desc(), "symbol"
    )
    ranked = price_changes.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select(
        "hour_start", "place", "symbol", "open", "close", "price_change"
    )
