"""Batch jobs that aggregate the trade topic into bars and market statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.jobs.inputs import load_keyed_ticks, load_trade_ticks
from tickweave.operators import bars, market
from tickweave.operators.series import filter_positive_prices
from tickweave.plans.scratch import new_scratch_path
from tickweave.sources.versioned import VersionedTable


def backfill_ohlcv_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute all 15-second bars, including late ticks, and overwrite the `bars` table."""
    table = VersionedTable(
        spark, f"{output or new_scratch_path(spark, 'backfill')}/bars"
    )
    bars_df = bars.time_bars(
        load_trade_ticks(spark, data_dir), extra=[bars.tick_count()]
    )
    table.replace(bars_df, "backfill")
    return table.read(bars_df.schema)


def trade_time_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-second bars by trade time rather than by record timestamp."""
    return bars.bars_by_trade_time(load_trade_ticks(spark, data_dir))


def bar_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up 15-second bars into 1-minute, 5-minute and 1-hour bars."""
    return bars.roll_up_bars(
        bars.time_bars(load_trade_ticks(spark, data_dir), extra=[bars.tick_count()])
    )


def continuous_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled minute bars per symbol, for tools that index by row position."""
    return bars.gap_filled_minute_bars(
        filter_positive_prices(load_keyed_ticks(spark, data_dir))
    )


def minute_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute and cumulative daily VWAP as benchmarks for trade prices."""
    return market.compute_minute_vwap(load_keyed_ticks(spark, data_dir))


def bar_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realised volatility and drawdown from the closing prices of 15-second bars."""
    return market.compute_hourly_volatility(
        bars.time_bars(load_keyed_ticks(spark, data_dir))
    )


def hourly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's ten largest relative price moves."""
    return market.rank_hourly_top_movers(
        load_trade_ticks(spark, data_dir).filter(col("symbol") != "")
    )
