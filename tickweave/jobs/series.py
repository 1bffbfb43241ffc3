"""Jobs that build, index and aggregate price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.functions.prices import log_return
from tickweave.jobs.inputs import (
    SERIES_COLUMNS,
    load_clean_series,
    load_priced_rows,
    materialize_clean_series,
    load_tick_series,
)
from tickweave.operators import series
from tickweave.operators.bars import day_bars, row_bars
from tickweave.plans.scratch import materialize, new_scratch_path, write_and_reload
from tickweave.sources.tables import read_table

# Baseline market parameters: starting price, annualised drift and volatility, and mean volume per row.
START_PRICE = 150.0
DRIFT = 0.08
VOLATILITY = 0.35
MEAN_VOLUME = 5000.0

REBASE_POSITION = 60


def index_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each symbol's priced ticks in arrival order and assign them to trading days."""
    indexed_ticks = series.assign_day(load_tick_series(spark, data_dir))
    return indexed_ticks.select(
        "symbol", "idx", "day_no", "offset_no", "record_ts", "price", "volume"
    )


def count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series into 60-row bars."""
    return row_bars(load_clean_series(spark, data_dir))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series into daily bars, including the overnight gap from the previous close."""
    return day_bars(load_priced_rows(spark, data_dir), order_by="row_id")


def day_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last index of each trading day in each series."""
    return series.compute_day_ranges(load_clean_series(spark, data_dir))


def rebase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each series to the baseline starting price after its first minute."""
    return series.rebase_price(
        materialize_clean_series(spark, data_dir, *SERIES_COLUMNS),
        REBASE_POSITION,
        START_PRICE,
    )


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound standardised shocks into price paths using the baseline market parameters."""
    price_paths = series.compound(
        _read_shock_returns(spark, data_dir), START_PRICE, ("shock_id",)
    )
    return price_paths.select("symbol", "idx", "log_return", "price")


def activity_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume of each row from its absolute log return."""
    returns = series.compute_log_returns(
        load_priced_rows(spark, data_dir).select("row_id", "symbol", "price"),
        ("row_id",),
    )
    volumes = series.derive_volume_from_returns(
        materialize(returns.drop("price")), MEAN_VOLUME, position="row_id"
    )
    return volumes.select(
        "row_id", "symbol", "log_return", col("volume").alias("expected_volume")
    )


def shocks_to_minute_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate per-second prices and volumes from the shocks, write them to `series`, and return their minute bars."""
    output = output or new_scratch_path(spark, "base-data")
    per_second_series = series.derive_volume_from_returns(
        compound_returns(spark, data_dir),
        MEAN_VOLUME,
        same_returns=_read_shock_returns(spark, data_dir),
    )
    return row_bars(write_and_reload(per_second_series, f"{output}/series")).drop(
        "first_idx", "last_idx"
    )


def _read_shock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    shocks = read_table(spark, data_dir, "return_shocks").filter(
        col("shock").isNotNull()
    )
    return shocks.select(
        "symbol",
        "shock_id",
        log_return(col("shock"), DRIFT, VOLATILITY).alias("log_return"),
    )
