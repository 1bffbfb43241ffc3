"""Operators on series: each symbol's ordered prices and volumes, indexed by the position `idx`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    format_string,
    lag,
    lit,
    log,
    raise_error,
    try_divide,
    when,
)

from tickweave.functions.numbers import floor_div
from tickweave.functions.prices import ROWS_PER_DAY
from tickweave.plans.lookups import join_skew_aware
from tickweave.plans.ordering import BlockOrdering, running_last, running_sum


def index_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `idx`, the contiguous zero-based row number within each symbol."""
    return BlockOrdering(df, order_by).numbered(df, "idx")


def assign_day(
    df: DataFrame,
    position: str = "idx",
    rows_per_day: int = ROWS_PER_DAY,
    output_column: str = "day_no",
) -> DataFrame:
    """Add a zero-based trading day number, using a fixed number of rows per day."""
    return df.withColumn(output_column, floor_div(position, rows_per_day))


def compute_series_lengths(series: DataFrame) -> DataFrame:
    """Count `series_rows` per symbol. If an `idx` column is present, it must be contiguous from 0."""
    row_count = count("*")
    if "idx" in series.columns:
        row_count = checked_series_length(F.min("idx"), F.max("idx"), row_count)
    return series.groupBy("symbol").agg(row_count.alias("series_rows"))


def checked_series_length(
    first_idx: Column, last_idx: Column, row_count: Column
) -> Column:
    """Return a symbol's row count, raising an error unless its positions span 0 to `row_count - 1`."""
    error_message = format_string(
        "The positions of symbol '%s' have holes or repeats; use index_rows.", "symbol"
    )
    return when((first_idx == 0) & (last_idx == row_count - 1), row_count).otherwise(
        raise_error(error_message)
    )


def compute_day_ranges(series: DataFrame) -> DataFrame:
    """Compute the first position, last position and row count per symbol and `day_no`."""
    return series.groupBy("symbol", "day_no").agg(
        F.min("idx").alias("day_start"),
        F.max("idx").alias("day_end"),
        count("*").alias("ticks"),
    )


def rebase_price(series: DataFrame, start_idx: int, target_price: float) -> DataFrame:
    """Rescale prices from `start_idx` onwards so that the price at `start_idx` equals `target_price`.

    Subsequent returns are preserved. A series that ends before `start_idx` or is 0 there is unchanged.
    """
    base_rows = series.filter((col("idx") == start_idx) & (col("price") != 0))
    factors = base_rows.select("symbol", (target_price / col("price")).alias("_factor"))
    factor = coalesce(when(col("idx") >= start_idx, col("_factor")), lit(1.0))
    joined = join_skew_aware(series, factors, "idx", is_cheap=True)
    return joined.withColumn("price", col("price") * factor).drop("_factor")


def filter_positive_prices(df: DataFrame) -> DataFrame:
    """Keep rows with a positive price, for which the logarithm is defined."""
    return df.filter(col("price") > 0)


def log_return_over(window: WindowSpec) -> Column:
    """Return the log return relative to the previous row in `window`; null for the first row."""
    return log(col("price") / lag("price").over(window))


def compute_log_returns(
    df: DataFrame, order_by: Sequence[str] = ("idx",), number_as: str | None = None
) -> DataFrame:
    """Add `log_return`, dropping rows without a positive price and each symbol's first remaining row.

    If set, `number_as` names an extra column with each return's zero-based row number within its symbol.
    """
    positive_prices = filter_positive_prices(df)
    ordering = BlockOrdering(positive_prices, order_by)
    previous_price = running_last(col("price")).before()
    if number_as:
        with_previous = ordering.numbered(
            positive_prices, number_as, _previous=previous_price
        )
        with_previous = with_previous.withColumn(number_as, col(number_as) - 1)
    else:
        with_previous = ordering.running(positive_prices, _previous=previous_price)
    price_pairs = with_previous.filter(col("_previous").isNotNull())
    return price_pairs.withColumn(
        "log_return", log(col("price") / col("_previous"))
    ).drop("_previous")


def compound(
    returns: DataFrame, start_price: float, order_by: Sequence[str]
) -> DataFrame:
    """Add `idx` and a `price` compounded from `log_return`; row 0 already includes the first return."""
    cumulative = BlockOrdering(returns, order_by).numbered(
        returns, "idx", _growth=running_sum(col("log_return"))
    )
    return cumulative.withColumn("price", start_price * exp("_growth")).drop("_growth")


def derive_volume_from_returns(
    returns: DataFrame,
    base_volume: float,
    floor: float = 0.4,
    weight: float = 0.6,
    position: str = "idx",
    same_returns: DataFrame | None = None,
) -> DataFrame:
    """Set `volume` to `base_volume * (floor + weight * abs(log_return) / mean(abs(log_return)))` per symbol.

    A symbol whose returns are all zero gets constant volume. `same_returns` may supply the same `symbol`
    and `log_return` values from a cheaper query plan, to be used for computing the mean.
    """
    abs_return = F.abs("log_return")
    source = returns if same_returns is None else same_returns
    means = source.groupBy("symbol").agg(avg(abs_return).alias("_mean_move"))
    ratio = coalesce(try_divide(abs_return, "_mean_move"), lit(1.0))
    with_volume = join_skew_aware(returns, means, position).withColumn(
        "volume", base_volume * (floor + weight * ratio)
    )
    return with_volume.drop("_mean_move")
