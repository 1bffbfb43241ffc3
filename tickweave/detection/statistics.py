"""Detectors that compare each row with rolling statistics of its symbol.

Input series have `symbol`, `idx`, `price` and `volume` columns. Gaps in `idx` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lag,
    last,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickweave.functions.numbers import floor_div
from tickweave.operators.series import (
    log_return_over,
    compute_log_returns,
    filter_positive_prices,
)
from tickweave.plans.chunks import assign_chunks
from tickweave.plans.ordering import BlockOrdering

# Standard deviations, z-scores and volatilities below these thresholds are floating-point noise.
MIN_STDDEV = 1e-9
MIN_ZSCORE = 1e-4
MIN_VOLATILITY = 1e-12

# A weight too small to affect a double, even relative to the minimum volatility squared.
NEGLIGIBLE_WEIGHT = 1e-60
SPANS_PER_CHUNK = 32


def score_returns(
    series: DataFrame,
    lookback: int = 60,
    threshold: float = 4,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute each return's `zscore` against the previous `lookback` returns, and mark outliers as `flagged`.

    Spark recomputes a sliding window frame for every row. To avoid this, rows are split into tiles of
    `lookback` rows, so that each frame is a suffix of one tile plus a prefix of the next. Both parts are
    running aggregates, and their moments merge without loss of precision (Chan, Golub and LeVeque, 1979).
    The columns in `keep` are passed through.
    """
    prices = filter_positive_prices(series).select(
        *dict.fromkeys(["symbol", "idx", "price", *keep])
    )
    ordering = BlockOrdering(prices)
    log_return = col("log_return")

    def compute_moments(frame: WindowSpec) -> Column:
        agg_funcs = {"rows": count, "mean": avg, "variance": var_pop}
        return struct(
            *[
                zeroifnull(func(log_return).over(frame)).alias(name)
                for name, func in agg_funcs.items()
            ]
        )

    def add_tile_moments(df: DataFrame, window: WindowSpec) -> DataFrame:
        tile = Window.partitionBy(*ordering.block_keys, floor_div("_row", lookback))
        return (
            df.withColumns(
                {
                    "log_return": log_return_over(window),
                    "_row": row_number().over(window),
                }
            )
            .withColumn(
                "_older",
                compute_moments(
                    tile.orderBy(desc("idx")).rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .withColumn(
                "_newer",
                compute_moments(
                    tile.orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .withColumn("_older", lag("_older", lookback).over(window))
        )

    older, newer = col("_older"), col("_newer")
    delta = newer["mean"] - older["mean"]
    mean = older["mean"] + delta * newer["rows"] / lookback
    within_sum_sq = (
        older["rows"] * older["variance"] + newer["rows"] * newer["variance"]
    )
    stddev = sqrt(
        (within_sum_sq + delta * delta * older["rows"] * newer["rows"] / lookback)
        / (lookback - 1)
    )
    has_valid_baseline = (older["rows"] + newer["rows"] == lookback) & (
        stddev >= MIN_STDDEV
    )
    moments_df = ordering.sliding(prices, add_tile_moments, before=lookback + 1).filter(
        log_return.isNotNull()
    )
    zscore = when(has_valid_baseline, try_divide(log_return - mean, stddev))
    scored_df = moments_df.select(
        "symbol", "idx", *keep, "log_return", zscore.alias("zscore")
    )
    abs_zscore = F.abs("zscore")
    return scored_df.withColumns(
        {
            "zscore": when(abs_zscore < MIN_ZSCORE, 0.0).otherwise(col("zscore")),
            "flagged": coalesce(abs_zscore > threshold, lit(False)),
        }
    )


def unusual_volumes(
    series: DataFrame, lookback: int = 60, surge: float = 4, drought: float = 0.125
) -> DataFrame:
    """Find rows whose volume is at least `surge` or at most `drought` times the baseline.

    The baseline is the lower median of the previous `lookback` volumes.
    """

    def add_baseline(df: DataFrame, window: WindowSpec) -> DataFrame:
        history_df = df.withColumn(
            "_recent", collect_list("volume").over(window.rowsBetween(-lookback, -1))
        )
        median = get(sort_array("_recent"), (lookback - 1) // 2)
        # The median is bounded by the min and max, so most rows can be ruled out without sorting.
        min_vol = array_min("_recent")
        max_vol = array_max("_recent")
        volume = col("volume")
        is_normal = (
            (min_vol > 0)
            & (try_divide(volume, min_vol) < surge)
            & (try_divide(volume, max_vol) > drought)
        )
        candidate_baseline = when(
            (size("_recent") == lookback) & ~is_normal, array(median)
        )
        return history_df.withColumn("baseline", explode(candidate_baseline)).drop(
            "_recent"
        )

    volumes = series.filter(col("volume").isNotNull()).select("symbol", "idx", "volume")
    candidates = (
        BlockOrdering(volumes)
        .sliding(volumes, add_baseline, before=lookback)
        .filter(col("baseline") > 0)
    )
    finding = when(col("ratio") >= surge, "surge").when(
        col("ratio") <= drought, "drought"
    )
    classified_df = candidates.withColumn(
        "ratio", try_divide("volume", "baseline")
    ).withColumn("finding", finding)
    return classified_df.filter(col("finding").isNotNull())


def compute_ewma_volatility(
    series: DataFrame, decay: float = 0.94, threshold: float = 4
) -> DataFrame:
    """Compute EWMA `volatility`; an absolute return above `threshold` times the previous volatility is `flagged`.

    The recurrence is unrolled into a weighted running sum within spans of rows. Each span is long
    enough that contributions from before the previous span have decayed below double precision.
    """
    if not 0 < decay < 1:
        raise ValueError(f"The decay must lie between 0 and 1, not at {decay}.")
    span = math.ceil(math.log(NEGLIGIBLE_WEIGHT, decay))
    returns = compute_log_returns(
        series.select("symbol", "idx", "price"), number_as="_position"
    ).drop("price")
    chunked_df = assign_chunks(
        returns, "_position", SPANS_PER_CHUNK * span, before=span
    ).repartition("symbol", "chunk")

    position = col("_position")
    log_return = col("log_return")
    span_window = Window.partitionBy(
        "symbol", "chunk", floor_div(position, span)
    ).orderBy(position)
    chunk_window = Window.partitionBy("symbol", "chunk").orderBy(position)
    weight = F.pow(lit(decay), position % span + 1)
    term = when(position == 0, 1.0).otherwise(1 - decay) * log_return * log_return
    span_total = when(position % span == span - 1, col("_own"))
    prev_total = last(span_total, ignorenulls=True).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    raw_volatility = col("_exact")
    is_flagged = F.abs(log_return) > threshold * lag("volatility").over(chunk_window)
    return (
        chunked_df.withColumn(
            "_own",
            weight
            * F.sum(term / weight).over(
                span_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("_exact", sqrt(col("_own") + weight * zeroifnull(prev_total)))
        .withColumn(
            "volatility",
            when(raw_volatility < MIN_VOLATILITY, 0.0).otherwise(raw_volatility),
        )
        .withColumn("flagged", coalesce(is_flagged, lit(False)))
        .filter(col("slot") >= 0)
        .select("symbol", "idx", "volatility", "flagged")
    )
