"""Scale-invariant tick features that allow one model to be shared across all symbols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    try_divide,
)

from tickweave.operators.series import log_return_over, filter_positive_prices
from tickweave.plans.chunks import assign_chunks
from tickweave.plans.ordering import BlockOrdering

LOOKBACK = 30
HISTORY_ROWS = LOOKBACK + 1

# A typical one-second return, and the minimum baseline that a new return is compared with.
TYPICAL_RETURN = 1e-3
LOW_VOLATILITY_RETURN = 2e-4
VOLUME_RATIO_RANGE = (1e-2, 1e2)

PRICE_FEATURES = ("move_size", "move_surprise")
POINT_FEATURES = (*PRICE_FEATURES, "volume_surprise")
PADDING = -1


def tick_features(series: DataFrame, order_by: Sequence[str] = ("idx",)) -> DataFrame:
    """Return the rows that have a `log_return`, with finite features computed without lookahead.

    `move` is the asinh-scaled return and `move_size` its log-scaled magnitude. `move_surprise` and
    `volume_surprise` compare the row with the rolling mean of the preceding rows.
    """
    log_return = col("log_return")
    volume = col("volume")

    def add_rolling_means(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback_window = window.rowsBetween(-LOOKBACK, -1)
        return df.withColumn("log_return", log_return_over(window)).withColumns(
            {
                "_usual_move": avg(F.abs(log_return)).over(lookback_window),
                "_usual_volume": avg(volume).over(lookback_window),
            }
        )

    prices = filter_positive_prices(series)
    returns_df = (
        BlockOrdering(prices, order_by)
        .sliding(prices, add_rolling_means, before=HISTORY_ROWS)
        .filter(log_return.isNotNull())
    )
    baseline_return = (
        coalesce("_usual_move", lit(TYPICAL_RETURN)) + LOW_VOLATILITY_RETURN
    )
    min_ratio, max_ratio = map(lit, VOLUME_RATIO_RANGE)
    volume_ratio = coalesce(try_divide(volume, "_usual_volume"), lit(1.0))
    features = {
        "move": asinh(log_return / TYPICAL_RETURN),
        "move_size": log1p(F.abs(log_return) / TYPICAL_RETURN),
        "move_surprise": log1p(F.abs(log_return) / baseline_return),
        "volume_surprise": log(least(greatest(volume_ratio, min_ratio), max_ratio)),
    }
    return returns_df.withColumns(features).drop("_usual_move", "_usual_volume")


def build_sequence_windows(
    df: DataFrame, inputs: Sequence[Column], target: Column, core: int, margin: int
) -> DataFrame:
    """Build windows of `core` consecutive rows with `margin` rows of context on each side.

    Every row is in the core of exactly one window. The `idx` and `targets` arrays have one element per step,
    and `inputs` has one per step and feature. Steps outside the series are padded with the target `PADDING`.
    """
    steps = df.select(
        "symbol",
        "idx",
        array(*inputs).cast("array<float>").alias("inputs"),
        target.alias("target"),
    )
    ordering = BlockOrdering(steps)
    numbered_df = ordering.numbered(steps, "_position")
    chunks_df = (
        assign_chunks(numbered_df, "_position", core, before=margin, after=margin)
        .groupBy("symbol", "chunk")
        .agg(
            sort_array(collect_list(struct("slot", "idx", "inputs", "target"))).alias(
                "_steps"
            )
        )
    )
    chunk_steps = col("_steps")
    first_slot = chunk_steps[0]["slot"]
    last_slot = element_at(chunk_steps, -1)["slot"]

    def pad(values: Column, fill_value: Column, width: int = 1) -> Column:
        n_before = (first_slot + margin) * width
        n_after = (core + margin - 1 - last_slot) * width
        return concat(
            array_repeat(fill_value, n_before),
            values,
            array_repeat(fill_value, n_after),
        )

    return chunks_df.filter(last_slot >= 0).select(
        "symbol",
        "chunk",
        pad(chunk_steps["idx"], lit(None).cast("bigint")).alias("idx"),
        pad(flatten(chunk_steps["inputs"]), lit(0).cast("float"), len(inputs)).alias(
            "inputs"
        ),
        pad(chunk_steps["target"], lit(PADDING)).alias("targets"),
    )


def explode_core_rows(
    windows: DataFrame, core: int, margin: int, **per_step: Column
) -> DataFrame:
    """Explode `build_sequence_windows` output to one row per `symbol` and `idx`, with its element of each array."""
    arrays = {"idx": col("idx"), **per_step}
    core_slices = [
        F.slice(values, margin + 1, core).alias(name) for name, values in arrays.items()
    ]
    return windows.select("symbol", inline(arrays_zip(*core_slices))).filter(
        col("idx").isNotNull()
    )
