"""Chart data for price and volume plots with shaded anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, collect_set, flatten, sort_array

from tickweave.functions.numbers import floor_div
from tickweave.operators.bars import ohlcv
from tickweave.operators.labels import add_tick_label_types
from tickweave.plans.lookups import join_skew_aware


def downsample_for_chart(
    series: DataFrame, labels: DataFrame, max_bars: int = 500
) -> DataFrame:
    """Downsample each series to at most `max_bars` bars, each spanning the same number of positions.

    Unlike sampling, keeping the first, last, highest and lowest price of each bar preserves every spike
    (Jugel et al., 2014). `label_types` lists the anomalies to shade behind the bar.
    """
    bar_width = floor_div(F.max("idx") - F.min("idx"), max_bars) + 1
    bin_params = series.groupBy("symbol").agg(
        F.min("idx").alias("_origin"), bar_width.alias("_width")
    )
    labelled = add_tick_label_types(join_skew_aware(series, bin_params, "idx"), labels)
    label_types = sort_array(
        array_distinct(flatten(collect_set(sort_array("label_types"))))
    )
    return labelled.groupBy(
        "symbol",
        floor_div(col("idx") - col("_origin"), col("_width")).alias("column_no"),
    ).agg(
        F.min("idx").alias("first_idx"),
        F.max("idx").alias("last_idx"),
        *ohlcv("idx"),
        label_types.alias("label_types"),
    )
