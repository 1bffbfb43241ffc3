"""Streaming anomaly detection: score each finalized bar against its symbol's recent bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tickweave.detection.statistics import score_returns
from tickweave.operators.bars import BAR_WIDTH
from tickweave.operators.records import decode_ticks
from tickweave.streaming.carry import start_with_history
from tickweave.streaming.windows import DEFAULT_LATENESS, stream_bars

SCORED_BAR_SCHEMA = "symbol string, window_start timestamp, close double, log_return double, zscore double, flagged boolean"


def start_bar_anomalies(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    width: str = BAR_WIDTH,
    lateness: str = DEFAULT_LATENESS,
    lookback: int = 60,
    threshold: float = 4,
    follow: bool = False,
) -> StreamingQuery:
    """Append the z-score of each finalized bar's return relative to the previous `lookback` returns.

    Bars without a symbol or a positive close are dropped, and a symbol's first bar has no return.
    Spark's state store holds the open bars, and each symbol's latest closes are persisted between
    micro-batches.
    """

    def score_bars(closes_df: DataFrame) -> DataFrame:
        scored_df = score_returns(
            closes_df, lookback, threshold, keep=("price", "is_new")
        ).filter("is_new")
        bar_columns = [
            timestamp_micros("idx").alias("window_start"),
            col("price").alias("close"),
        ]
        return scored_df.select(
            "symbol", *bar_columns, "log_return", "zscore", "flagged"
        )

    # Records without a symbol must still advance the watermark, so filter them out after aggregation.
    price = when(col("symbol") != "", col("close")).alias("price")
    bars_df = stream_bars(decode_ticks(records), width, lateness)
    closes_df = bars_df.select(
        "symbol", unix_micros("window_start").alias("idx"), price
    ).filter(col("price") > 0)
    return start_with_history(
        closes_df, score_bars, lookback + 1, sink, checkpoint, follow, order_by=("idx",)
    )
