"""Jobs that join the training series with their anomaly labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.anomalies.placement import DEFAULT_MIN_GAP
from tickweave.jobs.inputs import load_ground_truth, history
from tickweave.operators import labels
from tickweave.operators.bars import OHLCV, row_bars
from tickweave.operators.charts import downsample_for_chart
from tickweave.sources.tables import read_table


def label_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each training row with every label that covers it; normal rows get nulls."""
    return labels.join_ticks_with_labels(
        history(spark, data_dir), load_ground_truth(spark, data_dir)
    )


def label_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each complete 60-row bar with every label that overlaps it; normal bars get nulls."""
    bars = row_bars(history(spark, data_dir)).select("symbol", "bar_idx", *OHLCV)
    return labels.join_bars_with_labels(bars, load_ground_truth(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows and mean volume per series for each anomaly type and for normal rows."""
    return labels.compute_label_coverage(
        history(spark, data_dir), load_ground_truth(spark, data_dir)
    )


def chart_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each training series to at most 500 bars with their anomaly types, for plotting."""
    return downsample_for_chart(
        history(spark, data_dir), load_ground_truth(spark, data_dir)
    )


def exclude_near_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out candidate start positions within the minimum gap of an existing label."""
    candidates = read_table(spark, data_dir, "candidate_starts")
    return labels.filter_by_label_gap(
        candidates, load_ground_truth(spark, data_dir), DEFAULT_MIN_GAP
    )
