"""Evaluation of detectors against ground truth labels, and baseline statistics from unlabelled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tickweave.operators.labels import with_interval_bounds
from tickweave.operators.quality import QUANTILE_ACCURACY
from tickweave.operators.series import compute_log_returns
from tickweave.plans.intervals import join_covering_intervals, add_coverage_flags

NORMAL = "normal"


def sweep_thresholds(
    scored_df: DataFrame, labels: DataFrame, score: Column, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of `score > threshold` for each threshold.

    All thresholds are evaluated in a single pass. Rows with a null score are excluded.
    """
    scores = scored_df.select("symbol", "idx", score.alias("_score")).filter(
        col("_score").isNotNull()
    )
    is_anomalous = col("_anomalous")

    def build_confusion_matrix(threshold: float) -> Column:
        is_flagged = col("_score") > threshold
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_flagged & is_anomalous).alias("true_pos"),
            count_if(is_flagged & ~is_anomalous).alias("false_pos"),
            count_if(~is_flagged & is_anomalous).alias("false_neg"),
            count_if(~is_flagged & ~is_anomalous).alias("true_neg"),
        )

    true_positives = col("true_pos")
    return (
        add_coverage_flags(scores, with_interval_bounds(labels), _anomalous=lit(True))
        .agg(array(*map(build_confusion_matrix, thresholds)).alias("_matrices"))
        .select(inline("_matrices"))
        .withColumn(
            "precision", try_divide(true_positives, true_positives + col("false_pos"))
        )
        .withColumn(
            "recall", try_divide(true_positives, true_positives + col("false_neg"))
        )
    )


def recall_by_type(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute recall and detection delay per label type.

    A distinct label counts as detected if it covers an alert. The delay is measured to its first alert.
    """
    label_keys = ("symbol", "label_type", "start_idx", "end_idx")
    anomalies = labels.select(*label_keys).distinct()
    matched_alerts = join_covering_intervals(
        alerts.select("symbol", "idx"), with_interval_bounds(anomalies)
    )
    return (
        anomalies.unionByName(matched_alerts, allowMissingColumns=True)
        .groupBy(*label_keys)
        .agg(F.min(col("idx") - col("start_idx")).alias("_delay"))
        .groupBy("label_type")
        .agg(
            count("*").alias("anomalies"),
            count("_delay").alias("detected"),
            (count("_delay") / count("*")).alias("recall"),
            avg("_delay").alias("mean_delay"),
            F.max("_delay").alias("max_delay"),
        )
    )


def with_ground_truth(
    df: DataFrame, labels: DataFrame, class_name: str, label_types: Sequence[str]
) -> DataFrame:
    """Add `truth`: `class_name` within a label of `label_types`, `other` within any other label, else `normal`."""
    is_target_type = col("label_type").isin(list(label_types))
    coverage_df = add_coverage_flags(
        df, with_interval_bounds(labels), _sought=is_target_type, _labelled=lit(True)
    )
    truth = (
        when(col("_sought"), class_name)
        .when(col("_labelled"), "other")
        .otherwise(NORMAL)
    )
    return coverage_df.select(*df.columns, truth.alias("truth"))


def normal_returns(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the log returns outside all labels. `end_idx` is treated as inclusive, as the price reverts there."""
    intervals = labels.select(
        "symbol", col("start_idx").alias("first_idx"), col("end_idx").alias("last_idx")
    )
    returns = compute_log_returns(series.select("symbol", "idx", "price")).drop("price")
    return (
        add_coverage_flags(returns, intervals, _labelled=lit(True))
        .filter(~col("_labelled"))
        .drop("_labelled")
    )


def approx_return_quantiles(returns: DataFrame, tail: float = 0.01) -> DataFrame:
    """Compute the approximate `tail`, median and `1 - tail` quantiles of each symbol's returns."""
    probabilities = {"low_return": tail, "median_return": 0.5, "high_return": 1 - tail}
    summary = returns.groupBy("symbol").agg(
        count("*").alias("normal_returns"),
        percentile_approx(
            "log_return", list(probabilities.values()), QUANTILE_ACCURACY
        ).alias("_quantiles"),
    )
    quantiles = [
        col("_quantiles")[i].alias(name) for i, name in enumerate(probabilities)
    ]
    return summary.select("symbol", "normal_returns", *quantiles)
