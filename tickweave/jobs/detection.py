"""Jobs that run the rule-based detectors on historical series and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.detection import evaluation, incidents, patterns, statistics
from tickweave.jobs.inputs import load_ground_truth, history
from tickweave.plans.scratch import new_scratch_path, write_and_reload

ZSCORE_THRESHOLDS = (2, 3, 4, 6, 8, 12)


def return_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each return's z-score over the preceding minute and flag those beyond four standard deviations."""
    return statistics.score_returns(history(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volumes of at least four times, or at most one eighth of, the preceding minute's median."""
    return statistics.unusual_volumes(history(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWMA volatility and flag absolute returns above four times the previous estimate."""
    return statistics.compute_ewma_volatility(history(spark, data_dir))


def detect_gaps_and_fat_fingers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated price jumps above 3% and classify them as persistent gaps or fat-finger trades."""
    return patterns.find_jumps(history(spark, data_dir))


def detect_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of ten or more rows with an unchanged price."""
    return patterns.find_halts(history(spark, data_dir))


def detect_oscillations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of six or more alternating price moves above 1%, a pattern typical of spoofing."""
    return patterns.find_oscillations(history(spark, data_dir))


def detect_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of six or more same-direction price moves above 0.1%, typical of run-ups and closing ramps."""
    return patterns.find_ramps(history(spark, data_dir))


def detect_flash_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the troughs and peaks of price moves above 10% that quickly retrace by more than half."""
    return patterns.find_flash_moves(history(spark, data_dir))


def anomaly_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge pattern and volume detections into incidents and write them to `incidents` with their matching labels."""
    incidents_df = incidents.find_incidents(
        history(spark, data_dir), load_ground_truth(spark, data_dir)
    )
    return write_and_reload(
        incidents_df, f"{output or new_scratch_path(spark, 'incidents')}/incidents"
    )


def detector_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision and recall of the z-score detector across thresholds."""
    scored_df = return_zscores(spark, data_dir)
    return evaluation.sweep_thresholds(
        scored_df,
        load_ground_truth(spark, data_dir),
        F.abs("zscore"),
        ZSCORE_THRESHOLDS,
    )


def detection_by_anomaly_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score detector's recall and detection delay for each anomaly type."""
    alerts_df = return_zscores(spark, data_dir).filter("flagged")
    return evaluation.recall_by_type(alerts_df, load_ground_truth(spark, data_dir))


def approx_return_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles that bound 98% of each symbol's non-anomalous returns, for use as alert thresholds."""
    returns_df = evaluation.normal_returns(
        history(spark, data_dir), load_ground_truth(spark, data_dir)
    )
    return evaluation.approx_return_quantiles(returns_df)
