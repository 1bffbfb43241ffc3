"""Export injected series and their ground truth to a new output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickweave.anomalies.injection import Injected
from tickweave.anomalies.placement import PlacementResult
from tickweave.operators.labels import number_labels
from tickweave.plans.scratch import run_concurrently, write_and_reload
from tickweave.sources.series_csv import write_series_csv


def write_ground_truth(result: Injected, output_dir: str) -> None:
    """Write the numbered labels to `labels`, in application order, and the rejected specs to `rejected`."""

    def write_labels() -> None:
        labels = number_labels(result.labels, "spec_id", result.label_total)
        labels.sortWithinPartitions("symbol", "spec_id").write.parquet(
            f"{output_dir}/labels"
        )

    run_concurrently(
        result.series.sparkSession,
        write_labels,
        lambda: write_and_reload(result.rejected, f"{output_dir}/rejected"),
    )


def export_training_set(result: Injected, output_dir: str) -> DataFrame:
    """Export the series as CSV to `series`, alongside its ground truth, and return the series."""
    run_concurrently(
        result.series.sparkSession,
        lambda: write_series_csv(result.series, f"{output_dir}/series"),
        lambda: write_ground_truth(result, output_dir),
    )
    return result.series


def export_placement_result(result: PlacementResult, output_dir: str) -> DataFrame:
    """Export the series as CSV to `series` and its labels to `labels`, and return the labels."""
    labels, _ = run_concurrently(
        result.series.sparkSession,
        lambda: write_and_reload(result.labels, f"{output_dir}/labels"),
        lambda: write_series_csv(result.series, f"{output_dir}/series"),
    )
    return labels
