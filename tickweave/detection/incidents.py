"""Merging of overlapping or adjacent findings from multiple detectors into incidents."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from tickweave.detection import patterns, statistics
from tickweave.operators.labels import with_interval_bounds, add_tick_label_types
from tickweave.plans.intervals import (
    join_covering_intervals,
    group_overlapping_intervals,
)
from tickweave.plans.scratch import materialize

Detector = Callable[[DataFrame], DataFrame]

# Each detector is keyed by the name of its standalone job.
DETECTORS: Mapping[str, Detector] = {
    "detect_flash_moves": patterns.find_flash_moves,
    "detect_gaps_and_fat_fingers": patterns.find_jumps,
    "detect_halts": patterns.find_halts,
    "detect_oscillations": patterns.find_oscillations,
    "detect_ramps": patterns.find_ramps,
    "volume_anomalies": statistics.unusual_volumes,
}


def find_incidents(
    series: DataFrame,
    labels: DataFrame | None = None,
    detectors: Mapping[str, Detector] = DETECTORS,
) -> DataFrame:
    """Return one row per incident with its interval, `findings` count, `detectors` and `label_types`.

    Each detector must return `symbol` with either `start_idx` and `end_idx`, or a single `idx`. `label_types`
    lists the types of the labels that overlap the incident; an empty list indicates a false positive.
    """
    findings = [
        _normalize_findings(detector(series), name)
        for name, detector in detectors.items()
    ]
    incidents = (
        group_overlapping_intervals(
            materialize(reduce(DataFrame.union, findings)),
            "start_idx",
            "end_idx",
            "detector",
        )
        .groupBy("symbol", col("group_start").alias("start_idx"))
        .agg(
            F.max("end_idx").alias("end_idx"),
            count("*").alias("findings"),
            sort_array(collect_set("detector")).alias("detectors"),
        )
    )
    if labels is None:
        return incidents.withColumn("label_types", array().cast("array<string>"))
    return _with_label_types(materialize(incidents), labels)


def _normalize_findings(findings: DataFrame, detector_name: str) -> DataFrame:
    if "idx" in findings.columns:
        findings = findings.withColumns(
            {"start_idx": col("idx"), "end_idx": col("idx") + 1}
        )
    return findings.select(
        "symbol", "start_idx", "end_idx", lit(detector_name).alias("detector")
    )


def _with_label_types(incidents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the types of the labels that overlap each incident.

    Two intervals overlap if and only if one contains the start of the other.
    """
    start_types = add_tick_label_types(
        incidents.withColumn("idx", col("start_idx")), labels
    )
    label_starts = labels.select(
        "symbol", col("start_idx").alias("idx"), "label_type"
    ).distinct()
    inner_types = (
        join_covering_intervals(
            label_starts,
            with_interval_bounds(incidents.select("symbol", "start_idx", "end_idx")),
        )
        .groupBy("symbol", "start_idx")
        .agg(collect_set("label_type").alias("_inside"))
    )
    all_types = sort_array(array_union("label_types", coalesce("_inside", array())))
    return start_types.join(inner_types, ["symbol", "start_idx"], "left").select(
        *incidents.columns, all_types.alias("label_types")
    )
