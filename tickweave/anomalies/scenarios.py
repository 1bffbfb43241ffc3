"""Anomaly scenarios that apply uniformly to every symbol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tickweave.anomalies.shapes import SHAPES
from tickweave.functions.numbers import floor_div
from tickweave.operators.series import compute_day_ranges, compute_series_lengths


class Anomaly:
    """One scenario entry: an anomaly kind, a position and any parameter overrides."""

    def __init__(self, kind: str, pos: int, **parameters: float) -> None:
        if kind in SHAPES and (
            unknown := parameters.keys() - SHAPES[kind].defaults.keys()
        ):
            raise TypeError(f"{kind} has no parameter {', '.join(sorted(unknown))}.")
        self.kind = kind
        self.pos = pos
        self.parameters = parameters


# The standard scenario: two anomalies of each kind for ten days of one-second rows, in application order.
STANDARD_SCENARIO = (
    Anomaly("flash_crash", 15, duration=30, drop_pct=0.30),
    Anomaly("flash_crash", 30, duration=60, drop_pct=0.55, recover_by=0.90),
    Anomaly("flash_spike", 1520, duration=10, spike_pct=0.20),
    Anomaly("flash_spike", 6942, duration=15, spike_pct=0.50, recover_by=0.60),
    Anomaly("gap", 69000, pct=0.10),
    Anomaly("gap", 12457, pct=-0.15),
    Anomaly("liquidity_halt", 142578, duration=15),
    Anomaly("liquidity_halt", 53, duration=45),
    Anomaly("momentum_ignition", 15000, duration=15, magnitude=0.08),
    Anomaly("momentum_ignition", 20000, duration=40, magnitude=0.12, reversal_fac=0.50),
    Anomaly("spoofing_oscillation", 100, duration=12, amplitude_pct=0.03),
    Anomaly("spoofing_oscillation", 23450, duration=30, amplitude_pct=0.07, vol_mult=8),
    Anomaly("fat_finger", 5690, pct=0.05),
    Anomaly("fat_finger", 45203, pct=0.25),
    Anomaly("closing_imbalance", 25130, duration=15, magnitude=0.04),
    Anomaly("closing_imbalance", 30000, duration=30, magnitude=0.09, vol_mult=10),
)


def build_scenario_specs(series: DataFrame, scenario: Sequence[Anomaly]) -> DataFrame:
    """Build specs that apply the same scenario to every symbol in the series."""
    parameter_names = list(
        dict.fromkeys(name for anomaly in scenario for name in anomaly.parameters)
    )
    spec_structs = [
        struct(
            lit(spec_id).cast("bigint").alias("spec_id"),
            lit(anomaly.kind).alias("kind"),
            lit(anomaly.pos).cast("bigint").alias("pos"),
            *[
                lit(anomaly.parameters.get(name)).cast("double").alias(name)
                for name in parameter_names
            ],
        )
        for spec_id, anomaly in enumerate(scenario)
    ]
    return compute_series_lengths(series).select("*", inline(array(*spec_structs)))


def build_day_end_specs(series: DataFrame) -> DataFrame:
    """Build specs for a closing imbalance leading up to the last row of every `day_no`."""
    return compute_day_ranges(series).select(
        "symbol",
        col("day_end").alias("spec_id"),
        lit("closing_imbalance").alias("kind"),
        col("day_end").alias("pos"),
    )


def build_midpoint_specs(series: DataFrame, kind: str, min_rows: int = 1) -> DataFrame:
    """Build specs for one anomaly at the midpoint of every series with at least `min_rows` rows."""
    eligible_symbols = compute_series_lengths(series).filter(
        col("series_rows") >= min_rows
    )
    return eligible_symbols.withColumns(
        {
            "spec_id": lit(0).cast("bigint"),
            "kind": lit(kind),
            "pos": floor_div("series_rows", 2),
        }
    )
