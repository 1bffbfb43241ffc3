"""Select well-spaced anomaly positions from recorded candidates or random samples."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickweave.anomalies.injection import apply_resolved_specs
from tickweave.anomalies.outline import SeriesDayIndex
from tickweave.anomalies.shapes import SHAPES
from tickweave.anomalies.specs import STATUS_OK, with_spec_status, resolve_specs
from tickweave.operators.labels import sort_labels
from tickweave.plans.ordering import top_n_per_key
from tickweave.plans.scratch import materialize_with_metrics
from tickweave.session import get_shuffle_partitions

# Each requested anomaly gets 30 attempts. Start positions exclude the first 20 and last 60 rows of a series.
ATTEMPTS_PER_ANOMALY = 30
START_MARGIN_ROWS = 20
END_MARGIN_ROWS = 60

DEFAULT_COUNT = 8
DEFAULT_MIN_GAP = 30
DEFAULT_SEED = 42

CLOSING_KIND = "closing_imbalance"
SERIES_KEY = ("symbol", "series_rows")
PLACEMENT_COLUMNS = (
    "attempt_no",
    "kind",
    "drawn_start",
    "label_type",
    "start_idx",
    "end_idx",
)
SPEC_COLUMNS = (
    "pos",
    "series_rows",
    "spec",
    "status",
    "price_stop",
    "volume_stop",
    "volume_factor",
    "level",
)


class PlacementResult(NamedTuple):
    """Series with placed anomalies, and their labels sorted by symbol and start."""

    series: DataFrame
    labels: DataFrame


def attempts_from_candidates(
    day_index: SeriesDayIndex, candidates: DataFrame, count: int = DEFAULT_COUNT
) -> DataFrame:
    """Convert each symbol's candidates to attempts in `candidate_id` order, up to the attempt limit."""
    attempts = top_n_per_key(
        candidates, "candidate_id", ATTEMPTS_PER_ANOMALY * count, "attempt_no"
    )
    return _repartition_by_series(
        attempts.withColumnRenamed("start_idx", "drawn_start").join(
            day_index.lengths(), "symbol"
        )
    )


def generate_random_attempts(
    day_index: SeriesDayIndex,
    count: int = DEFAULT_COUNT,
    kinds: Sequence[str] = tuple(SHAPES),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample anomaly kinds and start positions uniformly for every series that is long enough.

    Samples are hashes of the seed, symbol and attempt number, so they are deterministic regardless of
    partitioning and task retries.
    """
    if not kinds or set(kinds) - SHAPES.keys():
        raise ValueError(f"Choose kinds from {', '.join(SHAPES)}; got {list(kinds)}.")

    def sample_index(salt: str, num_choices: Column) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), "symbol", "attempt_no"), num_choices)

    usable_row_count = col("series_rows") - (START_MARGIN_ROWS + END_MARGIN_ROWS)
    attempt_numbers = array_remove(
        sequence(lit(0), lit(ATTEMPTS_PER_ANOMALY * max(count, 0))), 0
    )
    sampled_columns = {
        "kind": get(
            lit(list(kinds)), sample_index("kind", lit(len(kinds))).cast("int")
        ),
        "drawn_start": START_MARGIN_ROWS
        + sample_index("start", greatest(usable_row_count, lit(1))),
    }
    symbols = _repartition_by_series(day_index.lengths().filter(usable_row_count > 0))
    return symbols.withColumn("attempt_no", explode(attempt_numbers)).withColumns(
        sampled_columns
    )


def place(
    day_index: SeriesDayIndex,
    attempts: DataFrame,
    count: int = DEFAULT_COUNT,
    min_gap: int = DEFAULT_MIN_GAP,
) -> DataFrame:
    """Greedily accept up to `count` attempts per symbol, in order, and return them as resolved specs with labels.

    An attempt is rejected if its start overlaps an accepted label when both are padded by `min_gap`. A
    closing imbalance moves to the end of the `day_no` containing its start. Only the sampled start is
    checked, so labels can still overlap. Selection is sequential, but it iterates only over each
    symbol's bounded list of attempts, never over the series rows.
    """
    in_range = col("drawn_start").between(
        START_MARGIN_ROWS, col("series_rows") - END_MARGIN_ROWS - 1
    )
    valid_attempts = attempts.filter(col("kind").isin(list(SHAPES)) & in_range)
    attempts_with_day_end = day_index.with_day_end(
        valid_attempts, when(col("kind") == CLOSING_KIND, col("drawn_start"))
    )
    specs = attempts_with_day_end.withColumn(
        "pos", coalesce("day_end", "drawn_start")
    ).drop("day_end")
    resolved_specs = resolve_specs(with_spec_status(day_index.series, specs))
    passthrough_columns = [
        name
        for name in resolved_specs.columns
        if name not in (*SERIES_KEY, *PLACEMENT_COLUMNS)
    ]
    sorted_attempts = col("_queue")

    def accept_if_eligible(accepted: Column, attempt: Column) -> Column:
        start = attempt["drawn_start"]
        padding = 2 * min_gap
        is_too_close = exists(
            accepted,
            lambda label: (label["start_idx"] - padding < start)
            & (start < label["end_idx"] + padding),
        )
        is_rejected = (size(accepted) >= count) | (lit(min_gap > 0) & is_too_close)
        return when(is_rejected, accepted).otherwise(array_append(accepted, attempt))

    return (
        resolved_specs.groupBy(*SERIES_KEY)
        .agg(
            sort_array(
                collect_list(struct(*PLACEMENT_COLUMNS, *passthrough_columns))
            ).alias("_queue")
        )
        .select(
            *SERIES_KEY,
            inline(
                aggregate(
                    sorted_attempts, F.slice(sorted_attempts, 1, 0), accept_if_eligible
                )
            ),
        )
    )


def inject_placements(series: DataFrame, placements: DataFrame) -> PlacementResult:
    """Apply the result of `place` in attempt order, with default parameters."""
    is_valid = col("status") == STATUS_OK
    placements, valid_count = materialize_with_metrics(placements, count_if(is_valid))
    injected = apply_resolved_specs(
        series,
        placements.filter(is_valid).withColumnRenamed("attempt_no", "spec_id"),
        valid_count,
    )
    return PlacementResult(
        injected, sort_labels(placements.drop(*SPEC_COLUMNS), "attempt_no")
    )


def inject_random(
    series: DataFrame,
    count: int = DEFAULT_COUNT,
    kinds: Sequence[str] = tuple(SHAPES),
    min_gap: int = DEFAULT_MIN_GAP,
    seed: int = DEFAULT_SEED,
) -> PlacementResult:
    """Inject up to `count` random anomalies into each series."""
    day_index = SeriesDayIndex(series)
    return inject_placements(
        series,
        place(
            day_index,
            generate_random_attempts(day_index, count, kinds, seed),
            count,
            min_gap,
        ),
    )


def _repartition_by_series(df: DataFrame) -> DataFrame:
    """Repartition by the grouping key of `place` to use all tasks, since attempts are small but compute-heavy."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *SERIES_KEY)
