"""UTC timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    try_multiply,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def floor_time(timestamp: Column | str, window_seconds: int | Column) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned window of `window_seconds`."""
    micros = unix_micros(timestamp)
    window_micros = lit(window_seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(micros - pmod(micros, window_micros))


def add_time_steps(
    timestamp: Column | str, num_steps: Column | int, step_seconds: float = 1
) -> Column:
    """Shift `timestamp` by an integer number of steps of `step_seconds` each."""
    step_micros = round(step_seconds * MICROS_PER_SECOND)
    return timestamp_micros(
        unix_micros(timestamp) + lit(num_steps).cast("bigint") * step_micros
    )


def is_epoch_within_tolerance(
    epoch_millis: Column, timestamp: Column | str, tolerance_seconds: int
) -> Column:
    """Check whether the untrusted `epoch_millis` is within `tolerance_seconds` of `timestamp`. Never returns null."""
    micros = unix_micros(timestamp)
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    is_in_range = try_multiply(epoch_millis, lit(1000)).between(
        micros - tolerance_micros, micros + tolerance_micros
    )
    return coalesce(is_in_range, lit(False))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` as ISO 8601 in UTC without a zone suffix, omitting fractional seconds when zero."""
    micros = unix_micros(timestamp)
    utc_ntz = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    return when(
        micros % MICROS_PER_SECOND == 0, date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
