"""Integer arithmetic and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a BIGINT, rounding down for negative values."""
    value = col(value) if isinstance(value, str) else value
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number between 0 and 1."""
    return shiftrightunsigned(xxhash64(*columns), 1) / 2.0**63


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a BIGINT, or return null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite DOUBLE, or return null if invalid.

    A plain cast would also accept `NaN`, `inf`, `1d` and hexadecimal floats.
    """
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
