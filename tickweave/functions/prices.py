"""Trading calendar constants and per-row price arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

# A series has one row per second, 390 one-minute bars per day and 252 trading days per year.
ROWS_PER_BAR = 60
BARS_PER_DAY = 390
DAYS_PER_YEAR = 252
ROWS_PER_DAY = ROWS_PER_BAR * BARS_PER_DAY
YEARS_PER_ROW = 1 / (DAYS_PER_YEAR * ROWS_PER_DAY)


def log_return(
    shock: Column, mu: float, sigma: float, dt: float = YEARS_PER_ROW
) -> Column:
    """Compute the log return of a geometric Brownian motion over `dt` years, given a standardised shock.

    `mu` is the annualised drift and `sigma` the annualised volatility.
    """
    return (mu - sigma**2 / 2) * dt + sigma * math.sqrt(dt) * shock


def linspace_value(
    start: Column | float, stop: Column | float, index: Column, num_points: Column
) -> Column:
    """Return the value at zero-based `index` of `num_points` evenly spaced values from `start` to `stop`, inclusive."""
    return start + (stop - start) * (index / greatest(num_points - 1, lit(1)))
