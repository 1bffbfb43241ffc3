"""A seasonal autoregression of returns with volume as an outside input, fitted per symbol.

Least squares needs only the means and covariances of the inputs. Those are ordinary aggregates,
so a symbol of any length is reduced to one small system of equations before Python sees it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    lag,
    lit,
    log1p,
    pandas_udf,
    sqrt,
)

from tickweave.models.training import as_matrix
from tickweave.operators.series import log_return_over, filter_positive_prices
from tickweave.plans.lookups import join_skew_aware
from tickweave.plans.ordering import BlockOrdering

INPUTS = ("previous_return", "seasonal_return", "log_volume")
MIN_RESIDUAL = 1e-9


def build_regression_features(series: DataFrame, season: int = 60) -> DataFrame:
    """The rows with a volume of 0 or more and `season` earlier returns, with the model's inputs."""

    def lags(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn("log_return", log_return_over(window)).withColumns(
            {
                "previous_price": lag("price").over(window),
                "previous_return": lag("log_return").over(window),
                "seasonal_return": lag("log_return", season).over(window),
            }
        )

    priced = filter_positive_prices(series).select("symbol", "idx", "price", "volume")
    return (
        BlockOrdering(priced)
        .sliding(priced, lags, before=season + 1)
        .filter(col("seasonal_return").isNotNull() & (col("volume") >= 0))
        .withColumn("log_volume", log1p("volume"))
        .select("symbol", "idx", "previous_price", "log_return", *INPUTS)
    )


def fit_coefficients(rows: DataFrame, min_rows: int = 100) -> DataFrame:
    """An `intercept` and a `<input>_weight` per input, for each symbol with at least `min_rows` rows."""
    variables = (*INPUTS, "log_return")
    moments = rows.groupBy("symbol").agg(
        count("*").alias("rows"),
        array(*map(avg, variables)).alias("_means"),
        array(
            *[covar_pop(*sorted((one, other))) for one in INPUTS for other in variables]
        ).alias("_covariances"),
    )
    solve = pandas_udf(_solve_least_squares, "array<double>")
    solved = moments.filter(col("rows") >= min_rows).withColumn(
        "_weights", solve("_covariances", "_means")
    )
    means = col("_means")
    weights = col("_weights")
    intercept = means[len(INPUTS)] - sum(
        weights[at] * means[at] for at in range(len(INPUTS))
    )
    named = [weights[at].alias(f"{name}_weight") for at, name in enumerate(INPUTS)]
    return solved.select("symbol", "rows", intercept.alias("intercept"), *named)


def forecast(
    rows: DataFrame, coefficients: DataFrame, threshold: float = 4
) -> DataFrame:
    """One-step price forecasts from stored coefficients.

    An error beyond `threshold` times the symbol's root mean square error is `flagged`.
    """
    fitted = col("intercept") + sum(
        col(f"{name}_weight") * col(name) for name in INPUTS
    )
    residual = col("log_return") - fitted
    modelled = join_skew_aware(rows, coefficients, "idx", how="inner", is_cheap=True)
    errors = modelled.groupBy("symbol").agg(sqrt(avg(residual**2)).alias("residual_sd"))
    flagged = F.abs(residual) > greatest(
        threshold * col("residual_sd"), lit(MIN_RESIDUAL)
    )
    return join_skew_aware(
        rows, coefficients.join(errors, "symbol"), "idx", how="inner"
    ).select(
        "symbol",
        "idx",
        (col("previous_price") * exp(fitted)).alias("forecast_price"),
        "residual_sd",
        flagged.alias("flagged"),
    )


def _solve_least_squares(covariances: pd.Series, means: pd.Series) -> pd.Series:
    """Least-squares weights by pseudo-inverse, so that constant or redundant inputs do no harm."""
    size = len(INPUTS)
    system = as_matrix(covariances).reshape(-1, size, size + 1)
    between_inputs = system[:, :, :size]
    with_target = system[:, :, size]
    deviation = np.sqrt(np.diagonal(between_inputs, axis1=1, axis2=2))
    varies = deviation > 1e-12 * np.abs(as_matrix(means)[:, :size])
    scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=varies)
    inverse = np.linalg.pinv(
        between_inputs * scale[:, :, None] * scale[:, None, :],
        rcond=1e-12,
        hermitian=True,
    )
    return pd.Series(
        list(np.einsum("sij,sj->si", inverse, with_target * scale) * scale)
    )
