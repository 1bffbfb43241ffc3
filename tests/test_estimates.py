"""Tests that the approximate jobs stay within tolerance of exact counts and quantiles."""

from __future__ import annotations

import numpy as np

from tests.support import run_duckdb_query, collect_tuples
from tickweave.jobs import detection, ingestion
from tickweave.jobs.detection_sql import NORMAL_RETURNS
from tickweave.jobs.inputs_sql import TICKS_CTE


def assert_quantile(values, quantile, estimate):
    ranks = 1 + np.flatnonzero(
        np.isclose(np.sort(values), estimate, rtol=1e-12, atol=0)
    )
    assert np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1


def test_approx_ingest_lag_is_within_tolerance(spark, large_dir):
    sql = f"""
    WITH {TICKS_CTE} SELECT symbol, list(micros // 1000 - unix_timestamp) FROM ticks
    WHERE symbol IS NOT NULL AND unix_timestamp >= 0 GROUP BY 1
    """
    lags = dict(collect_tuples(run_duckdb_query(large_dir, sql)))
    result = collect_tuples(ingestion.approx_ingest_lag(spark, large_dir))
    assert sorted(row[0] for row in result) == sorted(lags)
    for symbol, tick_count, *estimates, max_lag in result:
        assert (tick_count, max_lag) == (len(lags[symbol]), max(lags[symbol]))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert_quantile(lags[symbol], quantile, estimate)


def test_approx_return_thresholds_are_within_tolerance(spark, large_dir):
    returns = dict(
        collect_tuples(
            run_duckdb_query(
                large_dir,
                f"SELECT symbol, list(log_return) FROM ({NORMAL_RETURNS}) GROUP BY 1",
            )
        )
    )
    result = collect_tuples(detection.approx_return_thresholds(spark, large_dir))
    assert sorted(row[0] for row in result) == sorted(returns)
    for symbol, count, *estimates in result:
        assert count == len(returns[symbol])
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert_quantile(returns[symbol], quantile, estimate)


def test_approx_distinct_trades_are_within_tolerance(spark, large_dir):
    sql = f"""
    WITH {TICKS_CTE}
    SELECT date_trunc('hour', record_ts) AS hour_start, count(*), count(DISTINCT symbol),
           count(DISTINCT (symbol, price, volume, unix_timestamp))
    FROM ticks WHERE COLUMNS(['symbol', 'price', 'volume', 'unix_timestamp']) IS NOT NULL GROUP BY ROLLUP (hour_start)
    """
    exact_counts = {
        hour: counts
        for hour, *counts in collect_tuples(run_duckdb_query(large_dir, sql))
    }
    result = collect_tuples(ingestion.approx_distinct_trades(spark, large_dir))
    assert len(result) == len(exact_counts)
    for hour, tick_count, *estimates in result:
        assert tick_count == exact_counts[hour][0]
        assert all(
            abs(estimate - exact) <= max(2, 0.05 * exact)
            for estimate, exact in zip(estimates, exact_counts[hour][1:])
        )
