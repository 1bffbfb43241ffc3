"""DuckDB reference queries that define the expected results of the series jobs."""

from tickweave.jobs.inputs_sql import SERIES_CTE, TICK_SERIES_CTE, ohlcv_sql

PRICE_PATHS_CTE = """
paths AS (
    SELECT symbol, row_number() OVER so_far - 1 AS idx, log_return, 150 * exp(sum(log_return) OVER so_far) AS price
    FROM (
        SELECT *, (0.08 - 0.35 ** 2 / 2) * dt + 0.35 * sqrt(dt) * shock AS log_return
        FROM (SELECT *, 1 / (252 * 390 * 60) AS dt FROM return_shocks WHERE shock IS NOT NULL)
    )
    WINDOW so_far AS (PARTITION BY symbol ORDER BY shock_id)
)"""

EXPECTED_VOLUME = """
5000 * (0.4 + 0.6 * coalesce(abs(log_return) / nullif(avg(abs(log_return)) OVER (PARTITION BY symbol), 0), 1))
"""

INDEX_TICKS = f"""
WITH {TICK_SERIES_CTE}
SELECT symbol, idx, idx // 23400 AS day_no, offset_no, record_ts, price, volume FROM series
"""

COUNT_BARS = f"""
WITH {SERIES_CTE}
SELECT symbol, idx // 60 AS bar_idx, min(idx) AS first_idx, max(idx) AS last_idx,
       min(idx) // 23400 AS bar_day, {ohlcv_sql("idx")}
FROM series GROUP BY 1, 2 HAVING count(*) = 60
"""

DAILY_BARS = f"""
SELECT *, open / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY day_no), 0) - 1 AS overnight_gap
FROM (
    SELECT symbol, day_no, {ohlcv_sql("row_id")}, count(*) AS ticks
    FROM price_series WHERE price IS NOT NULL GROUP BY 1, 2
)
"""

DAY_ENDS = f"""
WITH {SERIES_CTE}
SELECT symbol, day_no, min(idx) AS day_start, max(idx) AS day_end, count(*) AS ticks FROM series GROUP BY 1, 2
"""

REBASE_PRICES = f"""
WITH {SERIES_CTE},
anchors AS (SELECT symbol, price AS anchor FROM series WHERE idx = 60)
SELECT symbol, idx, CASE WHEN idx >= 60 AND anchor <> 0 THEN price * (150 / anchor) ELSE price END AS price, volume
FROM series LEFT JOIN anchors USING (symbol)
"""

COMPOUND_RETURNS = f"WITH {PRICE_PATHS_CTE} SELECT * FROM paths"

ACTIVITY_VOLUME = f"""
SELECT row_id, symbol, log_return, {EXPECTED_VOLUME} AS expected_volume
FROM (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY row_id)) AS log_return
    FROM price_series WHERE price > 0
)
WHERE log_return IS NOT NULL
"""

SHOCKS_TO_MINUTE_BARS = f"""
WITH {PRICE_PATHS_CTE}
SELECT symbol, idx // 60 AS bar_idx, min(idx) // 23400 AS bar_day, {ohlcv_sql("idx")}
FROM (SELECT *, {EXPECTED_VOLUME} AS volume FROM paths)
GROUP BY 1, 2 HAVING count(*) = 60
"""
