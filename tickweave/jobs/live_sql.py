"""DuckDB reference queries that define the expected streaming job output once the backlog is processed."""

from tickweave.jobs.inputs_sql import (
    FEED_TRADES_CTE,
    RECORD_TEXT_SELECT,
    TICK_SERIES_CTE,
    TICKS_CTE,
    WATCHLIST_CTE,
    decoded,
    ohlcv_sql,
    time_bars_sql,
)


def finalized_bars_sql(ticks: str, order: str = "offset_no") -> str:
    """Build a query for the bars of `ticks` that end at or before the watermark (latest tick minus 15 seconds)."""
    return f"""
    SELECT * FROM ({time_bars_sql(ticks, order)})
    WHERE epoch_us(window_end) <= (SELECT max(micros) FROM {ticks}) - 15000000
    """


LIVE_OHLCV_BARS = f"WITH {TICKS_CTE} {finalized_bars_sql('ticks')}"

WATCHLIST_FEED_TO_BARS = f"""
WITH {FEED_TRADES_CTE}, {WATCHLIST_CTE},
subscribed AS (SELECT * FROM ({decoded("feed_trades")}) WHERE symbol IN (SELECT symbol FROM watchlist))
{finalized_bars_sql("subscribed", "frame_id, trade_no")}
"""

STREAM_DEDUP_TRADES = f"""
WITH originals AS (
    SELECT min(offset_no) AS offset_no, record_key, record_value, record_ts FROM trade_records GROUP BY ALL
)
SELECT symbol, price, volume, unix_timestamp, ticker, record_ts FROM ({decoded(f"({RECORD_TEXT_SELECT} FROM originals)")})
"""

STREAM_TRADING_SESSIONS = f"""
WITH {TICKS_CTE},
paused AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY symbol ORDER BY micros) > 60000000 AS restarts FROM ticks
),
numbered AS (SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY symbol ORDER BY micros) AS session FROM paused)
SELECT symbol, min(record_ts) AS first_ts, max(record_ts) AS last_ts, count(*) AS ticks, sum(volume) AS volume
FROM numbered GROUP BY symbol, session
HAVING max(micros) <= (SELECT max(micros) FROM ticks) - 75000000
"""

STREAM_LATEST_PRICES = f"""
WITH {TICKS_CTE}
SELECT symbol, last(price ORDER BY micros, offset_no) AS last_price, max(record_ts) AS last_ts,
       last(offset_no ORDER BY micros, offset_no) AS last_offset, max(price) AS high, min(price) AS low,
       count(*) AS ticks, sum(volume) AS volume
FROM ticks WHERE symbol IS NOT NULL AND price > 0 GROUP BY 1
"""

STREAM_COUNT_BARS = f"""
WITH {TICK_SERIES_CTE}
SELECT symbol, idx // 60 AS bar_idx, min(offset_no) AS first_offset, max(offset_no) AS last_offset, {ohlcv_sql("idx")}
FROM series GROUP BY 1, 2 HAVING count(*) = 60
"""

STREAM_JUMP_ALERTS = f"""
WITH {TICKS_CTE}
SELECT offset_no, symbol, record_ts, price, lag(price) OVER (PARTITION BY symbol ORDER BY offset_no) AS previous_price,
       price / previous_price - 1 AS price_change
FROM ticks WHERE symbol <> '' AND price > 0 QUALIFY abs(price_change) > 0.03
"""

LIVE_BAR_ANOMALIES = f"""
WITH returns AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY window_start)) AS log_return
    FROM ({LIVE_OHLCV_BARS}) WHERE symbol <> '' AND close > 0
),
scored AS (
    SELECT *, CASE WHEN count(log_return) OVER past = 60 AND stddev_samp(log_return) OVER past >= 1e-9
                   THEN (log_return - avg(log_return) OVER past) / stddev_samp(log_return) OVER past END AS z
    FROM returns WINDOW past AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, window_start, close, log_return, if(abs(z) < 1e-4, 0, z) AS zscore,
       coalesce(abs(z) > 4, false) AS flagged
FROM scored WHERE log_return IS NOT NULL
"""
