"""DuckDB reference queries for the batch bar jobs."""

from tickweave.jobs.inputs_sql import (
    TICKS_CTE,
    floor_micros_sql,
    ohlcv_sql,
    time_bars_sql,
)

BARS_CTE = (
    f"{TICKS_CTE}, bars AS ({time_bars_sql('ticks', extra=', count(*) AS ticks')})"
)

BACKFILL_OHLCV_BARS = f"WITH {BARS_CTE} SELECT * FROM bars"

TRADE_TIME_BARS = f"""
WITH {TICKS_CTE},
timed AS (SELECT * FROM ticks WHERE abs(unix_timestamp::HUGEINT * 1000 - micros) <= 86400000000)
{time_bars_sql("timed", "unix_timestamp, offset_no", ", count(*) AS ticks", "(unix_timestamp * 1000)")}
"""

BAR_ROLLUPS = f"""
WITH {BARS_CTE},
copies AS (SELECT *, epoch_us(window_start) AS micros, unnest([60, 300, 3600]) AS width_seconds FROM bars)
SELECT symbol, width_seconds, make_timestamp({floor_micros_sql("width_seconds")}) AS window_start,
       first(open ORDER BY micros) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY micros) AS close, sum(volume) AS volume,
       sum(ticks)::BIGINT AS ticks, count(*) AS bars
FROM copies GROUP BY 1, 2, 3
"""

CONTINUOUS_MINUTE_BARS = f"""
WITH {TICKS_CTE},
traded AS (
    SELECT symbol, micros // 60000000 AS minute_no, {ohlcv_sql("micros, offset_no")}, count(*) AS ticks
    FROM ticks WHERE symbol IS NOT NULL AND price > 0 GROUP BY 1, 2
),
calendar AS (SELECT symbol, unnest(range(min(minute_no), max(minute_no) + 1)) AS minute_no FROM traded GROUP BY 1),
filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER so_far AS known, row_number() OVER so_far - 1 AS idx
    FROM calendar LEFT JOIN traded USING (symbol, minute_no)
    WINDOW so_far AS (PARTITION BY symbol ORDER BY minute_no)
)
SELECT symbol, make_timestamp(minute_no * 60000000) AS minute_start, idx, coalesce(open, known) AS open,
       coalesce(high, known) AS high, coalesce(low, known) AS low, known AS close,
       coalesce(volume, 0) AS volume, coalesce(ticks, 0) AS ticks
FROM filled
"""

MINUTE_VWAP = f"""
WITH {TICKS_CTE},
minutes AS (
    SELECT symbol, date_trunc('minute', record_ts) AS minute_start,
           sum(volume) AS volume, sum(price * volume) AS turnover
    FROM ticks WHERE symbol IS NOT NULL AND price > 0 AND volume > 0 GROUP BY 1, 2
)
SELECT *, turnover / volume AS vwap, sum(turnover) OVER today / sum(volume) OVER today AS day_vwap
FROM minutes WINDOW today AS (PARTITION BY symbol, minute_start::DATE ORDER BY minute_start)
"""

BAR_VOLATILITY = f"""
WITH {BARS_CTE},
steps AS (
    SELECT symbol, date_trunc('hour', window_start) AS hour_start,
           ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY window_start)) AS log_return,
           1 - close / max(close) OVER (PARTITION BY symbol, hour_start ORDER BY window_start) AS drawdown
    FROM bars WHERE symbol IS NOT NULL AND close > 0
)
SELECT symbol, hour_start, count(*) AS bars, sqrt(sum(log_return ** 2)) AS realised_vol,
       max(drawdown) AS max_drawdown
FROM steps GROUP BY 1, 2
"""

HOURLY_TOP_MOVERS = f"""
WITH {TICKS_CTE},
moves AS (
    SELECT date_trunc('hour', record_ts) AS hour_start, symbol, {ohlcv_sql("micros, offset_no")}
    FROM ticks WHERE symbol <> '' AND price > 0 GROUP BY 1, 2
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY abs(close / open - 1) DESC, symbol))::INT AS place,
       symbol, open, close, close / open - 1 AS price_change
FROM moves QUALIFY place <= 10
"""
