"""DuckDB reference queries for the ingestion jobs."""

from tickweave.jobs.inputs_sql import (
    FEED_TRADES_CTE,
    RECORD_TEXT_SELECT,
    TICKS_CTE,
    WATCHLIST_CTE,
    decoded,
    floor_micros_sql,
)

TICK_COLUMNS = "offset_no, symbol, price, volume, unix_timestamp, ticker, record_ts"

DECODE_TRADE_RECORDS = f"WITH {TICKS_CTE} SELECT {TICK_COLUMNS} FROM ticks"

PARSE_WATCHLIST = f"WITH {WATCHLIST_CTE} SELECT * FROM watchlist"

WATCHLIST_TICKS = f"""
WITH {TICKS_CTE}, {WATCHLIST_CTE}
SELECT {TICK_COLUMNS} FROM ticks WHERE symbol IN (SELECT symbol FROM watchlist)
"""

WATCHLIST_COVERAGE = f"""
WITH {TICKS_CTE}, {WATCHLIST_CTE},
listed AS (SELECT symbol, count(*) AS lines FROM watchlist GROUP BY 1),
traded AS (SELECT symbol, count(*) AS trades, max(record_ts) AS last_ts FROM ticks GROUP BY 1)
SELECT symbol, coalesce(lines, 0) AS listings, coalesce(trades, 0) AS ticks, last_ts,
       CASE WHEN trades IS NULL THEN 'silent' WHEN lines IS NULL THEN 'unlisted' ELSE 'active' END AS status
FROM listed FULL JOIN traded USING (symbol)
WHERE symbol IS NOT NULL
"""

AUDIT_FEED_FRAMES = f"""
WITH {FEED_TRADES_CTE},
sizes AS (SELECT frame_id, count(*) AS size FROM feed_trades GROUP BY 1)
SELECT make_timestamp({floor_micros_sql(3600)}) AS hour_start, status, count(*) AS frames,
       coalesce(sum(size), 0)::BIGINT AS trades, coalesce(max(size), 0) AS max_trades
FROM frames LEFT JOIN sizes USING (frame_id)
GROUP BY 1, 2
"""

VALIDATE_TICKS = f"""
WITH {TICKS_CTE}
SELECT offset_no, symbol,
       CASE WHEN body IS NULL THEN 'bad_payload'
            WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
            WHEN ticker IS DISTINCT FROM symbol THEN 'symbol_mismatch'
            WHEN coalesce(price, 0) <= 0 THEN 'bad_price'
            WHEN coalesce(volume, -1) < 0 THEN 'bad_volume'
            WHEN unix_timestamp IS NULL OR abs(unix_timestamp::HUGEINT * 1000 - micros) > 86400000000
                THEN 'bad_time'
            ELSE 'ok' END AS status
FROM ticks
"""

RECONCILE_FEED_WITH_TOPIC = f"""
WITH {TICKS_CTE}, {FEED_TRADES_CTE},
fed AS (SELECT symbol, price, volume, unix_timestamp, count(*) AS n FROM ({decoded("feed_trades")}) GROUP BY ALL),
sent AS (SELECT symbol, price, volume, unix_timestamp, count(*) AS n FROM ticks GROUP BY ALL),
paired AS (
    SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.n, 0) AS f, coalesce(b.n, 0) AS k
    FROM fed a FULL JOIN sent b
      ON a.symbol IS NOT DISTINCT FROM b.symbol AND a.price IS NOT DISTINCT FROM b.price
     AND a.volume IS NOT DISTINCT FROM b.volume AND a.unix_timestamp IS NOT DISTINCT FROM b.unix_timestamp
)
SELECT symbol, sum(f)::BIGINT AS feed_trades, sum(k)::BIGINT AS topic_records,
       sum(least(f, k))::BIGINT AS matched, sum(greatest(f - k, 0))::BIGINT AS lost,
       sum(greatest(k - f, 0))::BIGINT AS surplus
FROM paired GROUP BY 1
"""

LATE_TICK_AUDIT = f"""
WITH arrivals AS (
    SELECT *, max(micros) OVER (ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM ({RECORD_TEXT_SELECT} FROM trade_records)
)
SELECT offset_no, symbol, make_timestamp(micros) AS record_ts, make_timestamp(seen) AS seen_ts,
       CASE WHEN {floor_micros_sql(15)} + 15000000 <= seen - 15000000 THEN 'window_finished'
            WHEN micros < seen - 15000000 THEN 'behind_watermark' ELSE 'in_time' END AS verdict
FROM arrivals WHERE micros < seen
"""
