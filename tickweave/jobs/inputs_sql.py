"""DuckDB common table expressions (CTEs) and SQL helpers for the inputs shared by several jobs."""

# Timestamps are kept as epoch microseconds in `micros`, so results do not depend on the session time zone.
RECORD_TEXT_SELECT = """
    SELECT offset_no, decode(record_key) AS symbol, try(decode(record_value)) AS text,
           epoch_us(record_ts) AS micros
"""


def json_object_sql(text_expr: str) -> str:
    """Build an expression that returns the text if it is a well-formed JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({text_expr})) = 'OBJECT' THEN {text_expr} END"


def floor_micros_sql(window_seconds: object, micros_expr: str = "micros") -> str:
    """Build an expression for the start of the epoch-aligned window, in microseconds."""
    return f"({micros_expr} // ({window_seconds} * 1000000::BIGINT) * ({window_seconds} * 1000000::BIGINT))"


def decoded(records: str) -> str:
    """Build a query that adds the trade fields parsed from the JSON `text` column of `records`."""
    return f"""
    SELECT *, make_timestamp(micros) AS record_ts, body ->> 's' AS ticker,
           CASE WHEN json_type(body, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> 'p')::DOUBLE END AS price,
           CASE WHEN json_type(body, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> 'v')::DOUBLE END AS volume,
           CASE WHEN json_type(body, '$.t') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> 't' AS BIGINT) END AS unix_timestamp
    FROM (SELECT *, {json_object_sql("text")} AS body FROM {records})
    """


def parse_decimal_sql(text_expr: str) -> str:
    """Build an expression that parses the text as a finite decimal number, or returns null if invalid."""
    return rf"""
    CASE WHEN regexp_full_match({text_expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast({text_expr} AS DOUBLE)) THEN try_cast({text_expr} AS DOUBLE) END
    """


def ohlcv_sql(order_by: str) -> str:
    """Build the OHLCV aggregate expressions, using `order_by` to determine the open and close."""
    return f"""
    first(price ORDER BY {order_by}) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY {order_by}) AS close, sum(volume) AS volume
    """


def time_bars_sql(
    ticks: str,
    order_by: str = "offset_no",
    extra: str = "",
    micros_expr: str = "micros",
) -> str:
    """Build a query that aggregates `ticks` into 15-second bars."""
    window_start = floor_micros_sql(15, micros_expr)
    return f"""
    SELECT symbol, make_timestamp({window_start}) AS window_start,
           make_timestamp({window_start} + 15000000) AS window_end, {ohlcv_sql(order_by)} {extra}
    FROM {ticks} GROUP BY 1, 2, 3
    """


TICKS_CTE = f"ticks AS ({decoded(f'({RECORD_TEXT_SELECT} FROM trade_records)')})"

TICK_SERIES_CTE = f"""{TICKS_CTE},
series AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY offset_no) - 1 AS idx
    FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL
)"""

WATCHLIST_CTE = r"""
watchlist AS (
    SELECT line_no,
           regexp_replace(string_split(line_text, ',')[2], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS symbol
    FROM watchlist_lines WHERE contains(line_text, ',')
)"""

FEED_TRADES_CTE = f"""
frames AS (
    SELECT *, CASE WHEN coalesce(frame_text, '') = '' THEN 'empty'
                   WHEN body IS NULL THEN 'malformed'
                   WHEN (body ->> 'type') IS NULL THEN 'no_type'
                   WHEN (body ->> 'type') <> 'trade' THEN 'other_type'
                   WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
                   ELSE 'trade' END AS status
    FROM (SELECT *, epoch_us(received_at) AS micros, {json_object_sql("frame_text")} AS body FROM feed_frames)
),
elements AS (
    SELECT frame_id, micros, unnest(items) AS text, generate_subscripts(items, 1) - 1 AS trade_no
    FROM (SELECT *, json_extract(body, '$.data[*]') AS items FROM frames WHERE status = 'trade')
),
feed_trades AS (
    SELECT *, CASE WHEN json_type(text, '$.s') = 'VARCHAR' THEN text ->> 's' END AS symbol
    FROM elements WHERE json_type(text) = 'OBJECT'
)"""

SERIES_CTE = """
series AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY row_id) - 1 AS idx
    FROM price_series WHERE price IS NOT NULL
)"""

RETURNS_CTE = """
returns AS (
    SELECT *, ln(price / lag(price) OVER by_idx) AS log_return, row_number() OVER by_idx AS row_no
    FROM training_series WHERE price > 0
    WINDOW by_idx AS (PARTITION BY symbol ORDER BY idx)
)"""

LABEL_JOIN_CONDITION = "l.symbol = t.symbol AND t.idx >= l.start_idx AND t.idx < greatest(l.end_idx, l.start_idx + 1)"
