"""DuckDB reference queries that define the expected results of the replay jobs."""

from tickweave.jobs.injection_sql import SCENARIO_TRAINING_SET
from tickweave.jobs.inputs_sql import (
    RECORD_TEXT_SELECT,
    parse_decimal_sql,
    json_object_sql,
)
from tickweave.jobs.live_sql import finalized_bars_sql


def json_string_field(name: str) -> str:
    """Build an expression that extracts a top-level field of `body` if it is a JSON string, otherwise null."""
    return f"CASE WHEN json_type(body, '/{name}') = 'VARCHAR' THEN json_extract_string(body, '/{name}') END"


REPLAYED_CTE = f"""
replayed AS (
    SELECT offset_no, nullif(symbol, '') AS symbol, micros, {json_string_field("")} AS index_text,
           {parse_decimal_sql(json_string_field("Price"))} AS price, {parse_decimal_sql(json_string_field("Volume"))} AS volume
    FROM (SELECT DISTINCT *, {json_object_sql("text")} AS body FROM ({RECORD_TEXT_SELECT} FROM replay_records))
)"""

STREAM_REPLAY_BARS = f"WITH {REPLAYED_CTE} {finalized_bars_sql('replayed')}"

REPLAY_PASSES = f"""
WITH {REPLAYED_CTE},
indexed AS (
    SELECT *, try_cast(index_text AS BIGINT) AS idx FROM replayed
    WHERE symbol IS NOT NULL AND regexp_full_match(index_text, '[0-9]{{1,18}}')
),
marked AS (SELECT *, idx <= lag(idx) OVER (PARTITION BY symbol ORDER BY micros, offset_no) AS restarts FROM indexed),
numbered AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY symbol ORDER BY micros, offset_no) AS pass_no FROM marked
)
SELECT symbol AS ticker, pass_no, make_timestamp(min(micros)) AS first_ts, make_timestamp(max(micros)) AS last_ts,
       first(idx ORDER BY micros, offset_no) AS first_idx, last(idx ORDER BY micros, offset_no) AS last_idx,
       count(*) AS records, last_idx - first_idx + 1 - records AS missing
FROM numbered GROUP BY 1, 2
"""

TRAINING_SET_REPLAY = f"""
SELECT symbol, idx, price, volume, TIMESTAMP '2025-01-01' + to_seconds(idx) AS record_ts
FROM ({SCENARIO_TRAINING_SET})
"""
