"""DuckDB reference queries for the rule-based detector jobs."""

from tickweave.jobs.inputs_sql import LABEL_JOIN_CONDITION, RETURNS_CTE

IDX_WINDOW = "PARTITION BY symbol ORDER BY idx"

RETURN_ZSCORES = f"""
WITH {RETURNS_CTE},
scored AS (
    SELECT *, CASE WHEN count(log_return) OVER past = 60 AND stddev_samp(log_return) OVER past >= 1e-9
                   THEN (log_return - avg(log_return) OVER past) / stddev_samp(log_return) OVER past END AS z
    FROM returns WINDOW past AS ({IDX_WINDOW} ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, idx, log_return, if(abs(z) < 1e-4, 0, z) AS zscore, coalesce(abs(z) > 4, false) AS flagged
FROM scored WHERE log_return IS NOT NULL
"""

VOLUME_ANOMALIES = f"""
SELECT symbol, idx, volume, baseline, volume / baseline AS ratio, if(ratio >= 4, 'surge', 'drought') AS finding
FROM (
    SELECT *, quantile_disc(volume, 0.5) OVER past AS baseline, count(*) OVER past AS earlier
    FROM training_series WHERE volume IS NOT NULL
    WINDOW past AS ({IDX_WINDOW} ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
WHERE earlier = 60 AND baseline > 0 AND (ratio >= 4 OR ratio <= 0.125)
"""

EWMA_VOLATILITY = f"""
WITH RECURSIVE {RETURNS_CTE},
walk(symbol, row_no, idx, log_return, variance) AS (
    SELECT symbol, row_no, idx, log_return, log_return ** 2 FROM returns WHERE row_no = 2
    UNION ALL
    SELECT r.symbol, r.row_no, r.idx, r.log_return, 0.94 * variance + 0.06 * r.log_return ** 2
    FROM walk w JOIN returns r ON r.symbol = w.symbol AND r.row_no = w.row_no + 1
)
SELECT symbol, idx, volatility, coalesce(abs(log_return) > 4 * lag(volatility) OVER ({IDX_WINDOW}), false) AS flagged
FROM (SELECT *, if(sqrt(variance) < 1e-12, 0, sqrt(variance)) AS volatility FROM walk)
"""

DETECT_GAPS_AND_FAT_FINGERS = f"""
WITH {RETURNS_CTE}
SELECT symbol, idx, CASE WHEN abs(log_return + later) <= 0.005 THEN 'fat finger'
                         WHEN abs(later) <= 0.005 THEN 'gap_spike' END AS label_type, log_return
FROM (SELECT *, lag(log_return) OVER ({IDX_WINDOW}) AS earlier, lead(log_return) OVER ({IDX_WINDOW}) AS later FROM returns)
WHERE abs(log_return) > 0.03 AND abs(earlier) <= 0.005 AND label_type IS NOT NULL
"""


def build_runs_sql(state_expr: str, predicate: str) -> str:
    """Build a gaps-and-islands subquery over the rows of `returns` that match `predicate`.

    Consecutive rows with the same value of `state_expr` share a `run` ID.
    """
    return f"""
    (SELECT *, {state_expr} AS state, row_no - row_number() OVER (PARTITION BY symbol, {state_expr} ORDER BY idx) AS run
     FROM returns WHERE {predicate})
    """


DETECT_HALTS = f"""
WITH {RETURNS_CTE}
SELECT symbol, min(idx) AS start_idx, max(idx) + 1 AS end_idx, count(*) AS ticks, state AS price,
       avg(volume) AS mean_volume
FROM {build_runs_sql("price", "true")} GROUP BY symbol, state, run HAVING count(*) >= 10
"""

DETECT_OSCILLATIONS = f"""
WITH {RETURNS_CTE}
SELECT symbol, min(idx) AS start_idx, max(idx) + 1 AS end_idx, count(*) AS swings,
       avg(abs(log_return)) AS mean_swing
FROM {build_runs_sql("(log_return > 0) = (row_no % 2 = 0)", "abs(log_return) > 0.01")}
GROUP BY symbol, state, run HAVING count(*) >= 6
"""

DETECT_RAMPS = f"""
WITH {RETURNS_CTE}
SELECT symbol, min(idx) AS start_idx, max(idx) + 1 AS end_idx, state AS direction, count(*) AS ticks,
       sum(log_return) AS total_return, sum(volume) AS volume
FROM {build_runs_sql("if(log_return > 0, 'up', 'down')", "abs(log_return) > 0.001")}
GROUP BY symbol, state, run HAVING count(*) >= 6
"""

DETECT_FLASH_MOVES = f"""
WITH ranges AS (
    SELECT *, min(price) OVER past AS low_before, max(price) OVER past AS high_before,
              min(price) OVER ahead AS low_after, max(price) OVER ahead AS high_after
    FROM training_series WHERE price > 0
    WINDOW past AS ({IDX_WINDOW} ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING),
           ahead AS ({IDX_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 50 FOLLOWING)
),
turns AS (
    SELECT symbol, idx, 'flash_crash' AS label_type, price, high_before AS from_price, high_after AS to_price
    FROM ranges WHERE price < low_before AND price <= low_after
    UNION ALL
    SELECT symbol, idx, 'flash_spike', price, low_before, low_after
    FROM ranges WHERE price > high_before AND price >= high_after
)
SELECT *, price / from_price - 1 AS price_change, (to_price - price) / (from_price - price) AS recovery
FROM turns WHERE abs(price_change) > 0.1 AND recovery > 0.5
"""

ANOMALY_INCIDENTS = f"""
WITH findings(symbol, start_idx, end_idx, detector) AS (
    SELECT symbol, start_idx, end_idx, 'detect_halts' FROM ({DETECT_HALTS})
    UNION ALL SELECT symbol, start_idx, end_idx, 'detect_oscillations' FROM ({DETECT_OSCILLATIONS})
    UNION ALL SELECT symbol, start_idx, end_idx, 'detect_ramps' FROM ({DETECT_RAMPS})
    UNION ALL SELECT symbol, idx, idx + 1, 'detect_flash_moves' FROM ({DETECT_FLASH_MOVES})
    UNION ALL SELECT symbol, idx, idx + 1, 'detect_gaps_and_fat_fingers' FROM ({DETECT_GAPS_AND_FAT_FINGERS})
    UNION ALL SELECT symbol, idx, idx + 1, 'volume_anomalies' FROM ({VOLUME_ANOMALIES})
),
swept AS (
    SELECT *, start_idx > max(end_idx) OVER (
        PARTITION BY symbol ORDER BY start_idx, detector ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM findings
),
incidents AS (
    SELECT symbol, min(start_idx) AS start_idx, max(end_idx) AS end_idx, count(*) AS findings,
           list_sort(list(DISTINCT detector)) AS detectors
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY start_idx) AS incident FROM swept)
    GROUP BY symbol, incident
)
SELECT *, (
    SELECT coalesce(list_sort(list(DISTINCT label_type)), []) FROM anomaly_labels l
    WHERE l.symbol = i.symbol AND l.start_idx < i.end_idx AND i.start_idx < greatest(l.end_idx, l.start_idx + 1)
) AS label_types
FROM incidents i
"""

DETECTOR_THRESHOLD_SWEEP = f"""
WITH graded AS (
    SELECT abs(zscore) AS score, EXISTS (SELECT 1 FROM anomaly_labels l WHERE {LABEL_JOIN_CONDITION}) AS anomalous
    FROM ({RETURN_ZSCORES}) t WHERE zscore IS NOT NULL
)
SELECT threshold,
       count(*) FILTER (score > threshold AND anomalous) AS true_pos,
       count(*) FILTER (score > threshold AND NOT anomalous) AS false_pos,
       count(*) FILTER (score <= threshold AND anomalous) AS false_neg,
       count(*) FILTER (score <= threshold AND NOT anomalous) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision,
       true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM (SELECT unnest([2, 3, 4, 6, 8, 12]) AS threshold) LEFT JOIN graded ON true
GROUP BY 1
"""

DETECTION_BY_ANOMALY_TYPE = f"""
WITH delays AS (
    SELECT label_type, min(idx) - start_idx AS delay
    FROM anomaly_labels l LEFT JOIN (SELECT * FROM ({RETURN_ZSCORES}) WHERE flagged) t ON {LABEL_JOIN_CONDITION}
    GROUP BY l.symbol, label_type, start_idx, end_idx
)
SELECT label_type, count(*) AS anomalies, count(delay) AS detected, detected / anomalies AS recall,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM delays GROUP BY 1
"""

NORMAL_RETURNS = f"""
WITH {RETURNS_CTE}
SELECT symbol, idx, log_return FROM returns t
WHERE log_return IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM anomaly_labels l WHERE l.symbol = t.symbol AND t.idx BETWEEN l.start_idx AND l.end_idx
)
"""
