"""DuckDB reference queries that define the expected results of the labelling jobs."""

from tickweave.jobs.inputs_sql import LABEL_JOIN_CONDITION, ohlcv_sql

LABEL_TICKS = f"""
SELECT t.symbol, idx, price, volume, label_id, label_type
FROM training_series t LEFT JOIN anomaly_labels l ON {LABEL_JOIN_CONDITION}
"""

LABEL_BARS = f"""
WITH bars AS (
    SELECT symbol, idx // 60 AS bar_idx, {ohlcv_sql("idx")} FROM training_series GROUP BY 1, 2 HAVING count(*) = 60
),
hits AS (
    SELECT t.symbol, idx // 60 AS bar_idx, label_id, label_type, count(*) AS hits
    FROM training_series t JOIN anomaly_labels l ON {LABEL_JOIN_CONDITION} GROUP BY ALL
)
SELECT bars.*, label_id, label_type, coalesce(hits, 0) AS covered_rows
FROM bars LEFT JOIN hits USING (symbol, bar_idx)
"""

LABEL_COVERAGE = f"""
WITH lengths AS (SELECT symbol, count(*) AS n FROM training_series GROUP BY 1)
SELECT symbol, label_type, count(*) AS ticks, count(*) / min(n) AS share, avg(volume) AS mean_volume
FROM (SELECT DISTINCT symbol, idx, volume, label_type FROM ({LABEL_TICKS})) JOIN lengths USING (symbol)
GROUP BY 1, 2
"""

CHART_BARS = f"""
WITH placed AS (
    SELECT *, (idx - min(idx) OVER whole) // ((max(idx) OVER whole - min(idx) OVER whole) // 500 + 1) AS column_no
    FROM training_series WINDOW whole AS (PARTITION BY symbol)
),
shades AS (
    SELECT t.symbol, column_no, list_sort(list(DISTINCT label_type)) AS types
    FROM placed t JOIN anomaly_labels l ON {LABEL_JOIN_CONDITION} GROUP BY 1, 2
)
SELECT symbol, column_no, min(idx) AS first_idx, max(idx) AS last_idx, {ohlcv_sql("idx")},
       coalesce(any_value(types), []) AS label_types
FROM placed LEFT JOIN shades USING (symbol, column_no) GROUP BY 1, 2
"""

EXCLUDE_NEAR_LABELS = """
SELECT candidate_id, symbol, kind, start_idx FROM candidate_starts c
WHERE NOT EXISTS (
    SELECT 1 FROM anomaly_labels l
    WHERE l.symbol = c.symbol AND l.start_idx - 60 < c.start_idx AND c.start_idx < l.end_idx + 60
)
"""
