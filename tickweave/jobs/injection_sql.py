"""DuckDB reference queries that define the expected results of the injection jobs.

The queries favour simplicity: each series is collected into a single list, and a recursive CTE
transforms that list once per spec.
"""

from tickweave.jobs.inputs_sql import (
    LABEL_JOIN_CONDITION,
    SERIES_CTE,
    TICK_SERIES_CTE,
    ohlcv_sql,
    time_bars_sql,
)

SWING_KINDS = "'momentum_ignition', 'flash_crash', 'flash_spike'"
BUILT_IN_KINDS = f"'gap', 'fat_finger', 'liquidity_halt', 'spoofing_oscillation', 'closing_imbalance', {SWING_KINDS}"
STORED_SPECS = "SELECT * FROM injection_specs"

DOUBLE_PARAMETERS = (
    "pct",
    "magnitude",
    "reversal_fac",
    "amplitude_pct",
    "vol_mult",
    "drop_pct",
    "spike_pct",
    "recover_by",
)
EMPTY_PARAMETERS_SQL = f"SELECT NULL::INT AS duration, {', '.join(f'NULL::DOUBLE AS {x}' for x in DOUBLE_PARAMETERS)} WHERE false"

LENGTHS_CTE = "lengths AS (SELECT symbol, count(*) AS n FROM series GROUP BY 1)"

DEFAULT_DURATION = "CASE WHEN kind = 'liquidity_halt' THEN 15 WHEN kind LIKE 'flash%' THEN 50 ELSE 10 END"

LABEL_EXPRS = """
CASE kind WHEN 'gap' THEN 'gap_spike' WHEN 'fat_finger' THEN 'fat finger'
          WHEN 'closing_imbalance' THEN 'closing_balance' ELSE kind END AS label_type,
CASE kind WHEN 'closing_imbalance' THEN greatest(pos - d, 0) ELSE pos END AS start_idx,
CASE WHEN kind IN ('gap', 'fat_finger') THEN pos + 1
     WHEN kind = 'closing_imbalance' THEN pos
     WHEN kind = 'liquidity_halt' THEN pos + d
     WHEN kind = 'momentum_ignition' THEN least(pos + 2 * d, n)
     WHEN kind LIKE 'flash%' THEN least(pos + d + greatest(d, 3), n)
     ELSE least(pos + d, n) END AS end_idx
"""


def build_label_ctes(specs_sql: str, kinds: str = BUILT_IN_KINDS) -> str:
    """Build the `checked` and `labels` CTEs, which validate the given specs and derive their labels."""
    return f"""
    checked AS (
        SELECT *, CASE WHEN kind NOT IN ({kinds}) THEN 'unknown_kind'
                       WHEN n = 0 THEN 'no_series'
                       WHEN pos < 0 OR pos > n OR (pos = n AND kind <> 'closing_imbalance') THEN 'bad_position'
                       WHEN d < 1 AND kind NOT IN ('gap', 'fat_finger') THEN 'bad_duration'
                       WHEN kind IN ({SWING_KINDS}) AND pos + d > n THEN 'too_long'
                       ELSE 'ok' END AS status
        FROM (
            SELECT * REPLACE (coalesce(n, 0) AS n), coalesce(duration, {DEFAULT_DURATION})::BIGINT AS d
            FROM (({specs_sql}) UNION ALL BY NAME ({EMPTY_PARAMETERS_SQL})) LEFT JOIN lengths USING (symbol)
        )
    ),
    labels AS (SELECT *, {LABEL_EXPRS} FROM checked WHERE status = 'ok')
    """


def injected(specs_sql: str, kinds: str = BUILT_IN_KINDS) -> str:
    """Extend the CTEs from `build_label_ctes` with `injected`, the series with all valid specs applied."""
    return f"""
    {build_label_ctes(specs_sql, kinds)},
    steps AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY spec_id) AS step_no, start_idx AS s,
            CASE kind WHEN 'gap' THEN pos ELSE least(end_idx, n) END AS r,
            CASE kind WHEN 'flash_crash' THEN 1 - coalesce(drop_pct, 0.45)
                      WHEN 'flash_spike' THEN 1 + coalesce(spike_pct, 0.45)
                      ELSE 1 + coalesce(magnitude, 0.05) END AS turn,
            CASE kind WHEN 'liquidity_halt' THEN NULL
                      WHEN 'gap' THEN 1 + coalesce(pct, 0.5)
                      WHEN 'fat_finger' THEN 1 WHEN 'spoofing_oscillation' THEN 1
                      WHEN 'closing_imbalance' THEN turn
                      WHEN 'staircase' THEN 1 + coalesce(pct, 0.01) * (1 + (r - 1 - s) // 3)
                      WHEN 'momentum_ignition' THEN turn - (turn - 1) * coalesce(reversal_fac, 0.75)
                      ELSE turn - (turn - 1) * coalesce(recover_by, 0.75) END AS target,
            CASE kind WHEN 'gap' THEN 8 WHEN 'fat_finger' THEN 15 WHEN 'liquidity_halt' THEN 0.02
                      WHEN 'momentum_ignition' THEN 4 WHEN 'flash_crash' THEN 6 WHEN 'flash_spike' THEN 6
                      WHEN 'staircase' THEN 2 ELSE coalesce(vol_mult, 5) END AS loudness,
            CASE kind WHEN 'momentum_ignition' THEN pos + d ELSE end_idx END AS loud_until
        FROM labels
    ),
    folded(symbol, done, prices) AS (
        SELECT symbol, 0::BIGINT, list(price ORDER BY idx) FROM series GROUP BY 1
        UNION ALL
        SELECT symbol, step_no, list_transform(prices, lambda old, nth: CASE
            WHEN nth <= s THEN old
            WHEN nth > r THEN old * coalesce(base * target / nullif(resumed, 0), 1)
            WHEN kind = 'liquidity_halt' THEN base
            WHEN kind = 'fat_finger' THEN base * (1 + if(s % 2 = 0, -1, 1) * coalesce(pct, 0.15))
            WHEN kind = 'spoofing_oscillation'
                THEN base * (1 + if((nth - s) % 2 = 1, -1, 1) * coalesce(amplitude_pct, 0.05))
            WHEN kind = 'staircase' THEN base * (1 + coalesce(pct, 0.01) * (1 + (nth - 1 - s) // 3))
            WHEN kind = 'closing_imbalance' THEN base * (1 + (turn - 1) * (nth - 1 - s) / greatest(r - s - 1, 1))
            WHEN nth <= s + d THEN base * (1 + (turn - 1) * (nth - 1 - s) / greatest(d - 1, 1))
            ELSE base * (turn + (target - turn) * (nth - 1 - s - d) / greatest(r - s - d - 1, 1)) END)
        FROM (
            SELECT steps.*, prices, prices[s + 1] AS base, prices[r + 1] AS resumed
            FROM folded JOIN steps ON steps.symbol = folded.symbol AND step_no = done + 1
        )
    ),
    new_prices AS (
        SELECT symbol, unnest(prices) AS new_price, generate_subscripts(prices, 1) - 1 AS idx
        FROM (SELECT symbol, arg_max(prices, done) AS prices FROM folded GROUP BY 1)
    ),
    new_volumes AS (
        SELECT t.symbol, idx, product(loudness) AS factor
        FROM series t JOIN steps ON steps.symbol = t.symbol AND idx >= s AND idx < loud_until GROUP BY 1, 2
    ),
    injected AS (
        SELECT series.* REPLACE (new_price AS price, volume * coalesce(factor, 1) AS volume)
        FROM series JOIN new_prices USING (symbol, idx) LEFT JOIN new_volumes USING (symbol, idx)
    )
    """


def build_single_kind_sql(kind: str) -> str:
    """Build a query that applies the stored specs of a single kind to the series."""
    return f"""
    WITH RECURSIVE {SERIES_CTE}, {LENGTHS_CTE}, {injected(STORED_SPECS, repr(kind))}
    SELECT symbol, idx, price, volume FROM injected
    """


INJECT_GAP = build_single_kind_sql("gap")
INJECT_LIQUIDITY_HALT = build_single_kind_sql("liquidity_halt")
INJECT_MOMENTUM_IGNITION = build_single_kind_sql("momentum_ignition")
INJECT_SPOOFING_OSCILLATION = build_single_kind_sql("spoofing_oscillation")
INJECT_CLOSING_IMBALANCE = build_single_kind_sql("closing_imbalance")
INJECT_FLASH_CRASH = build_single_kind_sql("flash_crash")
INJECT_FLASH_SPIKE = build_single_kind_sql("flash_spike")
INJECT_FAT_FINGER = build_single_kind_sql("fat_finger")
INJECT_CUSTOM_SHAPE = build_single_kind_sql("staircase")

DAY_END_SPECS = """
SELECT symbol, max(idx) AS spec_id, 'closing_imbalance' AS kind, max(idx) AS pos FROM series GROUP BY symbol, day_no
"""

INJECT_AT_DAY_ENDS = f"""
WITH RECURSIVE {SERIES_CTE}, {LENGTHS_CTE}, {injected(DAY_END_SPECS)}
SELECT symbol, idx, day_no, price, volume FROM injected
"""

VALIDATE_SPECS = f"""
WITH {SERIES_CTE}, {LENGTHS_CTE}, {build_label_ctes(STORED_SPECS)}
SELECT spec_id, symbol, kind, n AS series_rows, status FROM checked
"""

SCENARIO_LABELS = f"""
WITH {SERIES_CTE}, {LENGTHS_CTE}, {build_label_ctes(STORED_SPECS)}
SELECT spec_id, symbol, kind, label_type, start_idx, end_idx,
       row_number() OVER (PARTITION BY symbol ORDER BY start_idx, spec_id) - 1 AS label_no
FROM labels
"""

OVERLAPPING_INJECTIONS = f"""
WITH {SERIES_CTE}, {LENGTHS_CTE}, {build_label_ctes(STORED_SPECS)},
heads AS (
    SELECT DISTINCT symbol, start_idx AS group_start FROM labels a
    WHERE NOT EXISTS (
        SELECT 1 FROM labels b WHERE b.symbol = a.symbol AND b.start_idx < a.start_idx AND a.start_idx <= b.end_idx
    )
)
SELECT l.symbol, group_start, max(end_idx) AS group_end, count(*) AS injections, count(DISTINCT kind) AS kinds,
       min(spec_id) AS first_spec_id, max(spec_id) AS last_spec_id
FROM labels l ASOF JOIN heads h ON l.symbol = h.symbol AND l.start_idx >= h.group_start
GROUP BY 1, 2 HAVING count(*) > 1
"""

SCENARIO_TRAINING_SET = f"""
WITH RECURSIVE {SERIES_CTE}, {LENGTHS_CTE}, {injected(STORED_SPECS)}
SELECT symbol, idx, row_id, day_no, price, volume FROM injected
"""

# The standard scenario, in order of application. `size` is the fractional price move and `undone`
# is the fraction of that move that is reversed.
STANDARD_SPECS = """
SELECT symbol, spec_id, kind, pos, duration, vol_mult, size AS pct, size AS magnitude, size AS amplitude_pct,
       size AS drop_pct, size AS spike_pct, undone AS reversal_fac, undone AS recover_by
FROM lengths, (VALUES
    (0, 'flash_crash', 15, 30, 0.30, NULL, NULL),
    (1, 'flash_crash', 30, 60, 0.55, 0.90, NULL),
    (2, 'flash_spike', 1520, 10, 0.20, NULL, NULL),
    (3, 'flash_spike', 6942, 15, 0.50, 0.60, NULL),
    (4, 'gap', 69000, NULL, 0.10, NULL, NULL),
    (5, 'gap', 12457, NULL, -0.15, NULL, NULL),
    (6, 'liquidity_halt', 142578, 15, NULL, NULL, NULL),
    (7, 'liquidity_halt', 53, 45, NULL, NULL, NULL),
    (8, 'momentum_ignition', 15000, 15, 0.08, NULL, NULL),
    (9, 'momentum_ignition', 20000, 40, 0.12, 0.50, NULL),
    (10, 'spoofing_oscillation', 100, 12, 0.03, NULL, NULL),
    (11, 'spoofing_oscillation', 23450, 30, 0.07, NULL, 8),
    (12, 'fat_finger', 5690, NULL, 0.05, NULL, NULL),
    (13, 'fat_finger', 45203, NULL, 0.25, NULL, NULL),
    (14, 'closing_imbalance', 25130, 15, 0.04, NULL, NULL),
    (15, 'closing_imbalance', 30000, 30, 0.09, NULL, 10)
) scenario(spec_id, kind, pos, duration, size, undone, vol_mult)
"""

STANDARD_SCENARIO_TRAINING_SET = f"""
WITH RECURSIVE {SERIES_CTE}, {LENGTHS_CTE}, {injected(STANDARD_SPECS)}
SELECT symbol, idx, row_id, day_no, price, volume FROM injected
"""

PLACEMENT_CTES = f"""
attempts AS (
    SELECT candidate_id, symbol, kind, start_idx AS drawn_start,
           (row_number() OVER (PARTITION BY symbol ORDER BY candidate_id))::INT AS attempt_no
    FROM candidate_starts
),
closes AS (SELECT symbol, idx AS drawn_start, max(idx) OVER (PARTITION BY symbol, day_no) AS day_end FROM series),
usable AS (
    SELECT *, {LABEL_EXPRS} FROM (
        SELECT *, if(kind = 'closing_imbalance', day_end, drawn_start) AS pos, {DEFAULT_DURATION} AS d
        FROM attempts JOIN lengths USING (symbol) JOIN closes USING (symbol, drawn_start)
        WHERE attempt_no <= 240 AND kind IN ({BUILT_IN_KINDS}) AND drawn_start >= 20 AND drawn_start < n - 60
    )
),
accepted(symbol, attempt_no, taken) AS (
    SELECT DISTINCT symbol, 0, []::BIGINT[][] FROM usable
    UNION ALL
    SELECT u.symbol, min(u.attempt_no), arg_min(list_append(taken, [start_idx, end_idx]), u.attempt_no)
    FROM accepted a JOIN usable u ON u.symbol = a.symbol AND u.attempt_no > a.attempt_no
    WHERE len(taken) < 8
      AND len(list_filter(taken, lambda ends: ends[1] - 60 < drawn_start AND drawn_start < ends[2] + 60)) = 0
    GROUP BY 1
),
placed AS (SELECT usable.* FROM usable JOIN accepted USING (symbol, attempt_no))
"""

PLACE_CANDIDATES = f"""
WITH RECURSIVE {SERIES_CTE}, {LENGTHS_CTE}, {PLACEMENT_CTES}
SELECT candidate_id, symbol, attempt_no, kind, drawn_start, label_type, start_idx, end_idx FROM placed
"""

INJECT_PLACED_CANDIDATES = f"""
WITH RECURSIVE {SERIES_CTE}, {LENGTHS_CTE}, {PLACEMENT_CTES},
{injected("SELECT symbol, candidate_id AS spec_id, kind, pos FROM placed")}
SELECT t.symbol, idx, price, volume, count(l.symbol) AS label_count
FROM injected t LEFT JOIN placed l ON l.symbol = t.symbol AND idx >= start_idx AND idx < end_idx
GROUP BY ALL
"""

SCENARIO_LABELLED_BARS = f"""
WITH RECURSIVE {SERIES_CTE}, {LENGTHS_CTE}, {injected(STORED_SPECS)},
bars AS (SELECT symbol, idx // 60 AS bar_idx, {ohlcv_sql("idx")} FROM injected GROUP BY 1, 2 HAVING count(*) = 60),
marks AS (
    SELECT t.symbol, idx // 60 AS bar_idx, count(DISTINCT idx) AS hits, list_sort(list(DISTINCT label_type)) AS types
    FROM series t JOIN labels l ON {LABEL_JOIN_CONDITION} GROUP BY 1, 2
)
SELECT bars.*, coalesce(hits, 0) AS anomalous_rows, coalesce(types, []) AS label_types
FROM bars LEFT JOIN marks USING (symbol, bar_idx)
"""

CRASH_TEST_LIVE_BARS = f"""
WITH RECURSIVE {TICK_SERIES_CTE}, {LENGTHS_CTE},
{injected("SELECT symbol, 0 AS spec_id, 'flash_crash' AS kind, n // 2 AS pos FROM lengths WHERE n >= 100")},
marked AS (SELECT *, n >= 100 AND idx - n // 2 BETWEEN 0 AND 99 AS hit FROM injected JOIN lengths USING (symbol))
{time_bars_sql("marked", "idx", ", count(*) FILTER (hit) AS crash_ticks")}
"""
