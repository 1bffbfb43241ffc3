"""Small synthetic test dataset with many ties, gaps, overlaps and malformed records.

The data is skewed: one hot symbol accounts for about half of every table.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from tests.support import append_rows, at, make_record
from tickweave.anomalies.shapes import SHAPES

SYMBOLS = ["HOT"] * 6 + ["hot", "HOT ", "", "Ünï:€", 'q"uo,te\\', "line\nbreak"]
SERIES_LENGTHS = {
    "HOT": 900,
    "hot": 330,
    "HOT ": 81,
    "": 200,
    "Ünï:€": 130,
    'q"uo,te\\': 1,
    "line\nbreak": 61,
}
LABEL_TYPES = [shape.label_type for shape in SHAPES.values()]
LARGE_OFFSET = 2**50

# Log returns of two halts, an oscillation, a ramp, a gap, a bad print and a flash move.
RETURN_PATTERNS = [
    [0] * 12,
    [0] * 70,
    [0.02, -0.02] * 5,
    [0.004] * 8,
    [0.06],
    [0.1, -0.1],
    [0.03] * 7 + [-0.02] * 8,
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables except the price files."""
    rng = random.Random(seed)
    tables = {
        "watchlist_lines": enumerate(
            ["a, HOT", "b,\tHOT ,x", "", "no comma", "c,", "d,　Ünï:€", "e, IDLE"]
        ),
        "feed_frames": _generate_feed_frames(rng),
        "trade_records": _generate_trade_records(rng),
        "replay_records": _generate_replay_records(rng),
        "price_series": _generate_price_series(rng),
        "injection_specs": _generate_specs(rng),
        "candidate_starts": _generate_candidates(rng),
        "return_shocks": _generate_shocks(rng),
        "training_series": _generate_training_series(rng),
        "anomaly_labels": _generate_labels(rng),
    }
    for name, rows in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        append_rows(output_dir, name, rows[::2])
        append_rows(output_dir, name, rows[1::2])


def _ids(rng: random.Random, count: int) -> list[int]:
    """Return ascending ids sampled from two dense, widely separated ranges."""
    low_ids = rng.sample(range(3 * count), count // 2)
    return sorted(
        low_ids
        + rng.sample(range(LARGE_OFFSET, LARGE_OFFSET + count), count - len(low_ids))
    )


def _trade(rng: random.Random, symbol: str, seconds: float) -> dict:
    millis = int(at(seconds).timestamp() * 1000)
    return {
        "s": rng.choice([symbol] * 20 + ["other", None]),
        "p": rng.choice(
            [round(rng.uniform(97, 103), 1)] * 15 + [0, -1, None, "99.5", 100]
        ),
        "t": rng.choice(
            [millis - rng.randrange(4) * 5000] * 15 + [millis // 1000, None, 2**62, -5]
        ),
        "v": rng.choice([rng.randrange(1, 50) / 4] * 12 + [0, -2, None]),
        "c": rng.choice([None, ["1"], {"p": 1, "s": "nested"}]),
    }


def _random_arrival_time(rng: random.Random, index: int) -> float:
    """Return an arrival time from a mostly increasing series that crosses midnight, with ties, gaps and late events."""
    return (
        (index // 3) * 5
        + (index // 100) * 400
        - 1500
        - rng.choice([0] * 12 + [0.001, 15, 20, 60, 900])
    )


def _generate_feed_frames(rng: random.Random):
    for i, frame_id in enumerate(_ids(rng, 400)):
        seconds = _random_arrival_time(rng, i)
        data = [
            _trade(rng, rng.choice(SYMBOLS), seconds) for _ in range(rng.randrange(5))
        ]
        data += rng.choice([[]] * 8 + [[None, 3, "text", '{"s":"HOT"}', [], {}]])
        payload = json.dumps(
            {"type": "trade", "data": data}, indent=rng.choice([None, 1])
        )
        invalid_payloads = [
            None,
            "",
            payload[:-3],
            payload + "x",
            "[]",
            '{"type":"ping"}',
            '{"data":[]}',
            '{"type":"trade","data":1}',
        ]
        yield frame_id, at(seconds), rng.choice([payload] * 40 + invalid_payloads)


def _generate_trade_records(rng: random.Random):
    last_record = None
    for i, offset in enumerate(_ids(rng, 900)):
        symbol = rng.choice(SYMBOLS)
        seconds = _random_arrival_time(rng, i)
        payload = json.dumps(_trade(rng, symbol, seconds))
        value = rng.choice(
            [payload] * 60
            + [None, "", "[]", "{}", payload[:-4], payload + "}", b"\xff{}"]
        )
        is_duplicate = last_record and rng.random() < 0.05
        last_record = (
            last_record
            if is_duplicate
            else (rng.choice([symbol] * 25 + [None]), value, seconds)
        )
        yield make_record(offset, *last_record)


def _generate_replay_records(rng: random.Random):
    row_index_by_symbol = dict.fromkeys(SYMBOLS, 0)
    for i, offset in enumerate(_ids(rng, 500)):
        symbol = rng.choice(SYMBOLS)
        row_index_by_symbol[symbol] = (
            row_index_by_symbol[symbol] + rng.choice([1] * 8 + [0, 3])
        ) % 40
        fields = {
            "": rng.choice(
                [str(row_index_by_symbol[symbol])] * 25
                + [row_index_by_symbol[symbol], "-1", None]
            ),
            "Price": rng.choice(
                [f"{rng.uniform(99, 101):.2f}"] * 20
                + [" 1e2 ", "n/a", "1,000.5", "NaN", 7]
            ),
            "Volume": rng.choice([str(rng.randrange(90))] * 9 + ["", None]),
        }
        value = rng.choice([json.dumps(fields)] * 40 + [None, "", '{"": "1", "Pri'])
        row = make_record(
            offset,
            rng.choice([symbol] * 30 + [None]),
            value,
            _random_arrival_time(rng, i),
        )
        yield from [row] * rng.choice([1] * 15 + [2, 5])


def _generate_price_series(rng: random.Random):
    row_symbols = [
        symbol for symbol, length in SERIES_LENGTHS.items() for _ in range(length)
    ]
    rng.shuffle(row_symbols)
    for i, (row_id, symbol) in enumerate(zip(_ids(rng, len(row_symbols)), row_symbols)):
        price = 50.0 if symbol == "Ünï:€" else round(rng.uniform(95, 105), 2)
        if symbol in ("HOT", "hot") and rng.random() < 0.02:
            price = None if symbol == "HOT" else 0.0
        day = i // 150 * 2 + rng.choice([0] * 40 + [1, -2])
        yield row_id, symbol, day, price, rng.choice(
            [float(rng.randrange(100))] * 9 + [None]
        )


def _generate_specs(rng: random.Random):
    for spec_id in _ids(rng, 220):
        symbol = rng.choice([*SYMBOLS, "absent"])
        length = SERIES_LENGTHS.get(symbol, 5)
        position = rng.choice(
            [rng.randrange(length)] * 12 + [0, length - 1, length, -1, LARGE_OFFSET]
        )
        duration = rng.choice([rng.randrange(1, 12)] * 8 + [None, 1, 2, 0, 45])
        fractions = [
            rng.choice([round(rng.uniform(0.01, 0.4), 3), None]) for _ in range(8)
        ]
        yield spec_id, symbol, rng.choice(
            [*SHAPES, "staircase", "Gap"]
        ), position, duration, *fractions


def _generate_candidates(rng: random.Random):
    for candidate_id in _ids(rng, 700):
        symbol = rng.choice([*SYMBOLS, "absent"])
        yield candidate_id, symbol, rng.choice([*SHAPES, "gaps"]), rng.randrange(
            -5, SERIES_LENGTHS.get(symbol, 99) + 5
        )


def _generate_shocks(rng: random.Random):
    for shock_id in _ids(rng, 900):
        symbol = rng.choice(SYMBOLS)
        yield shock_id, symbol, (
            0.0 if symbol == "hot" else rng.choice([rng.gauss(0, 1)] * 20 + [None])
        )


def _generate_training_series(rng: random.Random):
    for symbol, length in SERIES_LENGTHS.items():
        price, idx, log_returns = 100.0, 0, []
        for i in range(length):
            if not log_returns:
                baseline_returns, sign = [
                    rng.gauss(0, 0.0007) for _ in range(15)
                ], rng.choice([-1, 1])
                log_returns = baseline_returns + [
                    sign * log_return for log_return in rng.choice(RETURN_PATTERNS)
                ]
            price *= 2.718281828 ** log_returns.pop()
            idx += LARGE_OFFSET if i == 700 else rng.choice([1] * 150 + [3])
            volume = rng.choice(
                [float(rng.randrange(8, 14))] * 12 + [None, 0.0, 1.25, 40.0, 90.0]
            )
            yield symbol, idx, rng.choice([price] * 50 + [None, 0.0]), volume


def _generate_labels(rng: random.Random):
    ranges = [
        ("hot", LABEL_TYPES[0], 300, LARGE_OFFSET),
        ("HOT", LABEL_TYPES[3], 690, LARGE_OFFSET + 740),
        ("absent", LABEL_TYPES[1], 1, 9),
    ]
    for _ in range(60):
        symbol = rng.choice(SYMBOLS)
        start = rng.randrange(SERIES_LENGTHS[symbol] // 2 + 1)
        ranges.append(
            (
                symbol,
                rng.choice(LABEL_TYPES),
                start,
                start + rng.choice([0, 1, 1, -3, 5, 12, 70]),
            )
        )
    ranges += ranges[-4:]
    for label_id, label in zip(_ids(rng, len(ranges)), ranges):
        yield label_id, *label
