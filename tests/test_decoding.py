"""Frames, records and watchlists. The broken messages here are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, current_timestamp

from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    get_physical_plan,
    make_record,
    read_input_rows,
    collect_tuples,
)
from tickweave.jobs import ingestion, live
from tickweave.jobs.bars import minute_vwap
from tickweave.operators.frames import classify_frames, frames_to_records
from tickweave.operators.records import (
    decode_ticks,
    encode_records,
    inspect_records,
    parse_trades,
    add_record_timestamps,
)
from tickweave.operators.watchlist import filter_watchlist, watchlist_symbols
from tickweave.sources.watchlist_file import read_watchlist_lines

UNPARSEABLE_RESULT = (None, None, None, None, False)

PAYLOAD_CASES = {
    '{"s":"A","p":10,"t":1704067201000,"v":1}': (10.0, 1.0, 1704067201000, "A", True),
    ' {"s": "\\u00e9\\"", "p": 1e-2}\n': (0.01, None, None, 'é"', True),
    '{"s":"A","p":"1.5","v":2}': (None, 2.0, None, "A", True),
    '{"p":"NaN","v":true,"t":1.0}': (None, None, None, None, True),
    '{"p":1,"p":2,"v":1,"v":"x","t":1,"t":null}': (2.0, None, None, None, True),
    '{"P":1,"x":{"p":5},"s":[1,"a"],"t":9223372036854775808}': (
        None,
        None,
        None,
        '[1,"a"]',
        True,
    ),
    '{"x":{},"t":9223372036854775807,"s":7,"p":0.1}': (0.1, None, 2**63 - 1, "7", True),
    '{"_corrupt":"x","p":3}': (3.0, None, None, None, True),
    "{}": (None, None, None, None, True),
    '{"p":1}{"p":2}': UNPARSEABLE_RESULT,
    '{"p":1},{"p":2}': UNPARSEABLE_RESULT,
    '{"p":1}]': UNPARSEABLE_RESULT,
    '{"p":1},null]': UNPARSEABLE_RESULT,
    '{"p":1}, null\n]{}': UNPARSEABLE_RESULT,
    '{"p":1},null,null]': UNPARSEABLE_RESULT,
    '{"x":{},"c":[1,null],"p":4}': (4.0, None, None, None, True),
    '{"p":1,}': UNPARSEABLE_RESULT,
    '{"p":1,"s":"cut': UNPARSEABLE_RESULT,
    "{'p':1}": UNPARSEABLE_RESULT,
    '{"p":NaN}': UNPARSEABLE_RESULT,
    '[{"p":1}]': UNPARSEABLE_RESULT,
    "null": UNPARSEABLE_RESULT,
    "": UNPARSEABLE_RESULT,
    b'{"p":1,"s":"\xff"}': UNPARSEABLE_RESULT,
    None: UNPARSEABLE_RESULT,
}

FRAME_CASES = {
    None: "empty",
    "": "empty",
    " ": "malformed",
    '{"type":"trade","data":[]} x': "malformed",
    '{"type":"trade","data":[]},null]': "malformed",
    '[{"type":"trade","data":[]}]': "malformed",
    '{"type":null,"data":[]}': "no_type",
    '{"type":"Trade","data":[]}': "other_type",
    '{"type":["trade"],"data":[]}': "other_type",
    '{"data":{"s":"A"},"type":"trade"}': "no_data",
    '{"type":"trade","data":"[]"}': "no_data",
    '{"type":"trade","data":[]}': "trade",
}


def try_parse_json(text):
    try:
        return json.loads(text.decode() if isinstance(text, bytes) else text)
    except (TypeError, ValueError):
        return ValueError


def test_parses_only_well_formed_objects_and_correctly_typed_fields(spark):
    records = make_df(
        spark,
        [make_record(offset, "A", value) for offset, value in enumerate(PAYLOAD_CASES)],
        "trade_records",
    )
    parsed = parse_trades(records).select(
        "offset_no", "price", "volume", "unix_timestamp", "ticker", "well_formed"
    )
    assert_rows_equal(
        parsed,
        [(offset, *fields) for offset, fields in enumerate(PAYLOAD_CASES.values())],
    )


def test_invalid_ticks_are_dropped_only_when_drop_invalid_is_set(spark):
    rows = [
        make_record(1, "A", '{"p":1}'),
        make_record(2, None, '{"p":1}'),
        make_record(3, "A", "oops"),
        make_record(4, "", '{"p":0}'),
    ]
    records = make_df(spark, rows, "trade_records")
    assert decode_ticks(records).count() == 4
    assert_rows_equal(
        decode_ticks(records, drop_invalid=True).select("offset_no", "symbol"),
        [(1, "A"), (4, "")],
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, small_dir):
    plan = get_physical_plan(minute_vwap(spark, small_dir))
    assert plan.count("columnNameOfCorruptRecord") == 1
    assert (
        "ReadSchema: struct<record_key:binary,record_value:binary,record_ts:timestamp>"
        in plan
    )


@pytest.mark.parametrize(
    "job", [ingestion.late_tick_audit, ingestion.watchlist_coverage]
)
def test_metadata_audits_prune_payload_column(spark, small_dir, job):
    assert "record_value" not in get_physical_plan(job(spark, small_dir))


def test_classify_frames_assigns_status(spark):
    frames = make_df(
        spark,
        [(frame_id, at(0), text) for frame_id, text in enumerate(FRAME_CASES)],
        "feed_frames",
    )
    assert_rows_equal(
        classify_frames(frames).select("frame_id", "status"),
        enumerate(FRAME_CASES.values()),
    )


def test_record_key_comes_only_from_top_level_string_field(spark):
    expected_keys = {
        '{"s": "A", "as": "no"}': "A",
        '{"s":"A","s":"B"}': "B",
        '{"s":""}': "",
        '{"s":"{"}': "{",
        '{"x":{"s":"inner"}}': None,
        '{"s":"out","x":[{"s":"inner"}]}': "out",
        '{"note":"\\"s\\":\\"fake\\""}': None,
        '{"s":"\\ud83d\\ude00\\n"}': "\U0001f600\n",
        '{"s":5}': None,
        "{}": None,
    }
    frame_text = (
        '{"type":"trade","data":['
        + ",".join(expected_keys)
        + ',"{}","\\u007b}",null,1,[{}]]}'
    )
    records = frames_to_records(make_df(spark, [(1, at(0), frame_text)], "feed_frames"))
    assert_rows_equal(
        records.select("trade_no", "record_key"), enumerate(expected_keys.values())
    )


def test_numbers_that_overflow_double_remain_json_numbers(spark):
    trades = [
        '{"s":"A 1\\"2","p":1e999,"x":[-1E+999,{"y":0.5}],"c":"Infinity","ok":true}',
        '{"s":"B","p":-3}',
    ]
    frame_text = f'{{"data":[{trades[0]}, 7, {trades[1]}],"type":"trade"}}'
    records = sorted(
        collect_tuples(
            frames_to_records(make_df(spark, [(1, at(0), frame_text)], "feed_frames"))
        )
    )
    assert [json.loads(value) for _, _, _, value, _ in records] == list(
        map(json.loads, trades)
    )
    assert [row[1:3] for row in records] == [(0, 'A 1"2'), (2, "B")]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_ingestion_publishes_every_trade_with_all_fields(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = {}
    for row in read_input_rows(input_dir, "feed_frames"):
        message = try_parse_json(row["frame_text"])
        if (
            isinstance(message, dict)
            and message.get("type") == "trade"
            and isinstance(message.get("data"), list)
        ):
            for trade_no, trade in enumerate(message["data"]):
                if isinstance(trade, dict):
                    key = trade["s"] if isinstance(trade.get("s"), str) else None
                    expected[row["frame_id"], trade_no] = (
                        key,
                        trade,
                        row["received_at"],
                    )
    published = collect_tuples(live.feed_to_trade_topic(spark, input_dir))
    assert len(published) == len(expected)
    assert {
        (*trade_id,): (key, json.loads(value), timestamp)
        for *trade_id, key, value, timestamp in published
    } == expected


def test_validation_routes_each_record_to_exactly_one_table(
    spark, awkward_dir, tmp_path
):
    ingestion.validate_ticks(spark, awkward_dir, str(tmp_path))
    raw = {
        row["offset_no"]: (row["record_key"], row["record_value"])
        for row in read_input_rows(awkward_dir, "trade_records")
    }
    clean = collect_tuples(
        spark.read.parquet(f"{tmp_path}/clean").select("offset_no", "price")
    )
    quarantined = collect_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine").select(
            "offset_no", "record_key", "record_value"
        )
    )
    assert sorted(row[0] for row in clean + quarantined) == sorted(raw)
    assert all(price > 0 for _, price in clean)
    assert all(raw[offset] == (key, value) for offset, key, value in quarantined)


def test_inspect_records_accepts_any_json_and_flags_empty_or_malformed_payloads(spark):
    cases = {
        '{"b":"1","":" x ","é":null,"a":{"k":[1]},"b":"2"}': (
            None,
            ["", "a", "b", "é"],
            [" x ", '{"k":[1]}', "2", None],
        ),
        "{}": (None, [], []),
        "[1]": (None, None, None),
        "null": (None, None, None),
        '"text"': (None, None, None),
        "": ("empty", None, None),
        None: ("empty", None, None),
        " ": ("malformed", None, None),
        "1,2": ("malformed", None, None),
        b'"\xff"': ("malformed", None, None),
    }
    records = make_df(
        spark,
        [make_record(offset, "", value) for offset, value in enumerate(cases)],
        "replay_records",
    )
    expected = [
        (offset, f"trades[0@{offset}]", None, *fields)
        for offset, fields in enumerate(cases.values())
    ]
    assert_rows_equal(inspect_records(records), expected)


def test_encoding_timestamped_rows_preserves_null_fields(spark):
    df = make_df(spark, [(3, None)], "idx bigint, price double")
    records = encode_records(
        add_record_timestamps(df, at(0), 0.25, ticker=""), "ticker", ["price", "ticker"]
    )
    assert collect_tuples(
        records.select("record_key", "record_value", "record_ts")
    ) == [(None, '{"price":null,"ticker":""}', at(0.75))]
    assert (
        add_record_timestamps(df).filter(col("record_ts") > current_timestamp()).count()
        == 1
    )


def test_watchlist_file_filters_ticks_without_duplicating_rows(spark, tmp_path):
    path = tmp_path / "watchlist.txt"
    path.write_bytes(
        "Alpha, X:A\r\n\nBeta, X:B\t,extra\nno comma\nAlpha again, X:A\n".encode()
    )
    watchlist = watchlist_symbols(read_watchlist_lines(spark, str(path)))
    assert_rows_equal(watchlist, [(1, "X:A"), (3, "X:B"), (5, "X:A")])
    ticks = make_df(spark, [("X:A",), ("x:a",), ("X:B ",), (None,)], "symbol string")
    assert_rows_equal(filter_watchlist(ticks, watchlist), [("X:A",)])
