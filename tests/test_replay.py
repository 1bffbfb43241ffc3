"""Test price file parsing and replay using Python's CSV reader and round trips."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import re

import pytest
from pyspark.sql.functions import col, transform

from tests.support import (
    SMALL_TASK_CONF,
    append_rows,
    assert_rows_equal,
    at,
    make_df,
    settings,
    read_input_rows,
    collect_tuples,
)
from tickweave.functions.csv_text import csv_fields, split_csv_lines
from tickweave.operators.replay import parse_price_lines
from tickweave.sources.price_files import read_price_lines
from tickweave.sources.series_csv import read_series_csv, write_series_csv

# Synthetic malformed CSV files.
EDGE_CASE_FILES = [
    "",
    ",Price,Volume",
    'Volume,ticker,Price,Price,timestamp\r\n1,old,2,3,then\r\n\r\n4\r\n"5,000", x ,6," 7 ",,surplus',
    ',Price,Volume,"No""te"\n+3, -1.5e2 ,.5,"two\nlines"\n1.0,NaN,inf\n99999999999999999999,1e999,0x10\n ,1d,5.\n,,\n',
]


@pytest.fixture(params=["sample", "odd"])
def files_dir(request, spark, data_dir, tmp_path):
    if request.param == "sample":
        return data_dir
    tickers = ["A", "A", None, ""]
    append_rows(
        tmp_path,
        "price_csv_files",
        [(i, tickers[i], at(i / 2), text) for i, text in enumerate(EDGE_CASE_FILES)],
    )
    return str(tmp_path)


def read_csv_rows(input_dir):
    for file in read_input_rows(input_dir, "price_csv_files"):
        for row_no, fields in enumerate(
            csv.DictReader(io.StringIO(file["csv_text"], newline=""))
        ):
            fields.pop(None, None)
            yield file, row_no, fields


def parse_number(text, number_type):
    try:
        value = number_type(text) if re.fullmatch(r"[-+0-9.eE ]+", text) else None
    except (TypeError, ValueError):
        return None
    return (
        value
        if value is not None
        and abs(value) < (2**63 if number_type is int else math.inf)
        else None
    )


def test_csv_splitting_matches_csv_module(spark):
    rng = random.Random(3)
    texts = {
        "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "a", " ", "é"], k=12))
        for _ in range(1500)
    }
    df = make_df(spark, [(text,) for text in texts], "text string")
    actual = dict(
        collect_tuples(
            df.select("text", transform(split_csv_lines(col("text")), csv_fields))
        )
    )
    assert actual == {
        text: [line for line in csv.reader(io.StringIO(text, newline="")) if line]
        for text in texts
    }


def test_large_file_split_across_tasks_preserves_row_order(spark, tiny_tasks, tmp_path):
    prices = random.Random(8).sample(range(10**6), 3000)
    (tmp_path / "large.csv").write_text(
        "Volume,Price\r\n" + "".join(f'"1,0",{price}\r\n\r\n' for price in prices)
    )
    (tmp_path / "small.csv").write_text('Note,Price,Volume\n"two\nlines",-1,2')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        parsed_df = parse_price_lines(read_price_lines(spark, str(tmp_path), "A"))
        expected = [
            (row_no, "A", None, price, None) for row_no, price in enumerate(prices)
        ]
        assert_rows_equal(parsed_df.drop("file_id"), [*expected, (0, "A", None, -1, 2)])


@pytest.mark.parametrize(
    "split",
    [{}, {**SMALL_TASK_CONF, "spark.sql.files.maxPartitionBytes": "600"}],
    ids=len,
)
def test_quoted_newlines_are_parsed_consistently_across_file_splits(
    spark, tmp_path, split
):
    random_text = "".join(
        random.Random(9).choices(['"', '"', ",", "\n", "\r\n", "a", "é"], k=5000)
    )
    text = f'Note,Price,Volume\n"two\n\nlines",10,1\n{random_text}a'
    (tmp_path / "prices.csv").write_bytes(text.encode())
    with settings(spark, split):
        rows = collect_tuples(
            read_price_lines(spark, str(tmp_path)).select("row_no", "fields", "header")
        )
    header, *lines = filter(None, csv.reader(io.StringIO(text, newline="")))
    assert sorted(rows) == [
        (row_no, fields, header) for row_no, fields in enumerate(lines)
    ]


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    symbols = [
        "",
        " pad ",
        '"',
        '""',
        "a,b",
        "back\\slash",
        "\\",
        "l\nf",
        "cr\r\nlf",
        "c\rr",
        "\t",
        "#",
        "null",
        "﻿架",
    ]
    rows = [(symbol, idx, 1e-7 / (idx + 3), None) for idx, symbol in enumerate(symbols)]
    write_series_csv(
        make_df(spark, rows, "training_series"), f"{tmp_path}/series", files=1
    )
    assert (
        next((tmp_path / "series").glob("*.csv"))
        .read_text()
        .startswith(",Price,Volume,Symbol\n")
    )
    raw_rows = collect_tuples(read_series_csv(spark, f"{tmp_path}/series"))
    typed_rows = [
        (symbol, int(idx), float(price), volume or None)
        for idx, price, volume, symbol in raw_rows
    ]
    assert sorted(typed_rows) == sorted(rows)
