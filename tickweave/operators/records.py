"""Encode and decode topic records, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    nullif,
    struct,
    unix_millis,
    when,
)

from tickweave.functions.evaluation import with_column_no_pushdown
from tickweave.functions.json_text import (
    is_valid_json,
    parse_object_entries,
    to_json_with_nulls,
    with_json_fields,
)
from tickweave.functions.times import add_time_steps

# Trade payload schema: symbol, price, epoch milliseconds and volume.
TRADE_FIELDS = {"s": "string", "p": "double", "t": "bigint", "v": "double"}

TICK_COLUMNS = (
    "offset_no",
    "symbol",
    "price",
    "volume",
    "unix_timestamp",
    "ticker",
    "record_ts",
)

# Series are interleaved when published: the first row of each, then the second, and so on.
SERIES_ORDER = ("idx", "symbol")


def key_text() -> Column:
    """Return the record key as a string, or null if it is empty."""
    return nullif(col("record_key").cast("string"), lit(""))


def add_symbol(records: DataFrame) -> DataFrame:
    """Add `symbol` from the unmodified record key, without parsing the payload."""
    return records.withColumn("symbol", col("record_key").cast("string"))


def parse_trades(records: DataFrame) -> DataFrame:
    """Add `symbol`, the typed trade fields and `well_formed`, which is true if the value is a JSON object."""
    trade = col("_trade")
    parsed = with_json_fields(
        add_symbol(records), "_trade", col("record_value").cast("string"), TRADE_FIELDS
    )
    fields = {
        "price": trade["p"],
        "volume": trade["v"],
        "unix_timestamp": trade["t"],
        "ticker": trade["s"],
        "well_formed": trade.isNotNull(),
    }
    return parsed.withColumns(fields).drop("_trade")


def decode_ticks(
    records: DataFrame, keep: Sequence[str] = (), drop_invalid: bool = False
) -> DataFrame:
    """Decode each trade record into a tick, passing through the columns in `keep`.

    Malformed payloads and mistyped fields yield nulls. With `drop_invalid`, ticks with a null symbol or
    price are dropped. `symbol` comes from the key and may differ from the payload's `ticker`.
    """
    ticks = parse_trades(records).select(*dict.fromkeys([*TICK_COLUMNS, *keep]))
    return ticks.dropna(subset=["symbol", "price"]) if drop_invalid else ticks


def encode_records(
    df: DataFrame, key: Column | str, value: Column | Sequence[str]
) -> DataFrame:
    """Add `record_key` (null if empty) and `record_value`, a struct, map or named columns serialized as JSON."""
    key = col(key) if isinstance(key, str) else key
    value = value if isinstance(value, Column) else struct(*value)
    return df.withColumns(
        {"record_key": nullif(key, lit("")), "record_value": to_json_with_nulls(value)}
    )


def add_record_timestamps(
    df: DataFrame,
    start: Column | datetime | None = None,
    step_seconds: float = 1,
    position: str = "idx",
    ticker: str | None = None,
) -> DataFrame:
    """Add a `record_ts` derived from each row's position, and optionally a constant `ticker`.

    Position 0 maps to `start`, which defaults to the query's current timestamp.
    """
    start_ts = current_timestamp() if start is None else lit(start)
    timestamped = df.withColumn(
        "record_ts", add_time_steps(start_ts, col(position), step_seconds)
    )
    return (
        timestamped if ticker is None else timestamped.withColumn("ticker", lit(ticker))
    )


def series_to_records(
    series: DataFrame, start: datetime, step_seconds: float = 1
) -> DataFrame:
    """Convert stored series to trade records so that historical data can be replayed through the live jobs."""
    trade = struct(
        col("symbol").alias("s"),
        col("price").alias("p"),
        unix_millis("record_ts").alias("t"),
        col("volume").alias("v"),
    )
    records = encode_records(
        add_record_timestamps(series, start, step_seconds), "symbol", trade
    )
    return records.select(*SERIES_ORDER, "record_key", "record_value", "record_ts")


def inspect_records(records: DataFrame) -> DataFrame:
    """Return a human-readable log entry per record, without assuming a payload schema.

    `error` is `empty` or `malformed` for a value that cannot be parsed. For a JSON object,
    `field_names` and `field_values` list its top-level fields, sorted by name.
    """
    text = col("record_value").cast("string")
    entries = col("_entries")
    error = when(text.isNull() | (text == ""), "empty").when(
        entries.isNull() & ~is_valid_json(text), "malformed"
    )
    return with_column_no_pushdown(
        records, "_entries", parse_object_entries(text)
    ).select(
        "offset_no",
        concat(
            "topic", lit("["), "partition_no", lit("@"), "offset_no", lit("]")
        ).alias("locator"),
        key_text().alias("key_text"),
        error.alias("error"),
        entries["key"].alias("field_names"),
        entries["value"].alias("field_values"),
    )
