"""Feed frames: JSON messages such as `{"type": "trade", "data": [trade, ...]}`.

Frames have the columns `frame_id`, `received_at` and `frame_text`. Nothing here shuffles, and all
of it works on batches and streams alike.
"""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    when,
    zip_with,
)

from tickweave.functions.evaluation import with_column_no_pushdown
from tickweave.functions.json_text import parse_json_value, get_string_field

FRAME_TYPE = "struct<type: string, data: array<string>>"
FRAME_ORDER_COLUMNS = ("frame_id", "trade_no")

# Literal and escaped encodings of a JSON string that starts with an opening brace.
BRACE_STRING_PREFIXES = ('"{', r'"\u007b', r'"\u007B')
# Captures the text before the next number outside a string, then the number. Assumes well-formed JSON.
NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's `status` and the `elements` of its data array as strings.

    The status is `trade` for a valid frame. Otherwise it names the first failed check: `empty`,
    `malformed`, `no_type`, `other_type` or `no_data`. Use `is_trade` to identify trade elements.
    """
    text, frame = col("frame_text"), col("_frame")
    status = (
        when(text.isNull() | (text == ""), "empty")
        .when(frame.isNull(), "malformed")
        .when(frame["type"].isNull(), "no_type")
        .when(frame["type"] != "trade", "other_type")
        .when(frame["data"].isNull(), "no_data")
        .otherwise("trade")
    )
    classification = struct(
        status.alias("status"),
        _repair_parsed_elements(frame["data"], text).alias("elements"),
    )
    parsed = frames.withColumn("_frame", parse_json_value(text, FRAME_TYPE))
    return with_column_no_pushdown(parsed, "_frame", classification).select(
        *frames.columns, "_frame.*"
    )


def is_trade(element: Column) -> Column:
    """Return whether an entry of a frame's `elements` is a JSON object."""
    return element.startswith("{")


def filter_trade_frames(frames: DataFrame) -> DataFrame:
    """Return the well-formed frames of type `trade`, with their `elements`."""
    return classify_frames(frames).filter(col("status") == "trade").drop("status")


def explode_trades(trade_frames: DataFrame) -> DataFrame:
    """Explode frames into one record per trade, keyed by symbol. The value retains all trade fields."""
    value = col("record_value")
    trades = trade_frames.select(
        "frame_id",
        col("received_at").alias("record_ts"),
        posexplode("elements").alias("trade_no", "record_value"),
    )
    keyed = with_column_no_pushdown(
        trades.filter(is_trade(value)), "record_key", _extract_symbol(value)
    )
    return keyed.select(
        "frame_id", "trade_no", "record_key", "record_value", "record_ts"
    )


def frames_to_records(frames: DataFrame) -> DataFrame:
    """Convert raw frames to topic records. `FRAME_ORDER_COLUMNS` defines their order."""
    return explode_trades(filter_trade_frames(frames))


def _repair_parsed_elements(elements: Column, text: Column) -> Column:
    """Fix two artifacts of parsing elements as strings by reparsing the rare frames that may be affected.

    A string that starts with a brace looks like an object once unquoted, so it is set to null. A number that
    overflows a double becomes the string "Infinity", so numbers are round-tripped as marker-prefixed strings.
    """
    has_brace_string = reduce(operator.or_, map(text.contains, BRACE_STRING_PREFIXES))
    needs_reparse = has_brace_string | array_join(elements, "").contains('Infinity"')
    sanitized_text = regexp_replace(
        text, "|".join(map(re.escape, BRACE_STRING_PREFIXES)), '"_'
    )
    marker = sha2(text, 256)
    marked_text = regexp_replace(
        text, lit(NEXT_NUMBER_PATTERN), concat(lit('$1"'), marker, lit('$2"'))
    )

    def restore_element(element: Column, sanitized_element: Column) -> Column:
        return when(
            is_trade(sanitized_element),
            regexp_replace(element, concat(lit('"'), marker, lit('([^"]*)"')), "$1"),
        )

    repaired = zip_with(
        *(
            parse_json_value(variant, FRAME_TYPE)["data"]
            for variant in (marked_text, sanitized_text)
        ),
        restore_element,
    )
    return when(needs_reparse, repaired).otherwise(elements)


def _extract_symbol(trade: Column) -> Column:
    """Return the trade's `s` field if it is a string, otherwise null.

    `from_json` has already reserialized the trade without whitespace. Nearly all trades are flat and
    have no escapes, so the symbol can usually be extracted as a substring without reparsing.
    """
    after_key = substring_index(trade, '"s":', -1)
    fast_path_symbol = when(
        after_key.startswith('"'),
        substring_index(substring_index(after_key, '"', 2), '"', -1),
    )
    is_flat = octet_length(substring_index(trade, "{", -1)) == octet_length(trade) - 1
    return when(is_flat & ~trade.contains("\\"), fast_path_symbol).otherwise(
        get_string_field(trade, "s")
    )
