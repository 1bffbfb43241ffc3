"""Replay price files by converting CSV rows to keyed JSON records in which every field is a string.

The input is the files' data lines, as read by `tickweave.sources.price_files`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    create_map,
    get,
    lit,
    map_concat,
    map_from_arrays,
    struct,
    transform,
    when,
)

from tickweave.functions.csv_text import find_field_index
from tickweave.functions.evaluation import with_column_no_pushdown
from tickweave.functions.json_text import get_string_field, with_json_fields
from tickweave.functions.numbers import parse_decimal, parse_integer
from tickweave.functions.times import format_iso_timestamp
from tickweave.operators.records import (
    SERIES_ORDER,
    encode_records,
    key_text,
    add_record_timestamps,
)
from tickweave.plans.ordering import BlockOrdering, running_last, running_sum
from tickweave.sources.series_csv import EXPORT_HEADER

# Maps each raw text column to the header name of the price file field it holds.
TEXT_FIELDS = {"index_text": "", "price_text": "Price", "volume_text": "Volume"}
METADATA_FIELDS = ("ticker", "timestamp")
FILE_TAGS = ("file_id", "row_no")
FILE_ORDER = ("record_ts", *FILE_TAGS)

ROW_INDEX_PATTERN = r"\A[0-9]{1,18}\z"
UNQUOTED_NUMBER_PATTERN = r'"\s*:\s*[-0-9]'


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into numeric `idx`, `price` and `volume`; missing or unparseable fields are null."""
    text_columns = {name: _get_field(field) for name, field in TEXT_FIELDS.items()}
    return lines.withColumns(text_columns).select(
        "file_id", "row_no", "ticker", *_build_typed_columns()
    )


def price_lines_to_records(
    lines: DataFrame, step_seconds: float = 1, own_symbols: bool = False
) -> DataFrame:
    """Convert lines to records spaced `step_seconds` apart, with every field in the file's header.

    With `own_symbols`, a line that has a symbol field, as in exported files, is keyed by that symbol
    and timestamped from its own row index.
    """
    field_names = array_except("header", lit(list(METADATA_FIELDS)))
    symbol = when(lit(own_symbols), _get_field(EXPORT_HEADER["symbol"]))
    index = when(symbol.isNotNull(), parse_integer(_get_field(EXPORT_HEADER["idx"])))
    indexed = lines.withColumns(
        {"ticker": coalesce(symbol, "ticker"), "idx": coalesce(index, "row_no")}
    )
    timestamped = add_record_timestamps(indexed, col("replay_start"), step_seconds)
    return _to_records(
        timestamped,
        map_from_arrays(field_names, transform(field_names, _get_field)),
        *FILE_TAGS,
    )


def exported_rows_to_records(
    exported: DataFrame, start: datetime, step_seconds: float = 1
) -> DataFrame:
    """Convert `read_series_csv` rows to records keyed by symbol. Each series begins at `start`."""
    fields = create_map(
        *[
            part
            for column, name in EXPORT_HEADER.items()
            for part in (lit(name), column)
        ]
    )
    rows = exported.withColumns(
        {"_fields": fields, "ticker": col("symbol"), "idx": col("idx").cast("bigint")}
    )
    return _to_records(
        add_record_timestamps(rows, start, step_seconds), col("_fields"), *SERIES_ORDER
    )


def decode_replay(records: DataFrame) -> DataFrame:
    """Add the replayed fields as text and as numbers, and `symbol` from the key. Supports batch and streaming."""
    text = col("record_value").cast("string")
    row = col("_row")
    schema = dict.fromkeys([*TEXT_FIELDS.values(), *METADATA_FIELDS], "string")

    def get_string_or_null(field: str) -> Column:
        # Unquoted JSON numbers also parse as strings, so records that contain one need a strict type check.
        needs_type_check = row[field].isNotNull() & col("_has_number")
        return when(needs_type_check, get_string_field(text, field)).otherwise(
            row[field]
        )

    parsed = with_json_fields(records, "_row", text, schema)
    text_struct = struct(
        *[get_string_or_null(field).alias(name) for name, field in TEXT_FIELDS.items()]
    )
    validated = with_column_no_pushdown(
        parsed.withColumn("_has_number", text.rlike(UNQUOTED_NUMBER_PATTERN)),
        "_texts",
        text_struct,
    )
    flattened = validated.select(
        *records.columns,
        key_text().alias("symbol"),
        row["ticker"].alias("ticker"),
        "_texts.*",
        row["timestamp"].alias("stamp_text"),
    )
    return flattened.select("*", *_build_typed_columns())


def summarize_replay_passes(records: DataFrame) -> DataFrame:
    """Split a looping replay into passes over its file and count the rows `missing` from each.

    A new pass starts whenever a ticker's row index does not increase. Records are deduplicated first.
    """
    keyed = records.select(
        "offset_no", "record_key", "record_value", "record_ts"
    ).filter(key_text().isNotNull())
    deduplicated = (
        decode_replay(keyed)
        .filter(col("index_text").rlike(ROW_INDEX_PATTERN))
        .select("symbol", "record_ts", "offset_no", "idx")
        .distinct()
    )
    ordering = BlockOrdering(
        keyed.withColumn("symbol", key_text()), order=("record_ts", "offset_no")
    )
    with_previous = ordering.running(
        ordering.blocked(ordering.staged(deduplicated)),
        _previous=running_last(col("idx")).before(),
    )
    restart_flag = when(col("idx") <= col("_previous"), 1).otherwise(0)
    passes = (
        ordering.running(with_previous, pass_no=running_sum(restart_flag))
        .groupBy(col("symbol").alias("ticker"), "pass_no")
        .agg(
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
            F.min("idx").alias("first_idx"),
            F.max("idx").alias("last_idx"),
            count("*").alias("records"),
        )
    )
    return passes.withColumn(
        "missing", col("last_idx") - col("first_idx") + 1 - col("records")
    )


def _get_field(name: Column | str) -> Column:
    return get("fields", find_field_index(col("header"), name))


def _build_typed_columns() -> list[Column]:
    return [
        parse_integer(col("index_text")).alias("idx"),
        parse_decimal(col("price_text")).alias("price"),
        parse_decimal(col("volume_text")).alias("volume"),
    ]


def _to_records(df: DataFrame, fields: Column, *passthrough_columns: str) -> DataFrame:
    metadata = map_from_arrays(
        lit(list(METADATA_FIELDS)), array("ticker", format_iso_timestamp("record_ts"))
    )
    records = encode_records(df, "ticker", map_concat(fields, metadata))
    return records.select(
        *passthrough_columns, "record_key", "record_value", "record_ts"
    )
