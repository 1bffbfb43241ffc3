"""Parsing of CSV text whose schema varies between files.

Spark's CSV reader and `from_csv` apply a single schema to all input, so they cannot be used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

# Commas and line breaks are literal only within quotes opened at the start of a field, where "" is an escaped quote.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
LINE_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)\r?+(?:\n|\z)"
UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)


def split_csv_lines(text: Column) -> Column:
    """Split CSV text into non-empty lines on unquoted LF or CRLF."""
    return array_remove(regexp_extract_all(text, lit(LINE_PATTERN), 1), "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing quotes and preserving whitespace."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({FIELD_PATTERN})"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether a possibly partial CSV line ends inside an unclosed quoted field."""
    return text.contains('"') & text.rlike(UNCLOSED_QUOTE_PATTERN)


def find_field_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the last occurrence of `name` in the header, or null if absent."""
    return size(header) - nullif(array_position(reverse(header), name), lit(0))


def _unquote(field: Column) -> Column:
    quoted, rest = (
        regexp_extract(field, rf'(?s)"({QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), rest)
    ).otherwise(field)
