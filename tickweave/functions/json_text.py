"""Strict JSON parsing on top of `from_json`.

By default `from_json` accepts single quotes and NaN, and ignores anything after the first value.
Feeds do send truncated and concatenated messages, so these helpers accept only well-formed JSON.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    is_valid_utf8,
    lit,
    map_entries,
    octet_length,
    reverse,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from tickweave.functions.evaluation import bind, with_column_no_pushdown

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Regexes matching the variant types accepted for each numeric SQL type.
NUMERIC_TYPE_PATTERNS = {"bigint": "^BIGINT", "double": "^(BIGINT|DECIMAL|DOUBLE)"}


def parse_json_value(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null unless it is exactly one well-formed value of that type."""
    return _parse_strict(text, data_type, lambda value: value)


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON value of any type. Never returns null."""
    return _parse_strict(text, "string", lambda value: lit(True)).isNotNull()


def with_json_fields(
    df: DataFrame, output_col: str, text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Add a struct column of top-level JSON fields, which is null unless `text` is a well-formed object.

    `fields` maps field names to `string`, `bigint` or `double`. A numeric field with the wrong JSON
    type becomes null without affecting the others. For duplicate keys, the last value is kept.
    Flat, correctly typed objects are parsed once; only the rare remaining inputs fall back to a
    second, variant-based parse.
    """
    fields = {**fields, "_corrupt": "string"}
    schema = ", ".join(f"`{field}` {data_type}" for field, data_type in fields.items())
    fast_parse = from_json(
        text, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt"}
    )
    parsed_df = df.withColumn(
        "_flat", when(_ends_at_first_brace(text) & is_valid_utf8(text), fast_parse)
    )
    valid_struct = when(col("_flat")["_corrupt"].isNull(), col("_flat"))
    return with_column_no_pushdown(
        parsed_df,
        output_col,
        coalesce(valid_struct, _parse_variant_fields(text, fields)),
    ).drop("_flat")


def get_string_field(text: Column, field_name: str) -> Column:
    """Extract a top-level field from a JSON object, returning null unless it is a string."""
    return bind(
        from_json(text, f"`{field_name}` variant", STRICT_JSON_OPTIONS)[field_name],
        lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
    )


def parse_object_entries(text: Column) -> Column:
    """Parse a JSON object into (key, value) string pairs sorted by key, or null for any other input.

    Strings are unescaped and other values remain JSON. For duplicate keys, the last value is kept.
    """

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: array_position(entries.key, entry.key) == index + 1,
        )

    reversed_entries = reverse(
        map_entries(parse_json_value(text, "map<string, string>"))
    )
    return sort_array(bind(reversed_entries, deduplicate_keys))


def to_json_with_nulls(value: Column) -> Column:
    """Serialise a struct or map to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def _ends_at_first_brace(text: Column) -> Column:
    """Check whether the only closing brace is the last byte, which rules out trailing data after an object."""
    without_last_byte = substring(
        text.cast("binary"), lit(1), octet_length(text) - 1
    ).cast("string")
    return text.endswith("}") & ~without_last_byte.contains("}")


def _parse_strict(
    text: Column, data_type: str, transform: Callable[[Column], Column]
) -> Column:
    """Parse `text` as the first element of `[text,null]`, so that trailing data causes a parse error.

    Trailing data such as `,null]` could close the wrapper array early. Input that may contain it must
    also parse to three elements when padded with a second null.
    """

    def parse_padded(null_count: int) -> Column:
        return from_json(
            concat(lit("["), text, lit(",null" * null_count + "]")),
            f"array<{data_type}>",
            STRICT_JSON_OPTIONS,
        )

    is_wrapper_intact = ~text.rlike(r"null\s*]") | (size(parse_padded(2)) == 3)
    return when(
        is_valid_utf8(text) & is_wrapper_intact,
        bind(
            parse_padded(1),
            lambda elements: when(
                (size(elements) == 2) & elements[1].isNull(), transform(elements[0])
            ),
        ),
    )


def _parse_variant_fields(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse `fields` from arbitrary input, reading numeric fields as variants and then validating their types."""
    schema = ", ".join(
        f"`{name}`: {'variant' if data_type in NUMERIC_TYPE_PATTERNS else data_type}"
        for name, data_type in fields.items()
    )

    def cast_field(value: Column, data_type: str) -> Column:
        if data_type not in NUMERIC_TYPE_PATTERNS:
            return value
        is_number = schema_of_variant(value).rlike(NUMERIC_TYPE_PATTERNS[data_type])
        return when(is_number, value.try_cast(data_type))

    def cast_struct(parsed: Column) -> Column:
        columns = [
            cast_field(parsed[name], data_type).alias(name)
            for name, data_type in fields.items()
        ]
        return when(parsed.isNotNull(), struct(*columns))

    return bind(parse_json_value(text, f"struct<{schema}>"), cast_struct)
