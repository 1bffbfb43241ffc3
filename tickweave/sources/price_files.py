"""Parse price CSV files, each with its own header, into one row per data line.

Each row has `file_id`, `ticker`, `replay_start`, a zero-based `row_no`, the file's `header` and the
line's `fields`. The last two are string arrays. Empty lines are skipped.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickweave.functions.csv_text import csv_fields, split_csv_lines, ends_inside_quotes
from tickweave.functions.evaluation import with_column_no_pushdown
from tickweave.plans.lookups import join_skew_aware
from tickweave.plans.ordering import BlockOrdering, running_last, running_sum
from tickweave.plans.scratch import materialize

LINE_POSITION_COLUMNS = ("split", "line_id")


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode one row per file, with its contents in `csv_text`, into one row per data line."""
    lines = col("_lines")
    split_df = with_column_no_pushdown(
        files_df, "_lines", split_csv_lines(col("csv_text"))
    )
    exploded_df = split_df.withColumn("header", csv_fields(get(lines, 0))).select(
        "*", posexplode(F.slice(lines, 2, size(lines))).alias("row_no", "_line")
    )
    parsed_df = exploded_df.withColumns(
        {"row_no": col("row_no").cast("bigint"), "fields": csv_fields(col("_line"))}
    )
    return parsed_df.drop("csv_text", "_lines", "_line")


def read_price_lines(
    spark: SparkSession,
    path: str,
    ticker: str | None = None,
    replay_start: datetime | None = None,
) -> DataFrame:
    """Read the data lines of the CSV files at `path` for replay as `ticker` from `replay_start` (default: now).

    `file_id` is a hash of the file path. Files of any size are split across tasks, and quoted fields
    may contain newlines regardless of where the input splits fall.
    """
    raw_df = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_id"),
        "value",
    )
    # Line IDs depend on the input splits, so materialize them to keep them stable across scans.
    lines_df = _reassemble_lines(materialize(raw_df)).withColumn(
        "fields", csv_fields(regexp_replace("value", r"\r\z", ""))
    )
    headers_df = lines_df.filter(col("row_no") < 0).select(
        "file_id", col("fields").alias("header")
    )
    data_df = join_skew_aware(
        lines_df.filter(col("row_no") >= 0).drop("value"),
        headers_df,
        "row_no",
        keys=("file_id",),
    )
    replay_cols = {
        "ticker": lit(ticker).cast("string"),
        "replay_start": lit(replay_start or datetime.now(UTC)),
    }
    return data_df.withColumns(replay_cols)


def _reassemble_lines(raw_df: DataFrame) -> DataFrame:
    """Merge line fragments split at quoted newlines, and number the lines starting at -1 for the header.

    Each fragment preserves the in-quotes state, toggles it, or resets it to a fixed value. The state at
    the start of a fragment is therefore determined by the last reset and the number of toggles since.
    """
    value = col("value")
    opens_quote = col("_opens")
    stays_quoted = col("_stays_open")
    quote_flags = {
        "_opens": ends_inside_quotes(value),
        "_stays_open": ends_inside_quotes(concat(lit('"'), value)),
    }
    ordering = BlockOrdering(raw_df, LINE_POSITION_COLUMNS, keys=("file_id",))
    toggle_count = running_sum((opens_quote & ~stays_quoted).cast("int")).before()
    counted_df = ordering.staged(
        ordering.running(raw_df.withColumns(quote_flags), _flips=toggle_count)
    )
    last_reset = running_last(
        when(
            opens_quote == stays_quoted, opens_quote.cast("int") + zeroifnull("_flips")
        )
    ).before()
    is_continuation = (zeroifnull("_setting") + zeroifnull("_flips")) % 2 == 1
    fragments_df = ordering.running(
        ordering.blocked(counted_df), _setting=last_reset
    ).filter(is_continuation | ~value.isin("", "\r"))
    numbered_df = ordering.running(
        fragments_df, _lines=running_sum((~is_continuation).cast("int"))
    )
    line_cols = [
        (col("_lines") - 2).alias("row_no"),
        (is_continuation | opens_quote).alias("is_cut"),
    ]
    fragments_df = materialize(
        numbered_df.select("file_id", *LINE_POSITION_COLUMNS, "value", *line_cols)
    )
    merged_value = array_join(
        sort_array(collect_list(struct(*LINE_POSITION_COLUMNS, "value")))["value"], "\n"
    )
    merged_df = (
        fragments_df.filter("is_cut")
        .groupBy("file_id", "row_no")
        .agg(merged_value.alias("value"))
    )
    return fragments_df.filter("not is_cut").select(*merged_df.columns).union(merged_df)
