"""Export series to CSV and read the exports back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.functions.numbers import floor_div
from tickweave.session import get_shuffle_partitions

# Maps column names to CSV header names. The row index comes first and is unnamed.
EXPORT_HEADER = {"idx": "", "price": "Price", "volume": "Volume", "symbol": "Symbol"}
ROWS_PER_SEGMENT = 1_000_000

# Standard CSV quoting, with whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_series_csv(series_df: DataFrame, path: str, files: int | None = None) -> None:
    """Export series to a new directory of at most `files` CSV files (default: one per shuffle partition).

    Each file has a header and is sorted by `symbol` and `idx`. Symbols are split only at multiples of
    `ROWS_PER_SEGMENT`, and segments are hash-partitioned across files, so the layout is deterministic.
    """
    segment_id = floor_div("idx", ROWS_PER_SEGMENT)
    (
        series_df.repartition(
            files or get_shuffle_partitions(series_df.sparkSession),
            "symbol",
            segment_id,
        )
        .sortWithinPartitions("symbol", "idx")
        .select(*[col(column).alias(name) for column, name in EXPORT_HEADER.items()])
        .write.options(**CSV_OPTIONS, emptyValue="")
        .csv(path)
    )


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported series as the non-null string columns `idx`, `price`, `volume` and `symbol`."""
    schema = ", ".join(f"{column} string" for column in EXPORT_HEADER)
    df = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
    return df.fillna("")
