"""Reader for the watchlist, a small text file with one `name, symbol` subscription per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, split


def read_watchlist_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the file as one row per line, with a one-based `line_no` and `line_text`."""
    lines = posexplode(split("value", r"\r\n|\r|\n")).alias("at", "line_text")
    numbered_df = spark.read.text(path, wholetext=True).select(lines)
    return numbered_df.select(
        (col("at") + 1).cast("bigint").alias("line_no"), "line_text"
    )
