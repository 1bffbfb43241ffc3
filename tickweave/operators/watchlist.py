"""Parse and apply the watchlist of subscribed symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, regexp_replace, split, when

from tickweave.plans.lookups import apply_join_hint

TRIM_WHITESPACE_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def watchlist_symbols(lines: DataFrame) -> DataFrame:
    """Parse `name, symbol` lines into `line_no` and `symbol`. Lines without a comma are skipped."""
    raw_symbol = get(split("line_text", ","), 1)
    return lines.filter(col("line_text").contains(",")).select(
        "line_no",
        regexp_replace(raw_symbol, TRIM_WHITESPACE_PATTERN, "").alias("symbol"),
    )


def filter_watchlist(
    df: DataFrame, watchlist: DataFrame, on: str = "symbol"
) -> DataFrame:
    """Keep rows whose `on` column exactly matches a watchlist symbol. `df` may be batch or streaming."""
    symbols = watchlist.select(col("symbol").alias("_subscribed"))
    return df.join(
        apply_join_hint(symbols, symbols.count()),
        col(on) == col("_subscribed"),
        "left_semi",
    )


def summarize_watchlist_activity(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count watchlist entries and ticks per symbol, and classify it as `active`, `silent` or `unlisted`."""
    combined = ticks.select("symbol", "record_ts").unionByName(
        watchlist, allowMissingColumns=True
    )
    status = (
        when(col("ticks") == 0, "silent")
        .when(col("listings") == 0, "unlisted")
        .otherwise("active")
    )
    return (
        combined.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            count("line_no").alias("listings"),
            count("record_ts").alias("ticks"),
            F.max("record_ts").alias("last_ts"),
        )
        .withColumn("status", status)
    )
