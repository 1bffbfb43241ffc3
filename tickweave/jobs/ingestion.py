"""Jobs that decode the feed and the trade topic and monitor their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickweave.jobs.inputs import load_trade_ticks
from tickweave.operators import quality
from tickweave.operators.frames import frames_to_records
from tickweave.operators.records import (
    TICK_COLUMNS,
    decode_ticks,
    parse_trades,
    add_symbol,
)
from tickweave.operators.watchlist import (
    filter_watchlist,
    summarize_watchlist_activity,
    watchlist_symbols,
)
from tickweave.plans.scratch import materialize, new_scratch_path, write_and_reload
from tickweave.sources.tables import repartition_for_parsing, read_table


def decode_trade_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode every trade topic record into a typed tick and write the result to `ticks`."""
    output = output or new_scratch_path(spark, "decoded")
    return write_and_reload(load_trade_ticks(spark, data_dir), f"{output}/ticks")


def parse_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the symbol from each line of the watchlist file."""
    return watchlist_symbols(read_table(spark, data_dir, "watchlist_lines"))


def watchlist_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the records for watchlist symbols, filtering out other records before parsing."""
    records_df = add_symbol(
        repartition_for_parsing(read_table(spark, data_dir, "trade_records"))
    )
    return decode_ticks(filter_watchlist(records_df, parse_watchlist(spark, data_dir)))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watchlist symbols with traded symbols to find inactive and missing subscriptions."""
    records_df = add_symbol(read_table(spark, data_dir, "trade_records"))
    return summarize_watchlist_activity(records_df, parse_watchlist(spark, data_dir))


def audit_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed frames by hour and ingestion status (accepted, or the reason they were skipped)."""
    return quality.count_frames_by_hour(
        repartition_for_parsing(read_table(spark, data_dir, "feed_frames"))
    )


def validate_ticks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid ticks to `clean` and invalid records to `quarantine`, and return each record's status."""
    output = output or new_scratch_path(spark, "validated")
    is_valid = col("status") == "ok"
    raw_columns = [
        when(~is_valid, col(name)).alias(name)
        for name in ("record_key", "record_value")
    ]
    validated_df = quality.validate_trades(
        repartition_for_parsing(read_table(spark, data_dir, "trade_records"))
    )
    validated_df = materialize(
        validated_df.select(*TICK_COLUMNS, *raw_columns, "status")
    )
    valid_df = write_and_reload(
        validated_df.filter(is_valid).select(*TICK_COLUMNS), f"{output}/clean"
    )
    invalid_df = validated_df.filter(~is_valid).select(
        "offset_no", "record_key", "record_value", "record_ts", "status"
    )
    quarantine_df = add_symbol(write_and_reload(invalid_df, f"{output}/quarantine"))
    valid_status_df = valid_df.select("offset_no", "symbol", lit("ok").alias("status"))
    return valid_status_df.unionByName(quarantine_df.select(*valid_status_df.columns))


def reconcile_feed_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades lost or duplicated between the feed and the topic, per symbol."""
    feed_trades_df = parse_trades(
        frames_to_records(
            repartition_for_parsing(read_table(spark, data_dir, "feed_frames"))
        )
    )
    return quality.reconcile_ticks(feed_trades_df, load_trade_ticks(spark, data_dir))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-order records and whether streaming bar aggregation could have dropped them."""
    return quality.find_late_records(read_table(spark, data_dir, "trade_records"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade-to-topic latency per symbol, to help tune the watermark delay."""
    return quality.compute_ingest_lag(load_trade_ticks(spark, data_dir))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and trades in the topic, per hour and overall."""
    return quality.estimate_feed_cardinality(load_trade_ticks(spark, data_dir))
