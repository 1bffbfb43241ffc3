"""Data quality checks for the feed and the trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from tickweave.functions.times import (
    DAY,
    HOUR,
    add_time_steps,
    floor_time,
    is_epoch_within_tolerance,
)
from tickweave.operators.frames import classify_frames, is_trade
from tickweave.operators.records import parse_trades, add_symbol
from tickweave.plans.ordering import BlockOrdering, running_max

TRADE_KEY_COLUMNS = ("symbol", "price", "volume", "unix_timestamp")

# Quantile rank error is at most 1/2000; 2**14 HyperLogLog registers give about 0.8% standard error.
QUANTILE_ACCURACY = 2000
HLL_LG_CONFIG_K = 14


def count_frames_by_hour(frames: DataFrame) -> DataFrame:
    """Count frames and their trades per UTC hour and frame status."""
    nullable_trade_count = when(
        col("status") == "trade", array_size(F.filter("elements", is_trade))
    )
    trade_count = zeroifnull(nullable_trade_count).cast("bigint")
    return (
        classify_frames(frames)
        .select(
            floor_time("received_at", HOUR).alias("hour_start"),
            "status",
            trade_count.alias("_trades"),
        )
        .groupBy("hour_start", "status")
        .agg(
            count("*").alias("frames"),
            F.sum("_trades").alias("trades"),
            F.max("_trades").alias("max_trades"),
        )
    )


def validate_trades(records: DataFrame, max_skew_seconds: int = DAY) -> DataFrame:
    """Add the decoded trade fields and a `status`: `ok`, or the name of the first failed check."""
    symbol = col("symbol")
    price = col("price")
    volume = col("volume")
    status = (
        when(~col("well_formed"), "bad_payload")
        .when(symbol.isNull() | (symbol == ""), "no_symbol")
        .when(~symbol.eqNullSafe(col("ticker")), "symbol_mismatch")
        .when(price.isNull() | (price <= 0), "bad_price")
        .when(volume.isNull() | (volume < 0), "bad_volume")
        .when(
            ~is_epoch_within_tolerance(
                col("unix_timestamp"), "record_ts", max_skew_seconds
            ),
            "bad_time",
        )
        .otherwise("ok")
    )
    return parse_trades(records).withColumn("status", status).drop("well_formed")


def reconcile_ticks(feed_ticks: DataFrame, topic_ticks: DataFrame) -> DataFrame:
    """Count trades per symbol that are `matched`, only in the feed (`lost`) or only on the topic (`surplus`).

    Both sides are unioned and counted in one aggregation, so duplicate trades cannot cause join fan-out.
    """
    combined = feed_ticks.select(
        *TRADE_KEY_COLUMNS, lit(True).alias("_from_feed")
    ).unionByName(
        topic_ticks.select(*TRADE_KEY_COLUMNS, lit(False).alias("_from_feed"))
    )
    trade_counts = combined.groupBy(*TRADE_KEY_COLUMNS).agg(
        count_if("_from_feed").alias("_fed"),
        count_if(~col("_from_feed")).alias("_published"),
    )
    symbol_counts = trade_counts.groupBy("symbol").agg(
        F.sum("_fed").alias("feed_trades"),
        F.sum("_published").alias("topic_records"),
        F.sum(least("_fed", "_published")).alias("matched"),
    )
    matched = col("matched")
    return symbol_counts.withColumns(
        {
            "lost": col("feed_trades") - matched,
            "surplus": col("topic_records") - matched,
        }
    )


def find_late_records(
    records: DataFrame, bar_seconds: int = 15, lateness_seconds: int = 15
) -> DataFrame:
    """Return out-of-order records, with their lateness classified in `verdict`.

    `seen_ts` is the maximum event time among earlier offsets. Only a `window_finished` record can be
    dropped from live bars; the window of a `behind_watermark` record is still open.
    """
    arrivals = add_symbol(records).select("offset_no", "symbol", "record_ts")
    ordering = BlockOrdering(arrivals, order=("offset_no",), keys=())
    with_seen_ts = ordering.running(
        arrivals, seen_ts=running_max(col("record_ts")).before()
    )
    watermark = add_time_steps("seen_ts", -lateness_seconds)
    window_end = add_time_steps(floor_time("record_ts", bar_seconds), bar_seconds)
    verdict = (
        when(window_end <= watermark, "window_finished")
        .when(col("record_ts") < watermark, "behind_watermark")
        .otherwise("in_time")
    )
    return with_seen_ts.filter(col("record_ts") < col("seen_ts")).withColumn(
        "verdict", verdict
    )


def compute_ingest_lag(ticks: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of trade-to-record latency per symbol."""
    valid_ticks = ticks.filter(col("symbol").isNotNull() & (col("unix_timestamp") >= 0))
    lag_ms = unix_millis("record_ts") - col("unix_timestamp")
    quantile_levels = {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
    summary = valid_ticks.groupBy("symbol").agg(
        count("*").alias("ticks"),
        percentile_approx(
            lag_ms, list(quantile_levels.values()), QUANTILE_ACCURACY
        ).alias("_quantiles"),
        F.max(lag_ms).alias("max_lag_ms"),
    )
    quantiles = [
        least(col("_quantiles")[i], "max_lag_ms").alias(name)
        for i, name in enumerate(quantile_levels)
    ]
    return summary.select("symbol", "ticks", *quantiles, "max_lag_ms")


def estimate_feed_cardinality(ticks: DataFrame) -> DataFrame:
    """Count ticks and estimate distinct symbols and trades, per UTC hour and overall (null hour).

    The overall row merges the hourly HyperLogLog sketches instead of rescanning the ticks.
    """
    distinct_keys = {"symbols": ("symbol",), "trades": TRADE_KEY_COLUMNS}
    sketches = [
        hll_sketch_agg(xxhash64(*columns), HLL_LG_CONFIG_K).alias(name)
        for name, columns in distinct_keys.items()
    ]
    hourly = (
        ticks.dropna(subset=list(TRADE_KEY_COLUMNS))
        .groupBy(floor_time("record_ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("ticks"), *sketches)
    )
    overall = hourly.agg(
        zeroifnull(F.sum("ticks")).alias("ticks"),
        *[hll_union_agg(name).alias(name) for name in distinct_keys],
    )
    estimates = {name: hll_sketch_estimate(name) for name in distinct_keys}
    return hourly.unionByName(overall, allowMissingColumns=True).withColumns(estimates)
