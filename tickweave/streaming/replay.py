"""Replay pipeline: export series to CSV, publish the files to a topic, and decode it into typed ticks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.operators.records import SERIES_ORDER
from tickweave.operators.replay import decode_replay, exported_rows_to_records
from tickweave.sources.series_csv import read_series_csv, write_series_csv
from tickweave.sources.sinks import drain_to_parquet
from tickweave.sources.topics import Topic


def replay_export(
    spark: SparkSession,
    path: str,
    topic: Topic,
    start_time: datetime,
    step_seconds: float = 1,
) -> None:
    """Publish an existing CSV export to a topic, keyed by symbol and preserving the order of each series."""
    topic.publish(
        exported_rows_to_records(
            read_series_csv(spark, path), start_time, step_seconds
        ),
        SERIES_ORDER,
    )


def run_replay_flow(
    series: DataFrame,
    topic: Topic,
    output_dir: str,
    start_time: datetime,
    step_seconds: float = 1,
) -> DataFrame:
    """Export the series to `<output_dir>/series`, publish it, and consume it into `<output_dir>/ticks`."""
    spark = series.sparkSession
    write_series_csv(series, f"{output_dir}/series")
    replay_export(spark, f"{output_dir}/series", topic, start_time, step_seconds)
    decoded_df = decode_replay(topic.read_stream(spark))
    ticks = decoded_df.select(
        col("ticker").alias("symbol"), "idx", "price", "volume", "record_ts"
    )
    return drain_to_parquet(ticks, f"{output_dir}/ticks", f"{output_dir}/checkpoint")
