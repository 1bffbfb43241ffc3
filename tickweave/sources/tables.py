"""Schemas and readers for the input tables, each a `<name>.parquet` file or directory in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.session import get_parse_tasks
from tickweave.sources.folders import Folder, escape_glob

RECORD_SCHEMA = (
    "offset_no bigint, record_key binary, record_value binary, topic string, partition_no int, "
    "record_ts timestamp, ts_type int"
)

SCHEMAS = {
    "watchlist_lines": "line_no bigint, line_text string",
    "feed_frames": "frame_id bigint, received_at timestamp, frame_text string",
    "trade_records": RECORD_SCHEMA,
    "replay_records": RECORD_SCHEMA,
    "price_series": "row_id bigint, symbol string, day_no int, price double, volume double",
    "injection_specs": (
        "spec_id bigint, symbol string, kind string, pos bigint, duration int, pct double, "
        "magnitude double, reversal_fac double, amplitude_pct double, vol_mult double, "
        "drop_pct double, spike_pct double, recover_by double"
    ),
    "candidate_starts": "candidate_id bigint, symbol string, kind string, start_idx bigint",
    "return_shocks": "shock_id bigint, symbol string, shock double",
    "training_series": "symbol string, idx bigint, price double, volume double",
    "anomaly_labels": "label_id bigint, symbol string, label_type string, start_idx bigint, end_idx bigint",
    "price_csv_files": "file_id bigint, ticker string, replay_start timestamp, csv_text string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or growing directory as a stream. Each micro-batch includes all new files."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{escape_glob(path[:-1])}[{escape_glob(path[-1])}]"
    return repartition_for_parsing(
        spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition if `PARSE_TASKS_SETTING` is nonzero. Useful for sources with fewer partitions than cores."""
    num_partitions = get_parse_tasks(df.sparkSession)
    return df.repartition(num_partitions, *df.columns[:2]) if num_partitions else df
