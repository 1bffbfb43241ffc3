"""Input table loaders shared by several jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.anomalies.injection import Injected, apply_scenario
from tickweave.operators.records import decode_ticks, add_symbol
from tickweave.operators.series import index_rows
from tickweave.plans.ordering import BlockOrdering
from tickweave.plans.scratch import materialize
from tickweave.sources.tables import (
    SCHEMAS,
    repartition_for_parsing,
    read_table,
    stream_parquet,
    get_table_path,
)

SERIES_COLUMNS = ("symbol", "idx", "price", "volume")

# Event time assigned to index 0 of a stored series.
SERIES_START = datetime(2025, 1, 1, tzinfo=UTC)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream whose first micro-batch contains the entire backlog."""
    return stream_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])


def load_trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trade topic and decode its records into ticks."""
    return decode_ticks(
        repartition_for_parsing(read_table(spark, data_dir, "trade_records"))
    )


def load_keyed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticks with a non-null symbol."""
    return load_trade_ticks(spark, data_dir).filter(col("symbol").isNotNull())


def load_tick_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticks with a non-null symbol and price, indexed per symbol in arrival order."""
    ticks = (
        load_keyed_ticks(spark, data_dir)
        .filter(col("price").isNotNull())
        .drop("unix_timestamp", "ticker")
    )
    # Planning the ordering only needs keys and offsets, so use the raw records and skip parsing.
    ordering = BlockOrdering(
        add_symbol(read_table(spark, data_dir, "trade_records")), ("offset_no",)
    )
    return ordering.numbered(ordering.staged(ticks), "idx")


def load_priced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of `price_series` with a non-null price."""
    return read_table(spark, data_dir, "price_series").filter(col("price").isNotNull())


def load_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the priced rows as indexed series, ready for anomaly injection."""
    return index_rows(load_priced_rows(spark, data_dir), ("row_id",))


def materialize_clean_series(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given columns of the clean series for reuse."""
    return materialize(load_clean_series(spark, data_dir).select(*columns))


def apply_full_scenario(spark: SparkSession, data_dir: str, *columns: str) -> Injected:
    """Select the given columns of the clean series and apply all specs of the built-in kinds."""
    return apply_scenario(
        materialize_clean_series(spark, data_dir, *columns),
        read_table(spark, data_dir, "injection_specs"),
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical training series, which already contain anomalies."""
    return read_table(spark, data_dir, "training_series")


def load_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the anomaly labels for the training series."""
    return read_table(spark, data_dir, "anomaly_labels")
