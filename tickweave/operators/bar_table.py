"""A persistent table of time bars, upserted from new and late-arriving ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, unix_seconds

from tickweave.functions.numbers import floor_div
from tickweave.functions.times import DAY
from tickweave.operators.bars import BAR_WIDTH, merged_ohlcv, tick_count, time_bars
from tickweave.plans.scratch import materialize
from tickweave.sources.versioned import VersionedTable

STORED_BAR_SCHEMA = (
    "symbol string, window_start timestamp, window_end timestamp, open double, high double, low double, "
    "close double, volume double, ticks bigint, first_delivery int, last_delivery int, "
    "first_offset bigint, last_offset bigint, epoch_day bigint"
)


class BarTable:
    """Bars partitioned by UTC day. A merge reads and rewrites only the affected partitions.

    Each bar stores the offsets of its open and close, so a late tick can update it without
    rereading earlier ticks. Each version records all applied deliveries, so retries are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, width: str = BAR_WIDTH) -> None:
        self._table = VersionedTable(spark, path, partition_by="epoch_day")
        self._width = width

    def merge(self, ticks: DataFrame, delivery_id: int) -> bool:
        """Merge one delivery of ticks. If `delivery_id` was already applied, do nothing and return False."""
        applied_deliveries = self._table.notes().get("deliveries", [])
        if delivery_id in applied_deliveries:
            return False
        offset_aggs = [
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
        ]
        metadata_columns = {
            "first_delivery": lit(delivery_id),
            "last_delivery": lit(delivery_id),
            "epoch_day": floor_div(unix_seconds("window_start"), DAY),
        }
        new_bars = materialize(
            time_bars(
                ticks, self._width, extra=[tick_count(), *offset_aggs]
            ).withColumns(metadata_columns)
        )
        affected_days = new_bars.agg(collect_set("epoch_day")).first()[0]
        merged = (
            self._table.read(STORED_BAR_SCHEMA, affected_days)
            .unionByName(new_bars)
            .groupBy("epoch_day", "symbol", "window_start", "window_end")
            .agg(
                *merged_ohlcv("first_offset", "last_offset"),
                F.sum("ticks").alias("ticks"),
                *[
                    F.min(name).alias(name)
                    for name in ("first_delivery", "first_offset")
                ],
                *[F.max(name).alias(name) for name in ("last_delivery", "last_offset")],
            )
        )
        self._table.commit(
            merged,
            f"delivery.{delivery_id}",
            {"deliveries": [*applied_deliveries, delivery_id]},
        )
        self._table.trim()
        return True

    def read(self) -> DataFrame:
        """Return the bars as of the last committed merge, each with its first and last contributing delivery."""
        return self._table.read(STORED_BAR_SCHEMA).drop(
            "first_offset", "last_offset", "epoch_day"
        )
