"""Series lengths and day boundaries used for anomaly placement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tickweave.functions.numbers import floor_div
from tickweave.operators.series import compute_day_ranges, checked_series_length
from tickweave.plans.chunks import explode_range
from tickweave.plans.lookups import join_null_safe, apply_join_hint
from tickweave.plans.scratch import materialize_with_metrics

DAY_BUCKET_SIZE = 4096


class SeriesDayIndex:
    """A materialized index with one row per day of a series that has `symbol`, a contiguous `idx` and `day_no`.

    The series is scanned once. Rows are read again only for days that are interleaved with other days.
    """

    def __init__(self, series: DataFrame) -> None:
        self.series = series
        days = compute_day_ranges(series).withColumn(
            "is_whole", col("day_end") - col("day_start") < col("ticks")
        )
        bucket_count = (
            floor_div("day_end", DAY_BUCKET_SIZE)
            - floor_div("day_start", DAY_BUCKET_SIZE)
            + 1
        )
        self._days, self._interrupted_days, self._stretch_count = (
            materialize_with_metrics(
                days,
                count_if(~days.is_whole),
                F.sum(when(days.is_whole, bucket_count).otherwise(days.ticks)),
            )
        )

    def lengths(self) -> DataFrame:
        """Return the row count of each symbol as `series_rows`."""
        length = checked_series_length(
            F.min("day_start"), F.max("day_end"), F.sum("ticks")
        )
        return self._days.groupBy("symbol").agg(length.alias("series_rows"))

    def with_day_end(self, df: DataFrame, position: Column) -> DataFrame:
        """Add `day_end`, the last index of the day containing `position`, or null if the series has no such row."""
        join_conditions = [
            col("symbol") == col("_symbol"),
            floor_div(position, DAY_BUCKET_SIZE) == col("_cell"),
            position.between(col("_first"), col("_last")),
        ]
        ranges = apply_join_hint(self._stretches(), self._stretch_count)
        return df.join(ranges, join_conditions, "left").select(*df.columns, "day_end")

    def _stretches(self) -> DataFrame:
        """Return index ranges with their `day_end`, exploded by bucket to spread long series across partitions."""
        ranges = self._days.filter("is_whole").select(
            "symbol", "day_start", "day_end", "day_end"
        )
        ranges = ranges.toDF("_symbol", "_first", "_last", "day_end")
        if self._interrupted_days:
            interleaved_days = apply_join_hint(
                self._days.filter("not is_whole"), self._interrupted_days
            )
            interleaved_rows = join_null_safe(
                self.series.select("symbol", "idx", "day_no"),
                interleaved_days,
                ["symbol", "day_no"],
            )
            ranges = ranges.union(
                interleaved_rows.select("symbol", "idx", "idx", "day_end").toDF(
                    *ranges.columns
                )
            )
        return explode_range(
            ranges,
            "_cell",
            floor_div("_first", DAY_BUCKET_SIZE),
            floor_div("_last", DAY_BUCKET_SIZE),
        )
