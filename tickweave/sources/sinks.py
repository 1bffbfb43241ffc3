"""Helpers for starting streaming queries that append to a console or Parquet sink."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickweave.session import overridden

CONSOLE = "console"


def start(
    writer: DataStreamWriter, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Start a query that resumes from `checkpoint`.

    The query stops after processing all available data, or runs indefinitely if `follow` is set.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer if follow else writer.trigger(availableNow=True)).start()


def append_stream(
    rows: DataFrame, sink: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Append a stream to the console, or to a Parquet directory with exactly-once semantics."""
    writer = rows.writeStream.outputMode("append")
    if sink == CONSOLE:
        return start(
            writer.format("console").option("truncate", False), checkpoint, follow
        )
    return start(writer.format("parquet").option("path", sink), checkpoint, follow)


def drain_to_parquet(
    rows: DataFrame,
    output_dir: str,
    checkpoint: str,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append a stream's backlog to `output_dir` with any `settings` applied, and return the full Parquet table."""
    with overridden(rows.sparkSession, settings or {}):
        query = append_stream(rows, output_dir, checkpoint)
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema.toDDL()).parquet(output_dir)
