"""Working folders under `spark.checkpoint.dir`, and intermediate results stored in them."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickweave.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = Folder(spark, f"file://{tempfile.mkdtemp(prefix='tickweave-')}")
    temp_dir.remove_at_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows as Parquet under the scratch root and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics. The new directory is deleted when the application exits.
    """
    folder = Folder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "intermediate")
    )
    materialized_df = write_and_reload(rows, folder.path)
    folder.remove_at_exit()
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return `materialize(rows)` followed by integer metrics observed during the write, with null as 0."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            *[metric.alias(f"size_{i}") for i, metric in enumerate(metrics)],
        )
    )
    return materialized_df, *(value or 0 for value in observation.get.values())


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so small jobs can use idle cores, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
