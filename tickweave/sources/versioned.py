"""A Parquet table that commits each update as a new version, so readers never see a partial write."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickweave.sources.folders import Folder

VERSION_PREFIX = "version="
METADATA_FILE = "_notes.json"


class VersionedTable:
    """A single-writer table stored as `version=<number>-<label>` directories under one path.

    Without `partition_by`, the latest version is a full snapshot. With it, a version holds only the
    changed partitions, and each partition is read from the latest version that contains it.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._folder = Folder(spark, path)
        self._partition_by = [partition_by] if partition_by else []
        self._written_here: list[str] = []

    def has(self, label: str) -> bool:
        """Return whether a retained version has this label. Used to detect retries of recent updates."""
        return any(name.split("-", 1)[1] == label for name in self._versions())

    def notes(self) -> dict:
        """Return the metadata committed with the latest version. Unlike labels, it always survives `trim`."""
        versions = self._versions()
        return json.loads(
            versions
            and self._folder.child(versions[-1]).read_text(METADATA_FILE)
            or "{}"
        )

    def commit(
        self, df: DataFrame, label: str, metadata: Mapping[str, object] | None = None
    ) -> None:
        """Commit `df` and any metadata as a new version that supersedes the table or the partitions in `df`."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A version label must be usable in a folder name, unlike {label!r}."
            )
        versions = self._versions()
        next_version = (
            int(versions[-1].removeprefix(VERSION_PREFIX).split("-")[0]) + 1
            if versions
            else 0
        )
        name = f"{VERSION_PREFIX}{next_version:012d}-{label}"
        if not self._folder.write_once(
            name,
            df,
            self._partition_by,
            metadata and {METADATA_FILE: json.dumps(metadata)},
        ):
            raise RuntimeError(f"Another writer is updating {self._folder.path}.")
        self._written_here.append(name)

    def replace(self, df: DataFrame, label: str) -> None:
        """Commit a full snapshot and hide earlier versions from plain Parquet readers.

        Earlier versions are retained, with a dot prefixed to their directory names.
        """
        self.commit(df, label)
        for name in self._versions()[:-1]:
            self._folder.rename(name, f".{name}")

    def read(
        self,
        schema: StructType | str | None = None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the current table, or only the given `partitions`. Pass `schema` if the result may be empty."""
        spark = self._folder.spark
        paths = self._current_paths(partitions)
        if not paths and schema is None:
            raise FileNotFoundError(
                f"No version has been committed to {self._folder.path}."
            )
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return (
            reader.option("basePath", self._folder.path).parquet(*paths).drop("version")
        )

    def trim(self, keep: int = 3) -> None:
        """Delete superseded versions written by this instance, always retaining its latest `keep` versions."""
        old_versions = self._written_here[: -max(keep, 1)]
        active_paths = self._current_paths() if old_versions else []
        for name in old_versions:
            version_dir = self._folder.child(name)
            if not any(path.startswith(version_dir.path) for path in active_paths):
                version_dir.remove()
                self._written_here.remove(name)

    def _versions(self) -> list[str]:
        return self._folder.matching(f"{VERSION_PREFIX}*")

    def _current_paths(self, partitions: Sequence[int] | None = None) -> list[str]:
        if not self._partition_by:
            latest_paths = self._versions()[-1:]
        else:
            partition_glob = (
                "*"
                if partitions is None
                else "{" + ",".join(map(str, partitions)) + "}"
            )
            partition_paths = self._folder.matching(
                f"{VERSION_PREFIX}*/{self._partition_by[0]}={partition_glob}"
            )
            latest_paths = {
                path.split("/")[1]: path for path in partition_paths
            }.values()
        return [f"{self._folder.path}/{path}" for path in latest_paths]
