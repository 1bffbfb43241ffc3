"""Directory operations on any Hadoop file system, including atomic Parquet writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A path bound to the Hadoop file system that the session resolves for it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        """Return the child path `name`."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = self._files.globStatus(
            Folder(self.spark, f"{escape_glob(self.path)}/{pattern}")._location
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or ()
        )

    def write_once(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sidecar_files: Mapping[str, str] | None = None,
    ) -> bool:
        """Write `df` and any sidecar text files to the subdirectory `name`. Return False if it already exists.

        Output is written to a hidden staging directory and then renamed. As with Spark's streaming
        checkpoints, this is atomic only if the file system supports atomic renames.
        """
        if self.child(name).exists():
            return False
        staging_name = f".pending-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(self.child(staging_name).path)
        for filename, text in (sidecar_files or {}).items():
            with closing(
                self._files.create(self.child(staging_name).child(filename)._location)
            ) as stream:
                stream.write(text.encode())
        self.rename(staging_name, name)
        return True

    def read_text(self, name: str) -> str | None:
        """Read a small text file in this directory, or return None if it does not exist."""
        if not (file := self.child(name)).exists():
            return None
        with closing(self._files.open(file._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child file or directory."""
        if not self._files.rename(
            self.child(name)._location, self.child(new_name)._location
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created in this run."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. Use only on directories created in this run."""
        self._files.deleteOnExit(self._location)
