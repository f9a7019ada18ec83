"""Directory listings and small control files on any file system accessible to the cluster."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from ludolake.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CREATED_SCRATCH_DIRS: set[str] = set()


class StoragePath:
    """A path on a Hadoop file system. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = _hadoop_path_class(spark)(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def data_files(self) -> Iterator[tuple[str, int]]:
        """Yield the URI and size of each file at or under this path that Spark would read."""
        for status in self._fs.listStatus(self._path):
            path = status.getPath()
            if path.getName().startswith(("_", ".")):
                continue
            if status.isFile():
                yield path.toString(), status.getLen()
            else:
                yield from StoragePath(self._spark, path.toString()).data_files()

    def read_bytes(self, max_bytes: int = 2**24) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def create_file(self, text: str = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        parent_dir, _, name = self.uri.rpartition("/")
        temp_path = StoragePath(self._spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename a staged file to its final path, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def claim(self) -> StoragePath:
        """Mark this path as owned by the current run. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        _CREATED_SCRATCH_DIRS.add(self.uri)
        return self

    def delete_if_own(self) -> bool:
        """Delete this directory if the current run owns it. The library deletes nothing else."""
        return self.uri in _CREATED_SCRATCH_DIRS and self._fs.delete(self._path, True)


@cache
def _hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _ensure_scratch_dir(spark: SparkSession, checkpoint_folder: str) -> str:
    scratch_dir = StoragePath(spark, checkpoint_folder) / f"ludolake-{uuid.uuid4().hex}"
    scratch_dir._fs.mkdirs(scratch_dir._path)
    scratch_dir._fs.deleteOnExit(scratch_dir._path)
    return scratch_dir.qualified()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the cluster's shared checkpoint directory.

    All scratch paths share a per-run parent directory that is deleted on exit.
    """
    return f"{_ensure_scratch_dir(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"
