"""Directory utilities for any Hadoop-compatible file system: HDFS, object stores or local disk."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


class Folder:
    """A directory handle with small-file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._locate("")
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def modification_times(self, name: str) -> dict[str, int]:
        """Return modification times in epoch seconds, keyed by file path.

        `name` may be a file or a subdirectory. Hidden files are excluded.
        """
        fs, path = self._locate(name)
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return {
            status.getPath().toString(): status.getModificationTime() // 1000
            for status in statuses
            if status.isFile() and not status.getPath().getName().startswith((".", "_"))
        }

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        fs, path = self._locate(name)
        return fs.getContentSummary(path).getLength()

    def read_json(self, name: str) -> Any:
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file, raising `FileExistsError` if it already exists.

        Concurrent writes are detected only on file systems where rename does not overwrite, such
        as HDFS. On object stores and local disks, run one writer at a time.
        """
        fs, path = self._locate(name)
        _, temp_path = self._locate(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, default=str).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        fs, path = self._locate(name)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return self / name

    @contextmanager
    def workspace(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_folder = self.temporary_child(prefix)
        try:
            yield temp_folder
        finally:
            fs, path = temp_folder._locate("")
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def _locate(self, name: str):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/{name}")
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory shared by all executors. It is optional only in local mode."""
    path = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadmill-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return get_shared_folder(spark).temporary_child(prefix)
