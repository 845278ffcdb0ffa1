"""Helpers for paths and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def export_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's export, which is either a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


class Folder:
    """A directory on a Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_path(self) -> str:
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._resolve(name))

    def children(self, name: str = ".") -> list[str]:
        """List sorted entry names, skipping those Spark treats as hidden. Empty if the directory does not exist."""
        if not self.exists(name):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._resolve(name))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._resolve(pattern)) or ()
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def write_bytes(self, name: str, data: bytes) -> None:
        """Write `data` to a new file, failing if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def publish(self, name: str, data: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f".draft-{uuid.uuid4().hex}"
        )
        self.write_bytes(temp_name, data)
        temp_path = self._resolve(temp_name)
        target = self._resolve(name)
        published = self._claim(temp_path, target)
        self._fs.delete(temp_path, False)
        if not published and not self._fs.exists(target):
            raise OSError(f"Could not create {self.path}/{name}")
        return published

    def remember(self, name: str, compute: Callable[[], str]) -> str:
        """Return the text stored under `name`, computing and persisting it on first use so it survives restarts."""
        if not self.exists(name):
            self.publish(name, compute().encode())
        return self.read_text(name)

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted when the application exits."""
        if self.exists(name) or not self._fs.mkdirs(self._resolve(name)):
            raise FileExistsError(
                f"Could not create {self.path}/{name} as a new folder"
            )
        self._fs.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Only use this on directories the caller created in the current run."""
        self._fs.delete(self._resolve(name), True)

    def _claim(self, temp_path: JavaObject, target: JavaObject) -> bool:
        """Commit `temp_path` to `target` only if `target` does not exist, even with concurrent writers.

        HDFS rejects a rename onto an existing file. A local file system would overwrite it, so try a hard link first.
        """
        if self._fs.getUri().getScheme() == "file":
            with suppress(OSError):
                os.link(
                    *(
                        self._fs.makeQualified(path).toUri().getPath()
                        for path in (temp_path, target)
                    )
                )
                return True
        return not self._fs.exists(target) and self._fs.rename(temp_path, target)

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
