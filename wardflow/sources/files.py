"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path: the catalog resolves relative paths against the warehouse, not the working directory.
        self.path = self._system.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of the non-hidden entries in ``subdir``, or an empty list if it does not exist."""
        if not self._system.exists(self._at(subdir)):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def nested_names(self, subdir: str, depth: int) -> list[str]:
        """List the ``column=value`` partition directories ``depth`` levels below ``subdir``, relative to this directory."""
        pattern = (
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", f"{self.path}/{subdir}")
            + "/*=*" * depth
        )
        statuses = self._system.globStatus(self._path_type(pattern))
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth - 1 :])
            for status in statuses
        )

    def size(self, subdir: str) -> int:
        """Return the total size in bytes of the files in ``subdir``."""
        return self._system.getContentSummary(self._at(subdir)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")
