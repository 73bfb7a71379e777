"""Directory listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch all paths from the JVM in one Py4J call instead of three calls per path.
        statuses = self._hadoop.listStatus(self._path(directory))
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def create_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent}/lendlens-{uuid.uuid4().hex}"
        if not self._hadoop.mkdirs(self._path(temp_dir)):
            raise OSError(f"could not create {temp_dir}")
        self._hadoop.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{path}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._hadoop.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")
