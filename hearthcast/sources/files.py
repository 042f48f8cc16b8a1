"""File utilities for jobs, on any file system that Spark supports."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from hearthcast.errors import InputError


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for paths under `root`, using session credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def existing_folder(self, folder: str) -> str:
        """Return the folder as `scheme://host/path`, or raise `InputError` if it does not exist."""
        path = self._system.makeQualified(self._path(folder))
        if not self._system.isDirectory(path):
            raise InputError(f"There is no folder {folder}")
        uri = path.toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"

    def parquet_columns(self, path: str) -> list[str] | None:
        """Return the column names in a table's first Parquet footer, or None if it has no files.

        Spark's schema inference reads the same footer, but launches a job to do so.
        """
        files = self._system.listFiles(self._path(path), True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                reader = getattr(
                    self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
                )
                footer = reader.readFooter(self._system.getConf(), file)
                schema = footer.getFileMetaData().getSchema()
                return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
        return None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a small text file. Return False if the path already exists.

        A temporary file is committed in one operation: a hard link on a mounted file system, or
        otherwise a rename, which Hadoop file systems reject if the target exists. Concurrent writers
        are mutually exclusive only if that rename is atomic, which it is on HDFS but not on S3.
        """
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._system.getUri().getScheme() != "file":
                return self._system.rename(temp_path, target_path)
            os.link(
                *(
                    self._system.pathToFile(p).getPath()
                    for p in (temp_path, target_path)
                )
            )
            return True
        except (FileExistsError, Py4JJavaError):
            if self._system.exists(target_path):
                return False
            raise
        finally:
            self._system.delete(temp_path, False)

    def make_folder(self, path: str) -> None:
        """Create a folder if it does not exist."""
        self._system.mkdirs(self._path(path))


class ManagedFolder(HadoopFileSystem):
    """A new, uniquely named folder. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        super().__init__(spark, parent)
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the folder and everything this run wrote to it."""
        self._system.delete(self._path(self.path), True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop treats the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
