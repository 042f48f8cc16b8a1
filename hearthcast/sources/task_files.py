"""Listing and opening files inside tasks, on the file systems that Arrow can reach.

Those are mounted folders, HDFS, S3, Google Cloud Storage and Azure. Paths are written as
`scheme://host/path`, without any escapes.
"""

from __future__ import annotations

import io
import itertools
import os
import sys
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# This code travels with its tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 18
_LISTING_BATCH_SIZE = 1000


class StorageFailure(RuntimeError):
    """The storage failed, which says nothing about the file. The task should be tried again."""


class TaskFileSystems:
    """One task's connections to the file systems that it has used."""

    def __init__(self) -> None:
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    def entries(
        self, folder: str
    ) -> Iterator[tuple[str, bool, datetime | None, int | None]]:
        """Each entry of a folder: its path, whether it is a folder itself, its time and size."""
        for entry in _iter_folder_entries(*self._locate(folder)):
            is_folder = entry.type == fs.FileType.Directory
            yield f"{folder.rstrip('/')}/{entry.base_name}", is_folder, entry.mtime, entry.size

    def open(self, path: str) -> BinaryIO:
        """A file for reading at any position. Only a missing or forbidden one is an `OSError`."""
        try:
            system, inner = self._locate(path)
            return io.BufferedReader(
                _StorageFileWrapper(system.open_input_file(inner)), _BUFFER_BYTES
            )
        except (FileNotFoundError, PermissionError):
            raise
        except (OSError, pa.ArrowException) as error:
            raise StorageFailure(f"{path} cannot be opened") from error

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = path.partition("://")
        host, _, inner = rest.partition("/")
        root = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
        if root not in self._systems:
            self._systems[root] = fs.FileSystem.from_uri(root)
        system, base = self._systems[root]
        return system, f"{base.rstrip('/')}/{inner}"


def _iter_folder_entries(system: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """A mounted folder is streamed. Arrow lists others whole, so they should have subfolders."""
    if not isinstance(system, fs.LocalFileSystem):
        yield from system.get_file_info(fs.FileSelector(path))
        return
    with os.scandir(path) as names:
        for some in itertools.batched(names, _LISTING_BATCH_SIZE):
            entries = system.get_file_info([name.path for name in some])
            yield from (
                entry for entry in entries if entry.type != fs.FileType.NotFound
            )


class _StorageFileWrapper(io.RawIOBase):
    """Tells failures of the storage apart from those that a broken file causes in its reader."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a position lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            content = self._file.read_at(len(buffer), min(self._position, self._size))
        except OSError as error:
            raise StorageFailure("a read failed") from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        self._file.close()
        super().close()
