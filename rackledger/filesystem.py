"""Small metadata files and directory listings on any file system that Spark can access."""

from __future__ import annotations

import io
import json
import os
import uuid
from bisect import bisect_left
from contextlib import suppress
from functools import cached_property
from typing import Any, BinaryIO

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from rackledger.errors import LoadError

_BYTES_PER_READ = 1024 * 1024


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def fingerprint(self) -> list[int]:
        """Return a fingerprint that changes when files are added or replaced.

        Directory modification times are excluded because object stores don't track them.
        """
        summary = self._system.getContentSummary(self._handle)
        status = self._system.getFileStatus(self._handle)
        return [
            summary.getLength(),
            summary.getFileCount(),
            status.getModificationTime() if status.isFile() else 0,
        ]

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any session."""
        return self._system.makeQualified(self._handle).toString()

    def read_json(self) -> Any:
        stream = self._system.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Atomically create this JSON file. Raise :class:`FileExistsError` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        try:
            self._adopt(temp_file)
        finally:
            temp_file.delete()

    def delete(self) -> None:
        """Recursively delete this file or directory. Only use this on paths the caller created."""
        self._system.delete(self._handle, True)

    def _adopt(self, temp_file: Location) -> None:
        # A local rename would overwrite a concurrent writer's file. Hard links and HDFS renames fail instead.
        if self._system.getUri().getScheme() == "file":
            with suppress(OSError):
                os.link(
                    *(
                        self._system.makeQualified(file._handle).toUri().getPath()
                        for file in (temp_file, self)
                    )
                )
                return
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(f"{self.path} was created by another writer")


class CommitLog:
    """A directory of JSON entries, numbered sequentially from 1.

    If two writers commit the same number, one fails, unless the file system overwrites on rename and lacks hard links.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the log is empty. Uses exponential search to avoid large listings."""
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        numbers = range(upper_bound)
        return (
            bisect_left(
                numbers,
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._entry(n).exists(),
            )
            - 1
        )

    def last(self) -> Any | None:
        number = self.last_number()
        return self.read(number) if number else None

    def read(self, number: int) -> Any:
        return self._entry(number).read_json()

    def write(self, number: int, value: Any) -> None:
        self._entry(number).create_json(value)

    def append(self, value: Any) -> int:
        number = self.last_number() + 1
        self.write(number, value)
        return number

    def _entry(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"


def open_in_task(uri: str) -> BinaryIO:
    """Open a file for random access without a Spark session, using Arrow's HDFS and object store support.

    Storage read failures raise :class:`LoadError` so that readers don't mistake them for file corruption.
    """
    return io.BufferedReader(_RandomAccessReader(uri), _BYTES_PER_READ)


class _RandomAccessReader(io.RawIOBase):
    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        self._uri = uri
        self._file = fs.open_input_file(path)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._file.size())[whence]
        if position < 0:
            raise OSError(f"position {position} lies before the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._file.size() - self._position)
        try:
            content = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise LoadError(f"the storage failed to deliver {self._uri}") from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)
