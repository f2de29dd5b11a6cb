"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path with file system operations that Spark's writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._location).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._location).getModificationTime()

    def lines(self) -> Iterator[str]:
        """Lazily yield lines from the text file at this path, decompressing it if needed."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.spark._jsc.hadoopConfiguration()).getCodec(
            self._location
        )
        stream = self._system.open(self._location)
        raw_stream = _JavaStream(
            stream if codec is None else codec.createInputStream(stream)
        )
        with io.TextIOWrapper(
            io.BufferedReader(raw_stream), "utf-8-sig", "replace"
        ) as reader:
            yield from (line.removesuffix("\n") for line in reader)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._location)

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Folder):
    """A subdirectory with a unique random name. Only managed folders can be renamed or deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def rename_to(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}.")
        self.path, self._location = target.path, target._location

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


class _JavaStream(io.RawIOBase):
    def __init__(self, stream: JavaObject) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        self._stream.close()
        super().close()
