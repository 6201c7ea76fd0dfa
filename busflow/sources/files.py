"""Folders on the file system that all executors share, by Hadoop path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


class Folders:
    """Looks up, makes, moves and removes folders wherever Spark can write."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _at(self, path: str):
        there = self._path(path)
        return there.getFileSystem(self._conf), there

    def exists(self, path: str) -> bool:
        system, there = self._at(path)
        return system.exists(there)

    def make(self, path: str) -> None:
        system, there = self._at(path)
        system.mkdirs(there)

    def uri(self, path: str) -> str:
        """The path with its file system, as other libraries can open it."""
        system, there = self._at(path)
        return system.makeQualified(there).toUri().toString()

    def names(self, path: str) -> list[str]:
        """Names of what lies in a folder; none if there is no such folder."""
        system, there = self._at(path)
        return sorted(f.getPath().getName() for f in system.listStatus(there)) if system.exists(there) else []

    def modified(self, path: str) -> dt.datetime:
        """When a folder's contents last changed, in UTC."""
        system, there = self._at(path)
        return dt.datetime.fromtimestamp(system.getFileStatus(there).getModificationTime() / 1000, dt.timezone.utc)

    def content(self, path: str) -> tuple[int, int]:
        """(number, bytes) of the files with rows in a folder."""
        system, there = self._at(path)
        sizes = [f.getLen() for f in system.listStatus(there) if f.isFile() and f.getPath().getName()[0] not in "._"]
        return len(sizes), sum(sizes)

    def move(self, source: str, target: str) -> None:
        """Give a folder another name; ``target`` must not exist."""
        system, there = self._at(source)
        if system.exists(self._path(target)) or not system.rename(there, self._path(target)):
            raise FileExistsError(f"{source} could not be moved to {target}")

    def remove(self, path: str) -> None:
        """Remove a file or folder that the caller made."""
        system, there = self._at(path)
        system.delete(there, True)
