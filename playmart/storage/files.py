"""Helpers for folders and small text files on any Hadoop file system configured in Spark."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, identified by a local path or any Hadoop URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def matches(self) -> list[tuple[str, str, bool]]:
        """Expand this path as a glob into ``(scheme://authority, path, is_directory)`` tuples."""
        uri = self._file_system.makeQualified(self._path).toUri()
        base_uri = f"{uri.getScheme()}://{uri.getAuthority() or ''}".removesuffix("//")
        entries = self._file_system.globStatus(self._path) or []
        return [
            (base_uri, e.getPath().toUri().getPath(), e.isDirectory()) for e in entries
        ]

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        self.write_new(text.encode())

    def write_new(self, content: bytes) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(self.uri)


class OwnedFolder(Location):
    """A newly created, uniquely named folder. This is the only location type that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")
        self._file_system.mkdirs(self._path)

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete this folder, or only ``subfolder`` if given."""
        if ".." in subfolder.split("/"):
            raise ValueError(f"{subfolder} does not lie within {self.uri}")
        self._file_system.delete((self / subfolder)._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


class Journal:
    """An append-only log of immutable JSON files, with consecutive versions starting at 1."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._known = 0

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Uses exponential search, not a file listing."""
        version, step = self._known, 1
        while step:
            if self._entry(version + step).exists():
                version += step
                step *= 2
            else:
                step //= 2
        self._known = version
        return version

    def read(self, version: int) -> Any:
        return json.loads(self._entry(version).read_text())

    def write(self, version: int, entry: Any) -> None:
        """Write an entry. Raise ``FileExistsError`` if another writer wrote this version first."""
        self._entry(version).write_new_text(json.dumps(entry))

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"
