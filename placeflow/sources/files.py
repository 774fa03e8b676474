"""Utilities for small metadata files stored alongside the data, on any Hadoop-compatible file system."""

import json
import uuid
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def new_child(self, prefix: str = "") -> "OwnLocation":
        """Return a new, unique path inside this directory."""
        return OwnLocation(self.spark, f"{self.path}/{prefix}{uuid.uuid4().hex}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith((".", "_"))
        )

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read_record(self) -> dict:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_record(self, record: dict) -> None:
        """Atomically write the record as JSON. Raise FileExistsError if the file already exists."""
        temp_file = Location(self.spark, self.path.rpartition("/")[0]).new_child("_")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        temp_file.publish_as(self)

    def modified(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the file does not exist."""
        try:
            return self._files.getFileStatus(self._path).getModificationTime()
        except Py4JJavaError:
            if self.exists():
                raise
            return None

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._path, epoch_millis, -1)


class OwnLocation(Location):
    """A path generated by this run, or a descendant of one. Only these locations can be moved or deleted."""

    def publish_as(self, target: Location) -> None:
        """Rename this path to `target`. If the target exists or the rename fails, delete the source and raise FileExistsError."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            self.discard()
            raise FileExistsError(f"{target.path} was written by another run")

    def discard(self) -> None:
        self._files.delete(self._path, True)


class VersionLog:
    """An append-only log of immutable records, versioned from 1. Adding the next version commits a write."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._newest = 0

    def newest(self) -> int:
        """Return the latest version, or 0 if empty. Versions are contiguous, so exponential search avoids a directory listing."""
        version, stride = self._newest, 1
        while stride:
            if self._file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._newest = version
        return version

    def read(self, version: int) -> dict:
        return self._file(version).read_record()

    def add(self, version: int, record: dict) -> None:
        self._file(version).create_record(record)

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:010}.json"
