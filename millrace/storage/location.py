"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Map Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A file or folder accessed using the session's Hadoop configuration.

    Intended for metadata (markers, manifests, configuration). Use DataFrames to read and write data.
    """

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> Location:
        return Location(self.spark, self._fs.makeQualified(self._path).toString())

    def resolve(self, path: str) -> Location:
        """Resolve `path` relative to this folder, unless it is already absolute."""
        location = Location(self.spark, path)
        return location if location._path.isAbsolute() else self / path

    def fresh_child(self, label: str) -> Location:
        """Return a unique child location, named `label` plus a random suffix."""
        return self / f"{label}-{uuid.uuid4().hex[:16]}"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def child_names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the direct children that start with `prefix`."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self) -> Location:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self}")
        return self

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a staging file and renaming it."""
        staging_file = Location(
            self.spark, self._path.getParent().toString()
        ).fresh_child("_draft")
        staging_file.write_text(text)
        staging_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist. Used to commit staged output."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class OwnedFolder(Location):
    """A new folder owned by this process. This is the only type of location that can be deleted."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, parent.fresh_child(label))

    def move_to(self, target: Location) -> None:
        super().move_to(target)
        self.path, self._path = target.path, target._path

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def resolve_worker_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `Location.uri` to an Arrow file system and path for Python workers, which have no JVM access."""
    scheme, colon, rest = uri.partition(":")
    return arrow_fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + colon + rest
    )
