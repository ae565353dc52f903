"""List paths and read or write small files on any file system that Spark can access."""

import json
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FolderSize(NamedTuple):
    """A folder's file count and total size in bytes."""

    files: int
    bytes: int


class Storage:
    """A wrapper around the Hadoop file system for `root`. All names are paths relative to `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str) -> JavaObject:
        return self._new_path(f"{self.root}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._path(name))

    def location(self) -> str:
        """Return the fully qualified root URI, so that equivalent paths compare equal."""
        return self._files.makeQualified(self._new_path(self.root)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern, such as 'year=*/month=*'."""
        return sorted(self._matches(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        return {
            name: status.getLen() for name, status in self._matches(pattern).items()
        }

    def _matches(self, pattern: str) -> dict[str, JavaObject]:
        depth = pattern.count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status
            for status in self._files.globStatus(self._path(pattern)) or []
        }

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching file name in the root in sort order, or None if none match."""
        sorted_matches = self._files.globStatus(self._path(pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def size(self, name: str) -> FolderSize:
        """Return a folder's file count and total size, including subfolders."""
        summary = self._files.getContentSummary(self._path(name))
        return FolderSize(summary.getFileCount(), summary.getLength())

    def make_folder(self, name: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._files.mkdirs(self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or folder. The destination must not exist."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.root}/{new_name} exists already.")
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.root}.")

    def read_bytes(self, name: str) -> bytes:
        """Read a small file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Never overwrites an existing file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_json(self, name: str) -> dict:
        """Read a small JSON document."""
        return json.loads(self.read_bytes(name))

    def write_json(self, name: str, document: dict) -> None:
        """Write a new JSON document with the same guarantees as `write_bytes`."""
        text = json.dumps(document, indent=2, default=str, allow_nan=False)
        self.write_bytes(name, text.encode())


class Journal:
    """A log of small, numbered JSON documents. The highest number holds the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._storage = Storage(spark, folder)
        self._seen: tuple[int, dict] = (0, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest entry number and document (do not modify it), or (0, {}) if empty.

        Entry numbers are consecutive, so the folder is only listed again once the next entry exists.
        """
        entry_number = self._seen[0]
        if entry_number == 0 or self._storage.exists(_entry_name(entry_number + 1)):
            if name := self._storage.last_name("[0-9]*.json"):
                self._seen = int(name.removesuffix(".json")), self._storage.read_json(
                    name
                )
        return self._seen

    def write(self, entry_number: int, document: dict) -> None:
        """Append an entry. Raises FileExistsError if another writer already used that number."""
        self._storage.write_json(_entry_name(entry_number), document)


def _entry_name(entry_number: int) -> str:
    return f"{entry_number:010d}.json"
