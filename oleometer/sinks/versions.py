"""Versioned folders with atomic commits, on any file system that Spark can write to.

Each write goes to a new subfolder and becomes current when its numbered commit file appears in `_commits`.
An interrupted write has no commit file, so readers keep seeing the previous version.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper for the Hadoop file operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path)
            and self._hadoop.getFileStatus(self._path(path)).isDirectory()
        )

    def fingerprint(self, path: str) -> list[int]:
        """Return a file's length and modification time."""
        status = self._hadoop.getFileStatus(self._path(path))
        return [status.getLen(), status.getModificationTime()]

    def total_bytes(self, path: str) -> int:
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        if self.exists(new_path) or not self._hadoop.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(f"{new_path} was created by another writer")

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)


class VersionedFolder:
    """The commit log of a folder. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = FileSystem(spark, path)
        self.path = self.files.absolute(path)

    def current(self) -> dict[str, Any] | None:
        """Return the latest commit metadata, including its `version`, or None before the first commit."""
        commit_files = [
            name
            for name in self.files.names_in(f"{self.path}/_commits")
            if name.endswith(".json")
        ]
        return (
            json.loads(self.files.read_text(f"{self.path}/_commits/{commit_files[-1]}"))
            if commit_files
            else None
        )

    def new_subfolder(self, previous: dict[str, Any] | None) -> str:
        """Return a unique subfolder name for the version after `previous`."""
        return f"v{_next_version(previous):06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, previous: dict[str, Any] | None, **metadata: Any) -> None:
        """Commit the version after `previous`, failing if another writer has already committed it."""
        version = _next_version(previous)
        text = json.dumps({"version": version, **metadata}, default=str)
        self.files.create_text(f"{self.path}/_commits/{version:012d}.json", text)


def _next_version(previous: dict[str, Any] | None) -> int:
    return previous["version"] + 1 if previous else 1
