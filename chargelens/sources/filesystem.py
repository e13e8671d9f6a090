"""Metadata file I/O and renames on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from chargelens.errors import WriteError


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Exposes no delete operation."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def file_stamp(self) -> list[int] | None:
        """Return the size and modification time if the path is a single file, else ``None``."""
        status = self._files.getFileStatus(self._root)
        return (
            [status.getLen(), status.getModificationTime()] if status.isFile() else None
        )

    def location(self) -> str:
        """Return the normalized, fully qualified URI of the path."""
        return self._files.makeQualified(self._root).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._rename(temp_path, self._child(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. No-op if the source is missing or the target exists."""
        if self.exists(source) and not self.exists(target):
            if not self._rename(
                self._child(source), self._child(target)
            ) and self.exists(source):
                raise WriteError(
                    f"Could not rename {source} to {target} in {self.location()}"
                )

    def _rename(self, source, target) -> bool:
        return self._files.mkdirs(target.getParent()) and self._files.rename(
            source, target
        )

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
