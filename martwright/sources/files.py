"""Utilities for small files and folders on any Hadoop-compatible file system (HDFS, object store, local)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def get_parent_folders(path: str) -> list[str]:
    return [path[:index] for index, char in enumerate(path) if char == "/"]


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(self._streams.toByteArray(stream)).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises :class:`FileExistsError` if it already exists."""
        folder, name = path.rsplit("/", 1)
        temp_path = f"{folder}/.{name}.{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target`` without overwriting an existing path."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def remove(self, path: str) -> None:
        """Delete ``path`` recursively. Use only for scratch folders created by the caller."""
        self._system.delete(self._path(path), True)
