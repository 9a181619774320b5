"""File system operations missing from the DataFrame API, for any storage that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def glob_descending(self, base_dir: str, pattern: str) -> Iterator[str]:
        """Yield paths matching ``pattern``, relative to ``base_dir``, in descending name order."""
        depth = pattern.count("/") + 1
        for status in reversed(
            self._store.globStatus(self._path(f"{base_dir}/{pattern}")) or []
        ):
            yield "/".join(status.getPath().toString().split("/")[-depth:])

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves to the same location in every process."""
        return self._store.makeQualified(self._path(path)).toString()

    def touch(self, path: str) -> None:
        """Create an empty file; fail if it already exists."""
        self._store.create(self._path(path), False).close()

    def write(self, path: str, content: bytes) -> None:
        """Write a small file; fail if it already exists."""
        stream = self._store.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, destination: str) -> None:
        if not self._store.rename(self._path(source), self._path(destination)):
            raise OSError(f"cannot move {source} to {destination}")

    def create_folder(self, path: str) -> None:
        """Create a directory; fail if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._store.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted on application exit, and return its path."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.create_folder(path)
        self._store.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named directory that is deleted when the context exits."""
        path = self.create_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            self._store.delete(self._path(path), True)
            self._store.cancelDeleteOnExit(self._path(path))
