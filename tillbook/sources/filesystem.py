"""Path operations on any Hadoop-compatible file system: HDFS, an object store or local disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import SparkSession


@cache
def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


class HadoopPath:
    """A path resolved by Hadoop with the session's credentials. Intended for metadata only."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        """Return the child path ``name``, or ``name`` itself if it is a full URI."""
        return HadoopPath(self._spark, name if ":/" in name else f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return _get_java_class(self._spark, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def absolute(self) -> HadoopPath:
        """Return the fully qualified path, including its scheme."""
        return HadoopPath(self._spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file; fail if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: HadoopPath) -> None:
        """Move this path to ``target``; fail if the target already exists."""
        parent = target._path.getParent()
        if not self._files.exists(parent):
            self._files.mkdirs(parent)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}.")

    def create_for_this_run(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        self.create_new_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary(self) -> Iterator[HadoopPath]:
        """Create this directory, which must not exist, and delete it when the block exits."""
        self.create_new_folder()
        try:
            yield self
        finally:
            self._files.delete(self._path, True)

    def create_new_folder(self) -> None:
        """Create this directory; fail if it already exists."""
        if self.exists():
            raise FileExistsError(self._text)
        self._files.mkdirs(self._path)
