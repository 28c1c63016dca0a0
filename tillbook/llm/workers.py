"""Helpers for shipping this library to executors and accessing the shared file system."""

from __future__ import annotations

import io
import posixpath
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillbook.session import get_app_dir
from tillbook.sources.filesystem import HadoopPath

_PACKAGE = "tillbook"


@cache
def ship_library(context: SparkContext) -> None:
    """Ship this library to all current and future executors, so it need not be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        folders = [(_PACKAGE, resources.files(_PACKAGE))]
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    path = get_app_dir(SparkSession.active()) / f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
    path.write_bytes(buffer.getvalue())
    context.addPyFile(str(path.absolute()))


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder, which must not exist, and return its URI."""
    folder = HadoopPath(spark, path).absolute()
    folder.create_new_folder()
    return str(folder)


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching files without reading them."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path", "length")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on the shared file system for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def publish_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    A failed task leaves no visible partial file, and a retried task overwrites its own output.
    """
    fs, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".attempt-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
