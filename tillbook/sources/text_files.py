"""Read the first and remaining lines of text files separately, with only one full scan.

Lines containing only ASCII whitespace are ignored.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator, Sequence
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.csv_text import is_blank, strip_bom
from tillbook.sources.filesystem import HadoopPath

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_(?![^/]*=))")


def literal_path(path: str) -> str:
    """Escape glob characters so Spark interprets the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files under ``folder`` that Spark's readers skip, excluding uncommitted output."""
    uri = str(HadoopPath(spark, folder).absolute()).replace("s3a://", "s3://", 1)
    fs, root = FileSystem.from_uri(quote(uri, safe=":/@"))
    entries = fs.get_file_info(FileSelector(root, recursive=True))
    names = (entry.path[len(root) + 1 :] for entry in entries if entry.is_file)
    return sorted(
        name
        for name in names
        if _HIDDEN_PATH_PATTERN.search(name) and "_temporary/" not in name
    )


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path``, ``first_line`` and that line's byte ``offset`` for each non-blank file.

    Tasks read each file only up to its first non-blank line, however many blank lines precede it.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            # Latin-1 round-trips every byte, and the line terminators match Spark's.
            with io.TextIOWrapper(
                fs.open_input_stream(path), "latin-1", newline=""
            ) as lines:
                offset = 0
                for line in lines:
                    line_bytes = line.encode("latin-1").removeprefix(
                        b"" if offset else codecs.BOM_UTF8
                    )
                    if line_bytes.strip():
                        record = {
                            "path": uri,
                            "first_line": line_bytes.rstrip(b"\r\n"),
                            "offset": offset,
                        }
                        yield pa.RecordBatch.from_pylist([record])
                        break
                    offset += len(line)

    files_df = spark.read.load(
        list(map(literal_path, paths)), "binaryFile", recursiveFileLookup=True
    )
    return (
        files_df.select(F.col("_metadata.file_path").alias("path"))
        .mapInArrow(read_partition, "path string, first_line binary, offset long")
        .withColumn("first_line", F.col("first_line").cast("string"))
    )


def read_remaining_lines(first_lines_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return each ``line`` after a file's first, joined to ``first_lines_df`` on ``path``."""
    spark = first_lines_df.sparkSession
    scan_session = _create_scan_session(spark)
    scan_session.conf.set(
        _MAX_PARTITION_BYTES_KEY, spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    )
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes", spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    )
    lines_df = (
        scan_session.read.text(list(map(literal_path, paths)), recursiveFileLookup=True)
        .filter(~is_blank(F.col("value")))
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            (F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0).alias(
                "opens_split"
            ),
        )
    )
    # A line that starts exactly on a split boundary belongs to the previous split.
    is_first_line = (
        F.col("opens_split")
        & F.expr("split_start = 0 OR split_start < offset")
        & (strip_bom(F.col("line")) == strip_bom(F.col("first_line")))
    )
    return (
        first_lines_df.join(lines_df, "path")
        .filter(~is_first_line)
        .drop("split_start", "opens_split")
    )


@cache
def _create_scan_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for planning scans, leaving the caller's settings unchanged.

    When the file open cost equals the maximum split size, each split gets its own task, so a task's
    first row is the first line of its split.
    """
    scan_session = spark.newSession()
    scan_session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    return scan_session
