"""Read delivered CSV files into string columns, using each file's own header.

Spark's CSV reader applies one header to all files, which silently misaligns columns when a sender
reorders them. Instead, tasks first read only the header of each file. A single splittable scan then
parses fields by position and maps them to columns by joining the small table of header layouts.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import (
    FEEDS,
    INGESTED_AT,
    LAYOUT_COLUMN,
    LINEAGE_COLUMNS,
    SOURCE_FILE,
    Feed,
)
from tillbook.functions.csv_text import parse_header
from tillbook.operators.joins import broadcast_if_small, union_by_name
from tillbook.session import materialize
from tillbook.sources.filesystem import HadoopPath
from tillbook.sources.text_files import (
    read_first_lines,
    list_hidden_files,
    read_remaining_lines,
    literal_path,
)

_SCHEME_AND_HOST_PATTERN = r"^[^/]*(//[^/]*)?"
_CSV_SUFFIX_PATTERN = r"\.csv(\.(gz|bz2|zst))?$"
# Columns that are added to stored tables automatically.
_RESERVED_COLUMNS = (*LINEAGE_COLUMNS, LAYOUT_COLUMN, "_write", "_folder")

_log = logging.getLogger(__name__)


class UnreadableDelivery(ValueError):
    """Raised when continuing would silently drop rows from delivered files."""


def resolve_feed_paths(
    spark: SparkSession, raw_dir: str, feed: Feed
) -> tuple[str, list[str]]:
    """Return a feed's base directory and input paths: ``<feed>/`` or ``<feed>_raw.csv``."""
    root = HadoopPath(spark, raw_dir)
    if not root.exists():
        raise FileNotFoundError(f"The raw folder {raw_dir} does not exist.")
    feed_dir = root / feed.name
    feed_file = root / f"{feed.name}_raw.csv"
    if feed_dir.exists():
        check_no_hidden_csv_files(spark, str(feed_dir))
        return str(feed_dir), [str(feed_dir)]
    return raw_dir, [str(feed_file)] if feed_file.exists() else []


def check_no_hidden_csv_files(spark: SparkSession, folder: str) -> None:
    """Raise if Spark would skip any CSV file because a path segment starts with ``_`` or ``.``."""
    if hidden := [
        name
        for name in list_hidden_files(spark, folder)
        if re.search(_CSV_SUFFIX_PATTERN, name, re.I)
    ]:
        raise UnreadableDelivery(
            f"Rename these files in {folder}, which Spark hides: {hidden}"
        )


class CsvSource:
    """Reader for all CSV files under ``folder``, or only ``files``, with the expected ``columns``.

    ``rename`` maps a header name to a column name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        files: Sequence[str] | None = None,
        rename: Callable[[str], str] = str,
    ):
        self._folder, self._columns = folder, columns
        self._paths = [folder] if files is None else files
        self._headers = materialize(
            read_first_lines(spark, self._paths)
            .withColumn("names", parse_header(F.col("first_line")))
            .withColumn(
                SOURCE_FILE,
                _extract_delivery_name(F.col("path"), HadoopPath(spark, folder)),
            )
        )
        names_df = self._headers.select(F.posexplode("names").alias("index", "name"))
        stats_df = names_df.selectExpr(
            "count_if(index = 0)", "collect_set(name)", "max(index) + 1"
        )
        self._file_count, header_names, self._width = stats_df.first()
        self._spellings: dict[str, list[str]] = {name: [] for name in columns}
        for name in sorted(filter(None, header_names)):
            self._spellings.setdefault(rename(name), []).append(name)

    def rows(self) -> DataFrame:
        """Return the expected ``columns``, then any extra header columns, then ``_source_file``.

        Values are preserved as written. Empty and missing fields are null, fields beyond the header
        are dropped, and lines are skipped only if they contain nothing but ASCII whitespace.
        """
        if not self._file_count:
            null_string = F.lit(None).cast("string")
            return self._headers.select(
                *map(null_string.alias, self._columns), SOURCE_FILE
            )
        if missing := [name for name in self._columns if not self._spellings[name]]:
            _log.warning(
                "No file in %s has the columns %s; they are null", self._folder, missing
            )

        positions = F.array(*map(_find_header_index, self._spellings.values()))
        layouts_df = self._headers.withColumn("places", positions).drop("names")
        lines_df = read_remaining_lines(
            broadcast_if_small(layouts_df, self._file_count), self._paths
        )
        positional_schema = ", ".join(
            f"field_{index} string" for index in range(self._width)
        )
        named_columns = [
            F.expr(f"try_element_at(fields, places[{index}])").alias(name)
            for index, name in enumerate(
                _deduplicate_column_names(list(self._spellings))
            )
        ]
        return (
            lines_df.select(
                F.from_csv("line", positional_schema).alias("parsed"),
                "places",
                SOURCE_FILE,
            )
            .select(F.array("parsed.*").alias("fields"), "places", SOURCE_FILE)
            .select(*named_columns, SOURCE_FILE)
        )

    def foreign_files(self) -> DataFrame:
        """Return the ``path``, name and ``header`` of files with none of the expected columns."""
        known_names = [
            spelling for name in self._columns for spelling in self._spellings[name]
        ]
        unmatched_df = self._headers.filter(
            ~F.exists("names", lambda name: name.isin(known_names))
        )
        return unmatched_df.select(
            "path", SOURCE_FILE, F.col("first_line").alias("header")
        )

    def require_known_header(self) -> None:
        """Raise if headers were found but none contains an expected column."""
        if self._file_count and not any(
            self._spellings[name] for name in self._columns
        ):
            raise UnreadableDelivery(
                f"No header in {self._folder} names any of {list(self._columns)}. "
                "Headers such as OrderLineID need the option for loose headers."
            )


def read_csv_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read every line of the feed files as ``line_text``, with its ``feed`` and ``file_name``.

    ``line_no`` is a sort key within a file, not a consecutive line number. It depends on how Spark
    splits the files, so the result is materialized before use.
    """

    def read_lines(feed: Feed) -> DataFrame:
        folder, paths = resolve_feed_paths(spark, raw_dir, feed)
        file_name = _extract_delivery_name(
            F.col("_metadata.file_path"), HadoopPath(spark, folder)
        )
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        return spark.read.text(
            list(map(literal_path, paths)), recursiveFileLookup=True
        ).select(
            F.lit(feed.name).alias("feed"),
            file_name.alias("file_name"),
            position.alias("line_no"),
            F.col("value").alias("line_text"),
        )

    return materialize(union_by_name(map(read_lines, FEEDS)))


def add_ingestion_timestamp(df: DataFrame) -> DataFrame:
    """Add ``_ingested_at``, which has the same value for all rows in a single write."""
    return df.withColumn(INGESTED_AT, F.current_timestamp())


def _extract_delivery_name(uri: Column, base_dir: HadoopPath) -> Column:
    """Return the path relative to ``base_dir``. A directory of Spark part files is one delivery."""
    depth = re.sub(_SCHEME_AND_HOST_PATTERN, "", str(base_dir.absolute())).count("/")
    relative_path = F.regexp_replace(
        uri, f"{_SCHEME_AND_HOST_PATTERN}(/[^/]+){{{depth}}}/|/part-[^/]*$", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def _find_header_index(spellings: list[str]) -> Column:
    positions = [
        F.nullif(F.array_position("names", name), F.lit(0)) for name in spellings
    ]
    return F.coalesce(*positions, F.lit(None)).cast("int")


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Add a numeric suffix to duplicate or reserved names, ignoring case as Spark does."""
    used_names = set(_RESERVED_COLUMNS)
    unique_names = []
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names
