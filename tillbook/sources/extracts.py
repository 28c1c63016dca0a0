"""Feeds that arrive already split into text columns, as ``<feed>_raw.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import DELIVERED_AT, INGESTED_AT, Feed
from tillbook.functions.periods import timestamp_ntz_literal

LINE_ARCHIVE_NAME = "feed_lines.parquet"


def get_extract_path(folder: str, feed: Feed) -> str:
    return f"{folder}/{feed.name}_raw.parquet"


def read_extract(
    spark: SparkSession, folder: str, feed: Feed, keep_unlisted: bool = False
) -> DataFrame:
    """Read the feed's string columns and ``delivered_at``, or all columns if ``keep_unlisted``."""
    reader = spark.read if keep_unlisted else spark.read.schema(feed.raw_schema)
    return reader.parquet(get_extract_path(folder, feed))


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of delivered CSV files, with one row per line of text."""
    schema = "feed string, file_name string, line_no bigint, line_text string"
    return spark.read.schema(schema).parquet(f"{folder}/{LINE_ARCHIVE_NAME}")


def read_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw daily exchange rates to EUR."""
    schema = f"rate_date string, currency string, eur_per_unit string, {DELIVERED_AT} timestamp_ntz"
    return spark.read.schema(schema).parquet(f"{folder}/exchange_rates.parquet")


def get_arrival_time(raw_df: DataFrame) -> Column:
    """Return the delivery timestamp, falling back to the ingestion timestamp for CSV rows."""
    timestamp_columns = [
        name for name in (DELIVERED_AT, INGESTED_AT) if name in raw_df.columns
    ]
    return F.coalesce(
        *[F.col(name).cast("timestamp_ntz") for name in timestamp_columns]
    )


def delivered_between(
    rows: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to rows delivered in ``[start, end)``. A bound of ``None`` means no limit."""
    if start:
        rows = rows.filter(get_arrival_time(rows) >= timestamp_ntz_literal(start))
    if end:
        rows = rows.filter(get_arrival_time(rows) < timestamp_ntz_literal(end))
    return rows


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or rewritten.

    Uses only file paths, sizes and modification times; no file is opened.
    """
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.select(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]
