"""Bronze layer: raw CSV data loaded as strings, with source file and ingestion timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import FEEDS, INGESTED_AT, SOURCE_FILE, Feed
from tillbook.functions.arithmetic import coalesce_zero
from tillbook.operators.joins import union_by_name
from tillbook.plans.options import DEFAULT_OPTIONS, Options
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import (
    CsvSource,
    resolve_feed_paths,
    add_ingestion_timestamp,
)
from tillbook.sources.warehouse import Warehouse


def open_feed_files(
    spark: SparkSession,
    directory: str,
    paths: Sequence[str],
    feed: Feed,
    options: Options,
) -> CsvSource:
    """Create a CSV source for the given feed files, mapping headers according to ``options``."""
    header_mapper = feed.column_for if options.loose_headers else str
    return CsvSource(spark, directory, feed.columns, paths, header_mapper)


def ingest(
    spark: SparkSession, raw_dir: str, feed: Feed, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Read one feed from the directory ``<raw_dir>/<feed>``, falling back to ``<feed>_raw.csv``.

    Returns an empty DataFrame if the feed has no files.
    """
    source = open_feed_files(
        spark, *resolve_feed_paths(spark, raw_dir, feed), feed, options
    )
    if not options.any_headers:
        source.require_known_header()
    return add_ingestion_timestamp(source.rows())


def store_bronze(
    warehouse: Warehouse, raw_dir: str, feed: Feed, options: Options = DEFAULT_OPTIONS
) -> None:
    """Overwrite one feed's bronze table from ``raw_dir``."""
    warehouse.replace(
        feed.bronze_table, ingest(warehouse.spark, raw_dir, feed, options)
    )


def build_bronze(
    warehouse: Warehouse, raw_dir: str, options: Options = DEFAULT_OPTIONS
) -> None:
    """Overwrite all five bronze tables from ``raw_dir``."""
    load_tasks = [
        partial(store_bronze, warehouse, raw_dir, feed, options) for feed in FEEDS
    ]
    run_concurrently(warehouse.spark, *load_tasks)


def describe_bronze(warehouse: Warehouse) -> DataFrame:
    """Count the rows, source files and distinct ingestion timestamps in each bronze table."""
    return union_by_name(
        warehouse.read(feed.bronze_table)
        .groupBy(SOURCE_FILE, INGESTED_AT)
        .count()
        .select(
            F.lit(feed.bronze_table).alias("table_name"),
            coalesce_zero(F.sum("count")).alias("row_count"),
            F.count_distinct(SOURCE_FILE).alias("source_files"),
            F.count_distinct(INGESTED_AT).alias("load_times"),
        )
        for feed in FEEDS
    )
