"""Read landing folders as streams and process each micro-batch with a ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.feeds import Feed
from tillbook.operators.joins import union_by_name
from tillbook.session import materialize, scratch_scope
from tillbook.sources.warehouse import PartitionSpec, Warehouse

MAX_FILES_PER_BATCH = 1_000


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    # Raise maxFileAge: by default Spark ignores files modified over a week before the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet extracts from ``folder`` and its subfolders using the feed's raw schema."""
    return (
        _create_stream_reader(spark, max_files).schema(feed.raw_schema).parquet(folder)
    )


def read_feed_stream_all_columns(
    spark: SparkSession, folder: str, feed: Feed
) -> DataFrame:
    """Like :func:`read_feed_stream`, but include extra columns from all files present at startup."""
    schema = StructType.fromDDL(feed.raw_schema)
    batch_reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
    if batch_reader.load(folder, "binaryFile").inputFiles():
        for field in batch_reader.parquet(folder).schema:
            if field.name.lower() not in schema.names:
                schema.add(field)
    return (
        _create_stream_reader(spark, MAX_FILES_PER_BATCH).schema(schema).parquet(folder)
    )


def read_file_path_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each file that lands in ``folder``, without opening the files."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = _create_stream_reader(spark, MAX_FILES_PER_BATCH).load(
        folder, "binaryFile", schema
    )
    return files.select("path")


def read_multi_feed_stream(
    spark: SparkSession, folders: Mapping[Feed, str]
) -> DataFrame:
    """Union the raw rows of several feeds into one stream, so that they share a checkpoint."""
    return union_by_name(
        read_feed_stream_all_columns(spark, folder, feed).select(
            F.struct("*").alias(feed.name)
        )
        for feed, folder in folders.items()
    )


def select_feed_rows(batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's rows from a :func:`read_multi_feed_stream` micro-batch."""
    return batch_df.filter(F.col(feed.name).isNotNull()).select(f"{feed.name}.*")


def append_batch_idempotently(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    batch_id: int,
    partitioning: PartitionSpec | None = None,
) -> None:
    """Append a micro-batch, unless a previous run wrote it and stopped before checkpointing."""
    batch_label = f"batch {batch_id}"
    if warehouse.label(table) != batch_label:
        warehouse.append(table, df, partitioning, batch_label)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    The query resumes from the checkpoint for ``table``. With an ``interval`` such as
    ``"10 minutes"`` it runs indefinitely; without one it processes the available data and stops.
    Each batch is materialized first, so ``process_batch`` can read it repeatedly and its size is
    known when joins are planned.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(materialize(batch_df, warehouse.spark, dense=True), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.queryName(f"{table} in {warehouse.root}")
        .outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.root / "_streams" / table))
        .foreachBatch(materialize_and_process)
        .trigger(**trigger)
        .start()
    )
