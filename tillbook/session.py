"""Spark session setup, shared scratch storage and concurrent execution of independent writes."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.filesystem import HadoopPath

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet v2 pages use delta encoding for IDs and dictionary encoding for wide decimals.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    # Let AQE detect and split skewed partitions regardless of the shuffle partition count.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single merge overflows the default codegen cache, and the next merge reuses its classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of every column expression slows down query construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scratch_scope: ContextVar[HadoopPath | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillbook")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, defaulting to the temp dir in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_app_dir_under(spark: SparkSession, parent: str) -> HadoopPath:
    app_dir = HadoopPath(spark, parent) / f"tillbook-{uuid.uuid4().hex}"
    app_dir.create_for_this_run()
    return app_dir


def get_app_dir(spark: SparkSession) -> HadoopPath:
    """Return this application's subdirectory of the shared directory. It is deleted on exit."""
    return _get_app_dir_under(spark, get_shared_dir(spark))


def is_scratch_path(path: str) -> bool:
    """Return whether ``path`` is inside any application's directory (see :func:`get_app_dir`)."""
    return re.search("/tillbook-[0-9a-f]{32}/", path) is not None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted on exit."""
    parent = _scratch_scope.get() or get_app_dir(spark)
    return str(parent / f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data when it exits, so long-running jobs do not leak storage."""
    with HadoopPath(spark, new_scratch_path(spark, "scope")).temporary() as scope_dir:
        token = _scratch_scope.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using ``spark`` if given.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the Parquet
    copy supports column pruning and gives the planner accurate size statistics. ``dense`` applies
    the same compression and encoding as warehouse tables, which is worthwhile for large data.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.save(path, "parquet", **(COMPACT_PARQUET_OPTIONS if dense else {}))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle.

    Waits for all tasks to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(task)) for task in tasks
        ]
    return [future.result() for future in futures]
