"""Run pipeline stages with durable checkpoints so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.stages import read_table
from tillbook.session import scratch_scope
from tillbook.sources.extracts import compute_fingerprint
from tillbook.sources.warehouse import Warehouse

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]


def run_stages(
    spark: SparkSession, stages: Stages, data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Run the stages in order on the documents in ``data_dir`` and return saved results by name.

    A stage is skipped if ``work_dir`` already holds its result for the same documents, labels and
    upstream stage names. Code or config changes are not detected and require a new ``work_dir``.
    A stage's files in the shared scratch directory are cleaned up as soon as its result is saved.
    """
    warehouse = Warehouse(spark, work_dir, schema_prefix=None)
    lineage = compute_fingerprint(
        spark, [f"{data_dir}/documents.parquet", f"{data_dir}/labels.parquet"]
    )
    docs = read_table(spark, data_dir, "documents")
    results = {}
    for name, stage in stages:
        table = f"stages.{name}"
        lineage = f"{lineage} {name}"
        if warehouse.label(table) != lineage:
            with scratch_scope(spark):
                warehouse.replace(table, stage(spark, docs, data_dir), label=lineage)
        docs = results[name] = warehouse.read(table)
    return results
