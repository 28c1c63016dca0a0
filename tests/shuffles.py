"""Helpers for measuring shuffle volume from a query's executed plan."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds import DELIVERED_AT, Feed
from tillbook.session import materialize

# A 1-byte threshold prevents Spark from broadcasting tables automatically.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[float, str]]:
    """Execute the query and return the row count and output columns of each shuffle."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    plan = explain_output.getvalue()
    columns_by_node = dict(re.findall(r"\((\d+)\) ShuffleQueryStage\nOutput(.*)", plan))
    row_counts = re.findall(r"ShuffleQueryStage \((\d+)\).*rowCount=([^,)]+)", plan)
    return [(float(count), columns_by_node[node_id]) for node_id, count in row_counts]


def max_shuffle_rows(df: DataFrame, column: str = "") -> float:
    """Return the largest row count among shuffles whose output includes ``column``."""
    return max(
        (count for count, columns in collect_shuffle_metrics(df) if column in columns),
        default=0,
    )


def made_up_rows(
    spark: SparkSession, feed: Feed, count: int, *values, day=0
) -> DataFrame:
    """Materialize synthetic raw rows. ``values`` and ``day`` are SQL expressions over an ``id`` column."""
    column_exprs = [
        f"string({value}) AS {name}" for value, name in zip(values, feed.columns)
    ]
    delivered_at_expr = (
        f"to_timestamp_ntz(date_add(DATE '2025-02-01', int({day}))) AS {DELIVERED_AT}"
    )
    return materialize(
        spark.range(count, numPartitions=2).selectExpr(*column_exprs, delivered_at_expr)
    )
