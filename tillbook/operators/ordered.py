"""Running totals, exact medians and top-k lists that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import coalesce_zero
from tillbook.operators.joins import lookup
from tillbook.session import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's running total as ``<name>`` and its group total as ``<name>_total``.

    ``order`` must be unique within a group; a running total of 1 is then the row number.
    Range partitioning spreads a large group over many partitions. Each partition is summed
    independently and offset by the preceding subtotals, of which a group has at most one per
    shuffle partition. The partitioned rows are materialized because range boundaries are sampled.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn(
            "_section", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_section").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*by, "_section")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *by,
            "_section",
            *[
                coalesce_zero(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )
    running_window = (
        Window.partitionBy(*by, "_section")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    return (
        lookup(
            partitioned.withColumns(local_totals),
            offsets,
            [*by, "_section"],
            nulls_match=True,
        )
        .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in amounts})
        .drop("_section", *[f"_before_{name}" for name in amounts])
    )


def exact_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median`` and ``row_count``. ``value_col`` must have no nulls.

    Uses the cumulative counts of the distinct values, so no task holds an entire group.
    """
    value_counts = df.groupBy(*by, value_col).agg(F.count("*").alias("_copies"))
    ranked = with_running_totals(
        value_counts, by, [value_col], {"_rank": F.col("_copies")}
    )
    lower = F.min(F.when(F.expr("2 * _rank >= _rank_total"), F.col(value_col)))
    upper = F.min(F.when(F.expr("2 * _rank > _rank_total"), F.col(value_col)))
    return ranked.groupBy(*by).agg(
        ((lower + upper) / 2).alias("median"), F.max("_rank_total").alias("row_count")
    )


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    For ``k`` up to 1000, Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)
