"""Aggregate revenue, margin, order and return metrics at any grain and compare them to targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import sum_columns
from tillbook.functions.labels import normalize_label
from tillbook.operators.joins import lookup

MONTH_AND_CHANNEL = ("month", "channel")
AMOUNT_COLUMNS = ("net_revenue", "gross_profit", "net_units", "revenue_with_known_cost")
TOTAL_COLUMNS = (
    "net_revenue",
    "gross_profit",
    "revenue_with_known_cost",
    "orders",
    "net_units",
    "returned_orders",
)


class ZeroDivisor(ValueError):
    """Raised in strict mode when a zero divisor would make a ratio null."""


def summarize(fact: DataFrame, by: Sequence[str], *first: Column) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` per group, preceded by any extra aggregates in ``first``.

    Spark pre-aggregates the amounts in each task and shuffles only the distinct order ids, by id,
    so a large group is spread across all tasks. Lines with a null order id contribute to the
    amounts but not to the order counts.
    """
    totals_df = fact.groupBy(*by).agg(
        *first,
        *_amount_aggregations(),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(_returned_order_id()).alias("returned_orders"),
    )
    return totals_df.select(*totals_df.columns[: -len(TOTAL_COLUMNS)], *TOTAL_COLUMNS)


def summarize_stored(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like :func:`summarize`, but scan twice to avoid shuffling sum buffers with the order ids."""
    totals_df = lookup(
        sum_amounts(fact, by), count_orders(fact, by), by, "inner", nulls_match=True
    )
    return totals_df.select(*by, *TOTAL_COLUMNS)


def sum_amounts(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the additive measures in ``AMOUNT_COLUMNS`` per group."""
    return fact.groupBy(*by).agg(*_amount_aggregations())


def distinct_orders(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and order, with the maximum ``returned_qty`` of its lines."""
    return fact.groupBy(*by, "order_id").agg(
        F.max("returned_qty").alias("returned_qty")
    )


def count_orders(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count distinct ``orders`` and ``returned_orders`` per group."""
    grouped_orders = distinct_orders(fact, by).groupBy(*by)
    return grouped_orders.agg(
        F.count("order_id").alias("orders"),
        F.count(_returned_order_id()).alias("returned_orders"),
    )


def _amount_aggregations() -> list[Column]:
    costed_revenue = F.when(
        F.col("standard_unit_cost").isNotNull(), F.col("net_revenue")
    )
    return [
        *sum_columns("net_revenue", "gross_profit", "net_units"),
        F.sum(costed_revenue).alias("revenue_with_known_cost"),
    ]


def _returned_order_id() -> Column:
    return F.when(F.col("returned_qty") > 0, F.col("order_id"))


def gross_margin(profit: Column | str, revenue: Column | str) -> Column:
    """Divide total profit by the revenue of the same lines, rather than averaging line margins."""
    return F.try_divide(profit, revenue).cast("decimal(38,6)")


def with_ratios(totals_df: DataFrame) -> DataFrame:
    """Add gross margin, average order value and the share of orders with a return."""
    return totals_df.withColumns(
        {
            "gross_margin": gross_margin("gross_profit", "revenue_with_known_cost"),
            "average_order_value": F.try_divide("net_revenue", "orders").cast(
                "decimal(38,10)"
            ),
            "return_rate": F.try_divide("returned_orders", "orders"),
        }
    )


def with_targets(metrics_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Left join targets on month and channel, and add revenue attainment and margin variance.

    Target channels match regardless of case and padding, but aliases are not resolved. A duplicate
    target fans out the joined row; ``audits.coverage`` detects both issues.
    """
    normalized_targets_df = targets_df.select(
        "month",
        normalize_label(F.col("channel")).alias("channel"),
        "revenue_target",
        "gross_margin_target_pct",
    )
    attainment = F.try_divide("net_revenue", "revenue_target")
    variance = F.col("gross_margin") - F.col("gross_margin_target_pct")
    return lookup(metrics_df, normalized_targets_df, MONTH_AND_CHANNEL).withColumns(
        {
            "revenue_target_attainment": attainment.cast("decimal(38,8)"),
            "gross_margin_variance": variance.cast("decimal(38,6)"),
        }
    )


def compute_channel_performance(
    fact: DataFrame, targets_df: DataFrame, is_stored: bool = False
) -> DataFrame:
    """Compute metrics against targets by month and channel, in two scans if ``is_stored``."""
    totals_df = (summarize_stored if is_stored else summarize)(fact, MONTH_AND_CHANNEL)
    return with_targets(with_ratios(totals_df), targets_df)


def require_nonzero_divisors(metrics_df: DataFrame) -> None:
    """Raise :class:`ZeroDivisor` if any month and channel has a zero divisor."""
    if invalid_rows := metrics_df.filter(
        "0 IN (orders, revenue_with_known_cost, revenue_target)"
    ).take(5):
        group_labels = ", ".join(
            f"{row.month:%Y-%m} {row.channel}" for row in invalid_rows
        )
        raise ZeroDivisor(
            f"Orders, costed revenue or the target are zero in: {group_labels}"
        )


def sort_for_report(performance_df: DataFrame) -> DataFrame:
    """Rank and sort the final metrics by month and channel. Expects only a few rows per month."""
    position = F.dense_rank().over(Window.orderBy(*MONTH_AND_CHANNEL)).cast("bigint")
    return performance_df.select(position.alias("report_position"), "*").orderBy(
        *MONTH_AND_CHANNEL
    )
