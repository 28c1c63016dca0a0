"""Standard performance metrics by dimensions other than month and channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import sum_columns
from tillbook.functions.periods import ROLLUP_KEY, rollup_groups
from tillbook.operators.joins import lookup
from tillbook.operators.routing import sparse_lookup
from tillbook.plans.performance import (
    AMOUNT_COLUMNS,
    MONTH_AND_CHANNEL,
    TOTAL_COLUMNS,
    count_orders,
    distinct_orders,
    sum_amounts,
    summarize,
    with_ratios,
)

# Inclusive upper bound of each discount band; anything higher is "over_50".
DISCOUNT_BANDS = {
    "none": "0",
    "to_10": "0.10",
    "to_20": "0.20",
    "to_30": "0.30",
    "to_50": "0.50",
}


def discount_band() -> Column:
    when_clauses = (
        f"WHEN discount_pct <= {upper_bound} THEN '{band}'"
        for band, upper_bound in DISCOUNT_BANDS.items()
    )
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE 'over_50' END")


def with_customer(fact_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add customer segment and region; null for guests and customers not in the master data."""
    attributes_df = customers_df.select("customer_id", "customer_segment", "region")
    return lookup(fact_df, attributes_df, ["customer_id"])


def aggregate_by_category(fact_df: DataFrame) -> DataFrame:
    """Aggregate metrics by month and category. An order counts once in each of its categories."""
    return with_ratios(summarize(fact_df, ["month", "product_category"]))


def aggregate_by_segment_and_region(
    fact_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Aggregate metrics and customer counts by year, customer segment and region.

    Lines are pre-aggregated to yearly sums and order ids per customer before the customer join.
    """
    lines_df = fact_df.withColumn("order_year", F.year("order_date"))
    customer_keys = ["order_year", "customer_id"]
    group_keys = ["order_year", "customer_segment", "region"]
    customer_totals_df = with_customer(
        sum_amounts(lines_df, customer_keys), customers_df
    )
    amounts_df = customer_totals_df.groupBy(*group_keys).agg(
        F.count("customer_id").alias("customers"), *sum_columns(*AMOUNT_COLUMNS)
    )
    order_counts_df = count_orders(
        with_customer(distinct_orders(lines_df, customer_keys), customers_df),
        group_keys,
    )
    totals_df = lookup(
        amounts_df, order_counts_df, group_keys, "inner", nulls_match=True
    )
    return with_ratios(totals_df.select(*group_keys, "customers", *TOTAL_COLUMNS))


def aggregate_by_discount_band(fact_df: DataFrame) -> DataFrame:
    """Aggregate metrics, discount amounts and loss-making lines by channel and discount band."""
    totals_df = summarize(
        fact_df.withColumn("discount_band", discount_band()),
        ["channel", "discount_band"],
        F.count("*").alias("lines"),
        F.count_if(F.col("gross_profit") < 0).alias("loss_lines"),
        *sum_columns("discount_amount"),
    )
    return with_ratios(totals_df)


def rollup_by_period_and_channel(fact_df: DataFrame) -> DataFrame:
    """Roll up metrics by month, quarter, year and grand total, per channel and across channels.

    Nearly all orders fall within one month and channel, so their counts are additive. Only orders
    that span several keep their id through the rollup, so that each group counts them once.
    """
    spanning_orders_df = (
        fact_df.select(*MONTH_AND_CHANNEL, "order_id")
        .distinct()
        .groupBy("order_id")
        .count()
        .filter("count > 1")
        .selectExpr("order_id", "order_id AS spanning_id")
    )
    flagged_df = sparse_lookup(fact_df, spanning_orders_df, ["order_id"])
    base_totals_df = summarize(flagged_df, [*MONTH_AND_CHANNEL, "spanning_id"])
    deduplicated_counts = {
        name: F.expr(f"if(spanning_id IS NULL, {name}, least({name}, 1))")
        for name in ("orders", "returned_orders")
    }
    rollup_columns = F.inline(rollup_groups(F.col("month"), F.col("channel")))
    totals_df = (
        base_totals_df.select(rollup_columns, "spanning_id", *TOTAL_COLUMNS)
        .groupBy(*ROLLUP_KEY, "spanning_id")
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .withColumns(deduplicated_counts)
        .groupBy(*ROLLUP_KEY)
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )
    return with_ratios(totals_df)


def aggregate_by_order(
    fact_df: DataFrame, sales_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per order with its value, profit and return status.

    Channel and customer are null if the order's lines conflict. Products are counted separately,
    since combining a distinct count with the sums would reshuffle all amounts by order and product.
    The string columns are also aggregated separately, or Spark would sort and spill all lines with
    their amounts. Both aggregations read ``sales_df``, if given: the same lines before enrichment.
    """

    def unique_value_or_null(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)

    def sum_rounded_to_cents(name: str) -> Column:
        return F.sum(name).cast("decimal(38,2)").alias(name)

    return_status = (
        F.when(F.sum("returned_qty") == 0, "none")
        .when(F.max("net_units") <= 0, "full")
        .otherwise("partial")
    )
    fact_by_order, sales_by_order = (
        lines_df.filter("order_id IS NOT NULL").groupBy("order_id")
        for lines_df in (fact_df, fact_df if sales_df is None else sales_df)
    )
    totals_df = fact_by_order.agg(
        F.min("order_date").alias("order_date"),
        F.count("*").alias("lines"),
        *sum_columns("units", "returned_qty"),
        sum_rounded_to_cents("gross_revenue"),
        *sum_columns("discount_amount"),
        sum_rounded_to_cents("refund_amount"),
        *sum_columns("net_revenue", "gross_profit"),
        F.bool_and(F.isnotnull("standard_unit_cost")).alias("cost_complete"),
        return_status.alias("return_status"),
    )
    attributes_df = sales_by_order.agg(
        unique_value_or_null("channel"), unique_value_or_null("customer_id")
    )
    product_counts_df = sales_by_order.agg(
        F.count_distinct("product_id").alias("products")
    )
    leading_columns = [
        "order_id",
        "order_date",
        "channel",
        "customer_id",
        "lines",
        "products",
    ]
    remaining_columns = [
        name for name in totals_df.columns if name not in leading_columns
    ]
    # Use sort-merge joins: all three are already partitioned by order and have one row per order.
    joined_df = totals_df.join(attributes_df.hint("merge"), "order_id").join(
        product_counts_df.hint("merge"), "order_id"
    )
    return joined_df.select(*leading_columns, *remaining_columns)
