"""Plausibility checks for sales and returns that pass validation but are probably wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import exact_difference, ratio
from tillbook.functions.periods import truncate_to_month
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import exact_medians
from tillbook.plans.cleaning import LINE_KEY
from tillbook.plans.fact import with_returns, with_sale_measures
from tillbook.session import materialize


def find_price_outliers(
    sales: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find lines priced at least ``factor`` times above or below their product/currency median."""
    group_keys = ["product_id", "currency"]
    lines = materialize(
        sales.filter("product_id IS NOT NULL").select(
            *LINE_KEY, *group_keys, "order_date", "unit_price"
        )
    )
    median_prices = (
        exact_medians(lines, group_keys, "unit_price")
        .filter(F.col("row_count") >= min_lines)
        .select(
            *group_keys, F.col("median").cast("decimal(11,3)").alias("median_price")
        )
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        lookup(lines, median_prices, group_keys, "inner", nulls_match=True)
        .filter((price >= median * factor) | (price * factor <= median))
        .withColumn("price_ratio", ratio(price, median))
    )


def find_grain_violations(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Find line ids with multiple fact rows, and the refund amount overcounted as a result.

    The few duplicate keys are identified first, so only they are joined to the returns.
    """
    duplicate_keys = (
        with_sale_measures(sales)
        .groupBy(*LINE_KEY)
        .agg(
            F.count(*LINE_KEY).alias("versions"),
            F.min("units").alias("min_units"),
            F.max("units").alias("max_units"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
            F.sum("sales_net_revenue").alias("sales_net_revenue"),
        )
        .filter("versions > 1")
    )
    versions = F.col("versions")
    refund = F.col("refund_amount")
    return (
        with_returns(duplicate_keys, returns)
        .withColumn(
            "net_revenue", exact_difference("sales_net_revenue", versions * refund)
        )
        .withColumn("excess_refund", ((versions - 1) * refund).cast("decimal(38,2)"))
        .drop("sales_net_revenue", "returned_qty", "refund_amount")
    )


def find_implausible_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Find lines whose returns exceed the sale in total, predate it or include a negative refund.

    A tolerance of one cent per refund allows for the rounding of discounted prices.
    """
    return_totals = returns.groupBy(*LINE_KEY).agg(
        F.count("*").alias("return_count"),
        F.sum("return_qty").alias("returned_qty"),
        F.sum("refund_amount").alias("refund_amount"),
        F.min("refund_amount").alias("least_refund"),
        F.min("return_date").alias("first_return_date"),
    )
    sales_with_returns = (
        lookup(with_sale_measures(sales), return_totals, LINE_KEY, "inner")
        .groupBy(*return_totals.columns)
        .agg(
            F.max("units").alias("units_sold"),
            F.max("sales_net_revenue").alias("sale_value"),
            F.min("order_date").alias("first_order_date"),
        )
    )
    return sales_with_returns.selectExpr(
        *LINE_KEY,
        "return_count",
        "returned_qty",
        "refund_amount",
        "units_sold",
        "sale_value",
        "returned_qty > units_sold AS over_returned",
        "refund_amount - sale_value > 0.01 * return_count AS over_refunded",
        "least_refund < 0 AS negative_refund",
        "first_return_date < first_order_date AS before_order",
    ).filter("over_returned OR over_refunded OR negative_refund OR before_order")


def find_inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Find orders whose lines differ in date, channel, currency or customer."""

    def count_distinct_with_nulls(*columns: Column | str) -> Column:
        return F.count_distinct(F.struct(*columns))

    order_headers = materialize(
        sales.filter("order_id IS NOT NULL")
        .groupBy("order_id", "order_date", "channel", "currency", "customer_id")
        .agg(F.count("*").alias("head_lines"))
    )
    # Multiple distinct counts expand their input, so filter to the few inconsistent orders first.
    inconsistent_ids = order_headers.groupBy("order_id").count().filter("count > 1")
    return (
        lookup(order_headers, inconsistent_ids, ["order_id"], "inner")
        .groupBy("order_id")
        .agg(
            F.sum("head_lines").alias("lines"),
            count_distinct_with_nulls("order_date").alias("dates"),
            count_distinct_with_nulls("channel").alias("channels"),
            count_distinct_with_nulls("currency").alias("currencies"),
            count_distinct_with_nulls("customer_id").alias("customers"),
            count_distinct_with_nulls(truncate_to_month("order_date"), "channel").alias(
                "report_groups"
            ),
        )
    )
