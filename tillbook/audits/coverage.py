"""Coverage audits for the monthly metrics: unknown costs, unmatched targets and mixed currencies.

The window functions here run over aggregated rows, with only a few per month and channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.feeds import CHANNELS, PRODUCTS
from tillbook.functions.arithmetic import coalesce_zero, ratio, sum_columns
from tillbook.functions.labels import normalize_label
from tillbook.functions.periods import truncate_to_month
from tillbook.operators.joins import lookup, union_by_name
from tillbook.plans.cleaning import standardize_feed
from tillbook.plans.performance import MONTH_AND_CHANNEL


def _month_channel_revenue_share() -> Column:
    return ratio(
        "net_revenue", F.sum("net_revenue").over(Window.partitionBy(*MONTH_AND_CHANNEL))
    )


def cost_exposure(fact_df: DataFrame, raw_products_df: DataFrame) -> DataFrame:
    """Aggregate revenue by month, channel and cost status (known, or why the cost is unknown)."""
    product_status_df = (
        standardize_feed(raw_products_df.select(*PRODUCTS.columns), PRODUCTS)
        .distinct()
        .groupBy("product_id")
        .agg(
            F.when(F.count("*") > 1, "master_conflict")
            .when(F.count("standard_unit_cost") == 0, "cost_missing")
            .otherwise("known")
            .alias("master_status")
        )
    )
    cost_status = F.when(F.col("product_id").isNull(), "no_product_id").otherwise(
        F.coalesce("master_status", F.lit("not_in_master"))
    )
    product_sales_df = fact_df.groupBy(*MONTH_AND_CHANNEL, "product_id").agg(
        F.count("*").alias("lines"), *sum_columns("net_revenue")
    )
    return (
        lookup(product_sales_df, product_status_df, ["product_id"])
        .groupBy(*MONTH_AND_CHANNEL, cost_status.alias("cost_status"))
        .agg(
            *sum_columns("lines"),
            F.count("product_id").alias("products"),
            *sum_columns("net_revenue"),
        )
        .withColumn("revenue_share", _month_channel_revenue_share())
    )


def target_coverage(sales_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Report the first failed check, if any, for each month and channel with sales or a target."""
    sales_counts_df = sales_df.groupBy(
        truncate_to_month("order_date").alias("month"), "channel"
    ).agg(F.count("*").alias("lines"))
    normalized_targets_df = targets_df.select(
        "month",
        normalize_label(F.col("channel")).alias("channel"),
        F.struct("revenue_target", "gross_margin_target_pct").alias("target"),
    )
    coverage_df = (
        union_by_name([sales_counts_df, normalized_targets_df])
        .groupBy(*MONTH_AND_CHANNEL)
        .agg(
            coalesce_zero(F.sum("lines")).alias("lines"),
            F.count("target").alias("target_rows"),
            F.min("target").alias("least"),
            F.max("target").alias("greatest"),
        )
    )
    is_usable = F.expr(
        "least.revenue_target > 0 AND least.gross_margin_target_pct IS NOT NULL"
    )
    status = (
        F.when(F.col("month").isNull() | F.col("channel").isNull(), "incomplete_key")
        .when(F.col("target_rows") == 0, "no_target")
        .when(F.col("channel").isin(*CHANNELS), "needs_alias")
        .when(F.col("lines") == 0, "no_sales")
        .when(F.col("least") != F.col("greatest"), "conflicting_targets")
        .when(F.col("target_rows") > 1, "repeated_target")
        .when(is_usable, "ok")
        .otherwise("unusable_target")
    )
    return coverage_df.select(
        *MONTH_AND_CHANNEL, "lines", "target_rows", status.alias("status")
    )


def currency_reconciliation(fact_df: DataFrame) -> DataFrame:
    """Reconcile gross to net revenue by month, channel and currency."""
    return (
        fact_df.groupBy(*MONTH_AND_CHANNEL, "currency")
        .agg(
            F.count("*").alias("lines"),
            F.sum("gross_revenue").cast("decimal(38,2)").alias("gross_revenue"),
            F.sum("discount_amount").alias("discount_amount"),
            F.sum("refund_amount").cast("decimal(38,2)").alias("refund_amount"),
            F.sum("net_revenue").alias("net_revenue"),
        )
        .withColumn(
            "currencies", F.count("*").over(Window.partitionBy(*MONTH_AND_CHANNEL))
        )
        .withColumn("revenue_share", _month_channel_revenue_share())
    )
