"""Approximate aggregations using fixed-size sketches, and reproducible order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import sum_columns
from tillbook.functions.periods import ROLLUP_KEY, truncate_to_month, rollup_groups
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import top_k
from tillbook.plans.performance import MONTH_AND_CHANNEL
from tillbook.session import materialize

# 2**14 registers: 16 KB for each sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# With this many counters, a product's count error is below 0.03% of its channel's order lines.
MAX_TRACKED_PRODUCTS = 10_000
COUNT_TOLERANCE = 0.0005


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog sketches of orders and customers by month and channel."""

    def build_sketch(name: str) -> Column:
        # Hash first so that empty ids are counted; the sketch ignores empty strings.
        hashed_id = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_agg(hashed_id, HLL_LG_CONFIG_K)

    return sales.groupBy(truncate_to_month("order_date").alias("month"), "channel").agg(
        F.count("*").alias("lines"),
        build_sketch("order_id").alias("order_sketch"),
        build_sketch("customer_id").alias("customer_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate orders and customers for every period and channel by merging monthly sketches."""
    groups = F.inline(rollup_groups(F.col("month"), F.col("channel")))
    return (
        sketches.select(groups, "lines", "order_sketch", "customer_sketch")
        .groupBy(*ROLLUP_KEY)
        .agg(
            *sum_columns("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias(
                "approx_orders"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias(
                "approx_customers"
            ),
        )
    )


def _aggregate_orders(fact: DataFrame) -> DataFrame:
    orders = fact.filter("order_id IS NOT NULL").groupBy(*MONTH_AND_CHANNEL, "order_id")
    return orders.agg(F.count("*").alias("lines"), *sum_columns("net_revenue"))


def estimate_order_value_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate order value percentiles for each month and channel."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    values = F.percentile_approx(
        F.col("net_revenue").cast("double"), quantiles, PERCENTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "values")
    return (
        _aggregate_orders(fact)
        .groupBy(*MONTH_AND_CHANNEL)
        .agg(F.count("*").alias("orders"), values.alias("values"))
        .select("*", F.explode(percentile_map).alias("percentile", "order_value"))
        .select(*MONTH_AND_CHANNEL, "percentile", "orders", "order_value")
    )


def estimate_frequent_products(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all products with at least ``min_share`` of a channel's order lines.

    Products just below the threshold may also be included. Each task shuffles one frequent-items
    sketch per channel instead of a count for every product.
    """
    if min_share < 2 * COUNT_TOLERANCE:
        raise ValueError(
            f"The summaries cannot resolve a share below {2 * COUNT_TOLERANCE}."
        )
    share_threshold = min_share - COUNT_TOLERANCE
    max_products = int(1 / (share_threshold - COUNT_TOLERANCE / 2))
    return (
        sales.filter("product_id IS NOT NULL")
        .groupBy("channel")
        .agg(
            F.expr(
                f"approx_top_k(product_id, {max_products}, {MAX_TRACKED_PRODUCTS}) AS top"
            ),
            F.count("*").alias("channel_lines"),
        )
        .select(
            "channel",
            F.inline("top").alias("product_id", "approx_lines"),
            "channel_lines",
        )
        .filter(F.col("approx_lines") >= F.col("channel_lines") * share_threshold)
    )


def sample_orders(
    fact: DataFrame, sample_size: int = 25, seed: str = "audit:"
) -> DataFrame:
    """Draw a weighted, stratified sample of up to ``sample_size`` orders per month and channel.

    Sampling is deterministic: it selects the orders with the smallest SHA-256 hash of ``seed``
    concatenated with the order id. The weights sum to each stratum's order count.
    """
    orders = materialize(_aggregate_orders(fact))
    strata = orders.groupBy(*MONTH_AND_CHANNEL).agg(
        F.count("*").alias("stratum_orders")
    )
    digest = F.sha2(F.concat(F.lit(seed), "order_id"), 256)
    sample = top_k(orders, MONTH_AND_CHANNEL, [digest], sample_size, "place").drop(
        "place"
    )
    weight = F.col("stratum_orders") / F.least("stratum_orders", F.lit(sample_size))
    return lookup(sample, strata, MONTH_AND_CHANNEL, nulls_match=True).withColumn(
        "weight", weight
    )
