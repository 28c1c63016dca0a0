"""Product performance reports. Order lines are aggregated by product before joining or ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import coalesce_zero, ratio, sum_columns
from tillbook.functions.labels import normalize_label
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_running_totals, top_k
from tillbook.plans.cleaning import LINE_KEY
from tillbook.plans.fact import with_product
from tillbook.plans.performance import MONTH_AND_CHANNEL
from tillbook.session import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of
# all higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def build_scorecard(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales, profit, returns and price realisation per master product, even if unsold."""
    product_sales = fact.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        *sum_columns(
            "units", "returned_qty", "net_revenue", "gross_profit", "sales_net_revenue"
        ),
        F.max("order_date").alias("last_order_date"),
    )
    catalog = products.select(
        "product_id", "product_category", "active_flag", "list_price"
    )
    return lookup(
        catalog.filter("product_id IS NOT NULL"), product_sales, ["product_id"]
    ).select(
        *catalog.columns,
        *[
            coalesce_zero(name).alias(name)
            for name in ("lines", "units", "returned_qty", "net_revenue")
        ],
        "gross_profit",
        "last_order_date",
        ratio("returned_qty", "units").alias("unit_return_rate"),
        ratio("sales_net_revenue", F.expr("units * list_price")).alias(
            "price_realisation"
        ),
    )


def assign_abc_classes(fact: DataFrame) -> DataFrame:
    """Rank products by net revenue and assign ABC classes by cumulative revenue share."""
    products = (
        fact.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*sum_columns("net_revenue"))
    )
    # Line amounts have eight decimal places; the lower precision keeps the sums below exact.
    clamped_revenue = F.greatest("net_revenue", F.lit(0)).cast("decimal(27,8)")
    ranked_products = with_running_totals(
        products,
        by=[],
        order=[F.desc("net_revenue"), "product_id"],
        amounts={"revenue_rank": F.lit(1), "earned": clamped_revenue},
    )
    preceding_revenue = F.col("earned").cast("decimal(32,8)") - clamped_revenue
    total_revenue = F.col("earned_total").cast("decimal(32,8)")
    class_exprs = [
        F.when(
            (clamped_revenue > 0)
            & (preceding_revenue * 100 < total_revenue * threshold),
            name,
        )
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked_products.select(
        "product_id",
        "net_revenue",
        "revenue_rank",
        ratio("earned", total_revenue).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def rank_best_sellers(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by net revenue for each month and channel."""
    product_sales = materialize(
        fact.groupBy(*MONTH_AND_CHANNEL, "product_id", "product_category").agg(
            *sum_columns("net_revenue", "net_units")
        )
    )
    totals = product_sales.groupBy(*MONTH_AND_CHANNEL).agg(
        F.sum("net_revenue").alias("total")
    )
    sort_order = [F.desc("net_revenue"), "product_id"]
    non_null_products = product_sales.filter("product_id IS NOT NULL")
    top_products = top_k(
        non_null_products, MONTH_AND_CHANNEL, sort_order, top_n, "revenue_rank"
    )
    return lookup(top_products, totals, MONTH_AND_CHANNEL, nulls_match=True).select(
        *MONTH_AND_CHANNEL,
        "revenue_rank",
        "product_id",
        "product_category",
        "net_revenue",
        "net_units",
        ratio("net_revenue", "total").alias("revenue_share"),
    )


def aggregate_returns_by_reason(
    returns: DataFrame, returned_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate returns by category and reason, normalizing the reason's case and whitespace.

    Each return is counted once. If its order line has several product ids, the smallest is used.
    """
    line_products = returned_sales.groupBy(*LINE_KEY).agg(
        F.min("product_id").alias("product_id")
    )
    reason = F.nullif(
        normalize_label(F.regexp_replace("return_reason", r"\s+", " ")), F.lit("")
    )
    returns_by_reason = materialize(
        with_product(lookup(returns, line_products, LINE_KEY), products)
        .groupBy("product_category", reason.alias("reason"))
        .agg(
            F.count("*").alias("return_count"),
            F.sum("return_qty").alias("returned_qty"),
            *sum_columns("refund_amount"),
        )
    )
    totals = returns_by_reason.groupBy("product_category").agg(
        F.sum("returned_qty").alias("total")
    )
    return lookup(
        returns_by_reason, totals, ["product_category"], nulls_match=True
    ).select(
        *returns_by_reason.columns,
        ratio("returned_qty", "total").alias("share_of_units"),
    )
