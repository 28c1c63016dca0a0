"""Market basket analysis. A basket is the set of products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import with_components
from tillbook.operators.itemsets import Baskets
from tillbook.session import materialize

MAX_BUNDLE_SIZE = 4


def build_order_baskets(sales_df: DataFrame) -> Baskets:
    return Baskets(sales_df, basket="order_id", item="product_id")


def compute_pair_affinity(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Compute lift and confidence in both directions for pairs in ``min_orders`` or more orders."""
    return baskets.frequent_pairs(min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "baskets / baskets_a AS confidence_a_to_b",
        "baskets / baskets_b AS confidence_b_to_a",
        f"baskets / baskets_a * {baskets.total} / baskets_b AS lift",
    )


def find_bundles(
    baskets: Baskets, min_orders: int = 5, inverse_min_support: int = 20_000
) -> DataFrame:
    """Find frequent itemsets of two to four products.

    Each needs at least ``min_orders`` orders and a support of at least ``1 / inverse_min_support``.
    """
    min_support_count = max(
        min_orders, (baskets.total + inverse_min_support - 1) // inverse_min_support
    )
    return baskets.frequent_sets(min_support_count, MAX_BUNDLE_SIZE).select(
        *[
            F.get("items", index).alias(f"product_{index + 1}")
            for index in range(MAX_BUNDLE_SIZE)
        ],
        F.size("items").alias("set_size"),
        F.col("baskets").alias("orders"),
        F.try_divide("baskets", F.lit(baskets.total)).alias("support"),
    )


def find_affinity_groups(
    baskets: Baskets, min_orders: int = 3, min_jaccard_pct: int = 3
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    An edge requires at least ``min_orders`` shared orders and a Jaccard similarity of at least
    ``min_jaccard_pct`` percent.
    """
    union_size = F.expr("baskets_a + baskets_b - baskets")
    edges_df = materialize(
        baskets.frequent_pairs(min_orders)
        .filter(F.col("baskets") * 100 >= union_size * min_jaccard_pct)
        .select("item_a", "item_b")
    )
    endpoints_df = edges_df.selectExpr("explode(array(item_a, item_b)) AS product_id")
    return with_components(
        endpoints_df.groupBy("product_id").count(), "product_id", edges_df
    ).selectExpr(
        "product_id",
        "component AS group_id",
        "component_size AS group_size",
        "count AS links",
    )
