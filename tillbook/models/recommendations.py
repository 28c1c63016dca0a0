"""Product recommendations based on popularity and item co-occurrence.

A product's score for a customer is its highest purchase share, either across all customers or among
the other purchases of customers who bought an item in that customer's history. Shares are computed
from exact counts of the buyers that each pair of products has in common.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import coalesce_zero
from tillbook.operators.itemsets import SMALL_BASKET, Baskets
from tillbook.operators.joins import (
    broadcast_if_small,
    lookup,
    semi_join,
    union_by_name,
)
from tillbook.operators.ordered import with_running_totals, top_k
from tillbook.session import materialize, materialize_all

# Minimum support: pairs with fewer common buyers are not treated as associated.
MIN_COMMON_BUYERS = 3
# Smoothing prior: pseudo-purchases added per item, distributed by overall popularity.
PRIOR_PURCHASES = 50
# Page size for joining an item's associations. Does not affect the results.
TIES_PER_PAGE = 128


def recommend(
    sales: DataFrame,
    products: DataFrame,
    trained_before: date,
    k: int = 5,
    small_basket: int = SMALL_BASKET,
) -> DataFrame:
    """Return each customer's top ``k`` active products, among those bought only by others.

    A customer with n purchased products excludes at most n entries of any ranking, so its first
    ``n + k`` entries always contain the top ``k``. ``small_basket`` only affects how work is split.
    """
    training = sales.filter(F.col("order_date") < trained_before).select(
        "customer_id", "product_id"
    )
    product_index = _index_products(training)
    purchases = lookup(training.dropna(), product_index, ["product_id"], "inner")
    baskets = Baskets(purchases, "customer_id", "product", small_basket)
    active = semi_join(product_index, products.filter("active_flag"), ["product_id"])
    popularity = _rank_active_products(baskets, active)
    associations = _rank_item_associations(baskets, popularity)

    purchased = baskets.members.selectExpr("basket", "item AS product", "true AS owned")
    scored = (
        union_by_name(
            [_select_candidates(baskets, popularity, associations, k), purchased]
        )
        .groupBy(F.col("basket").alias("customer_id"), "product")
        .agg(F.max("share").alias("score"), F.bool_or("owned").alias("owned"))
        .filter("owned IS NULL")
    )
    ranked = top_k(
        scored, ["customer_id"], [F.desc("score"), "product"], k, "offer_rank"
    )
    return lookup(ranked, product_index, ["product"]).select(
        "customer_id", "offer_rank", "product_id"
    )


def _index_products(sales: DataFrame) -> DataFrame:
    """Map each id to an order-preserving integer ``product`` index to reduce shuffle size."""
    ids = materialize(sales.select("product_id").dropna().distinct())
    ranked = with_running_totals(ids, [], ["product_id"], {"product": F.lit(1)})
    return materialize(ranked.selectExpr("product_id", "int(product) AS product"))


def _select_candidates(
    baskets: Baskets, popularity: DataFrame, associations: DataFrame, k: int
) -> DataFrame:
    """Select the popular and associated products that meet each customer's score threshold."""
    max_rank = baskets.largest + k
    popular = broadcast_if_small(
        popularity.filter(F.col("place") <= max_rank), max_rank
    )
    thresholds = _compute_score_thresholds(baskets, popular, associations, k)
    customer_cols = ["basket", "reach", "bar"]
    ranks = (
        thresholds.select(*customer_cols)
        .distinct()
        .selectExpr("*", "explode(sequence(1, reach)) place")
    )
    pages = thresholds.select(*customer_cols, F.inline("sources")).select(
        *customer_cols,
        "item",
        F.expr(
            f"explode(sequence(0, least(reach, partners) DIV {TIES_PER_PAGE})) AS page"
        ),
    )
    paged = associations.drop("partners").withColumn(
        "page", F.expr(f"place DIV {TIES_PER_PAGE}")
    )
    candidate_dfs = [
        lookup(ranks, popular, ["place"], "inner"),
        lookup(pages, paged, ["item", "page"], "inner"),
    ]
    candidates = union_by_name(candidate_dfs).filter("place <= reach AND share >= bar")
    return candidates.select("basket", "product", "share")


def _compute_score_thresholds(
    baskets: Baskets, popular: DataFrame, associations: DataFrame, k: int
) -> DataFrame:
    """Compute a per-customer score threshold (``bar``) met by ``k`` unpurchased products, or 0.

    The popularity share at rank ``reach`` is one lower bound. The top associations of the purchased
    items usually give a tighter one. ``sources`` lists the purchased items with an association that
    meets the threshold. Very large baskets span several rows and use the popularity bound.
    """
    association = F.struct("share", "product", "item", "partners")
    top_associations = lookup(
        baskets.members, associations.filter("place = 1"), ["item"]
    )
    blocks = baskets.in_blocks(top_associations).agg(
        F.collect_list("item").alias("owned"),
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("share"), association)), asc=False
        ).alias("ties"),
    )
    kth_product = F.get(F.array_except("ties.product", "owned"), k - 1)
    kth_share = F.try_element_at(
        "ties.share", F.array_position("ties.product", kth_product).cast("int")
    )
    threshold = coalesce_zero(F.greatest("share", F.when(F.isnull("size"), kth_share)))
    max_rank = F.coalesce("size", F.size("owned")) + k
    return materialize(
        lookup(blocks.withColumn("place", max_rank), popular, ["place"])
        .select("basket", F.col("place").alias("reach"), threshold.alias("bar"), "ties")
        .withColumn("ties", F.filter("ties", lambda x: x["share"] >= F.col("bar")))
        .selectExpr(
            "basket", "reach", "bar", "arrays_zip(ties.item, ties.partners) AS sources"
        )
    )


def _rank_item_associations(baskets: Baskets, popularity: DataFrame) -> DataFrame:
    """For each ``item``, rank the co-purchased products with lift above 1 by smoothed ``share``."""
    purchases = lookup(baskets.members, baskets.sizes, ["basket"])
    pairs, other_purchases = materialize_all(
        baskets.frequent_pairs(MIN_COMMON_BUYERS).select("item_a", "item_b", "baskets"),
        purchases.groupBy("item").agg(F.sum(F.col("size") - 1).alias("others")),
    )
    both_directions = "stack(2, item_a, item_b, item_b, item_a) AS (item, product)"
    overall_shares = popularity.selectExpr("product", "share AS overall")
    share_expr = f"(baskets + {PRIOR_PURCHASES} * overall) / (others + {PRIOR_PURCHASES}) AS share"
    directed_pairs = lookup(
        pairs.selectExpr(both_directions, "baskets"), other_purchases, ["item"]
    )
    associations = (
        lookup(directed_pairs, overall_shares, ["product"], "inner")
        .filter("baskets > others * overall")
        .selectExpr("item", "product", share_expr)
    )
    ranked = with_running_totals(
        associations, ["item"], [F.desc("share"), "product"], {"place": F.lit(1)}
    )
    return materialize(ranked.withColumnRenamed("place_total", "partners"))


def _rank_active_products(baskets: Baskets, active: DataFrame) -> DataFrame:
    """Return the rank (``place``) and ``share`` by buyer count of each active product with sales."""
    buyer_counts = semi_join(
        baskets.item_counts.toDF("product", "count"), active, ["product"]
    )
    measures = {"place": F.lit(1), "buyers": F.col("count")}
    ranked = with_running_totals(
        buyer_counts, [], [F.desc("count"), "product"], measures
    )
    return materialize(
        ranked.selectExpr("product", "place", "count / buyers_total AS share")
    )
