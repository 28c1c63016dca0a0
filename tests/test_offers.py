"""Test that frequent pairs and recommendations are exact without shuffling most candidates."""

from collections import Counter
from datetime import date
from itertools import combinations, permutations
from random import Random

from tests.comparison import assert_same_rows
from tests.made_up_feeds import frame
from tests.shuffles import max_shuffle_rows
from tillbook.models import recommendations
from tillbook.operators import itemsets
from tillbook.session import materialize


def test_pairs_from_large_baskets_are_not_shuffled(spark, monkeypatch):
    rng, captured_dfs = Random(6), []
    baskets = [sorted(rng.sample(range(600), 60)) for _ in range(50)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    miner = itemsets.Baskets(
        frame(spark, "basket int, item int", rows), "basket", "item"
    )
    monkeypatch.setattr(
        itemsets, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    pairs_df = miner.frequent_pairs(3).select("item_a", "item_b", "baskets")
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert_same_rows(
        pairs_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    )
    assert 0 < max_shuffle_rows(captured_dfs[-1]) <= len(rows)


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TIES_PER_PAGE", 4)
    monkeypatch.setattr(itemsets, "ITEMS_PER_BLOCK", 8)
    monkeypatch.setattr(itemsets, "BESTSELLER_BASKETS", 40)
    rng = Random(7)
    product_ids = [f"P{n}" for n in range(90)]
    weights = [1 / (n + 4) for n in range(90)]
    active_ids = set(product_ids) - set(product_ids[::7])
    sizes = rng.choices([1, 3, 9, 20, 60], k=150)
    purchases = {
        f"C{n}": set(rng.choices(product_ids, weights, k=size))
        for n, size in enumerate(sizes)
    }
    purchases |= {"all": set(product_ids), "most": set(product_ids[3:])}

    buyer_counts = Counter(
        item for items in purchases.values() for item in items & active_ids
    )
    pair_counts = Counter(
        pair for items in purchases.values() for pair in permutations(items, 2)
    )
    pair_totals = {
        item: sum(len(basket) - 1 for basket in purchases.values() if item in basket)
        for item in product_ids
    }

    def score(items, product):
        prior = buyer_counts[product] / buyer_counts.total()
        cooccurrences = [
            (pair_counts[item, product], pair_totals[item]) for item in items
        ]
        smoothed_scores = [
            (n + 50 * prior) / (total + 50)
            for n, total in cooccurrences
            if n >= 3 and n > total * prior
        ]
        return max([prior, *smoothed_scores])

    expected = []
    for customer, items in purchases.items():
        ranked = sorted(
            active_ids - items, key=lambda product: (-score(items, product), product)
        )
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(ranked[:5], start=1)
        ]
    rows = [
        (customer_id, item, date(2025, 1, 1))
        for customer_id, items in purchases.items()
        for item in items
    ]
    sales_df = frame(
        spark, "customer_id string, product_id string, order_date date", rows
    )
    product_rows = [(item, item in active_ids) for item in product_ids]
    products_df = frame(spark, "product_id string, active_flag boolean", product_rows)
    recommendations_df = recommendations.recommend(
        sales_df, products_df, date(2025, 2, 1), small_basket=30
    )
    assert_same_rows(recommendations_df, expected)
