"""Test generic operators against brute-force results on random data with nulls and a skewed key."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.made_up_feeds import frame
from tillbook.operators import joins
from tillbook.operators.allowance import allocate_in_order
from tillbook.operators.components import with_components
from tillbook.operators.duplicates import deduplicate, drop_conflicts, new_rows
from tillbook.operators.itemsets import Baskets
from tillbook.operators.ordered import exact_medians, with_running_totals, top_k
from tillbook.operators.spelling import find_nearest_spellings

RECORD_SCHEMA = "key string, value int, seen int"


@pytest.fixture
def groups():
    """Return a sequence of random amounts for each key."""
    rng = Random(1)
    sizes = {"hot": 150, None: 20, "even": 6, "odd": 5, "single": 1}
    return {
        key: rng.choices([1, 1, 2, 5, 9, 40], k=size) for key, size in sizes.items()
    }


@pytest.fixture
def amounts(spark, groups):
    rows = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    Random(2).shuffle(rows)
    return frame(spark, "key string, step int, amount int", rows)


@pytest.fixture
def several_sections(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_deduplicate_keeps_earliest_record(spark):
    rows = [("a", 1, 5), ("a", 1, 3), ("a", 2, 9), (None, None, 2), (None, None, 1)]
    assert_same_rows(
        deduplicate(frame(spark, RECORD_SCHEMA, rows), ["seen"]),
        [rows[1], rows[2], rows[4]],
    )


def test_drops_all_conflicting_records_except_null_keys(spark):
    expected = [("same", 1, 1), (None, 1, 1), (None, 2, 1)]
    dropped = [("same", 1, 2), (None, 2, 2), ("differs", 1, 1), ("differs", None, 1)]
    assert_same_rows(
        drop_conflicts(
            frame(spark, RECORD_SCHEMA, dropped + expected), ["key"], ["seen"]
        ),
        expected,
    )


def test_new_rows_uses_null_safe_equality(spark):
    existing_df = frame(spark, RECORD_SCHEMA, [("a", None, 1), (None, 1, 1)])
    incoming_df = frame(
        spark, RECORD_SCHEMA, [("a", None, 7), (None, 1, 7), ("a", 1, 8), ("a", 1, 7)]
    )
    assert_same_rows(new_rows(incoming_df, existing_df, ["seen"]), [("a", 1, 7)])


@pytest.mark.parametrize(("nulls_match", "found"), [(False, None), (True, 0)])
def test_lookup_matches_null_keys_only_when_enabled(spark, nulls_match, found):
    df = frame(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = frame(spark, "key string, value int", [("a", 1), (None, 0)])
    joined_df = joins.lookup(df, lookup_df, ["key"], nulls_match=nulls_match)
    assert_same_rows(joined_df, [("a", 1), ("", None), (None, found)])


def test_changes_can_set_a_value_to_null(spark):
    df = frame(spark, RECORD_SCHEMA, [("a", 1, 1), ("b", 2, 2)])
    changes_df = frame(spark, "key string, value int", [("a", None), ("c", 3)])
    assert_same_rows(
        joins.apply_changes(df, changes_df, ["key"]), [("a", None, 1), ("b", 2, 2)]
    )


def test_running_totals_continue_across_partitions(groups, amounts, several_sections):
    expected = [
        (key, step, total, sum(values))
        for key, values in groups.items()
        for step, total in enumerate(accumulate(values))
    ]
    totals_df = with_running_totals(
        amounts, ["key"], ["step"], {"so_far": F.col("amount")}
    )
    assert_same_rows(
        totals_df.select("key", "step", "so_far", "so_far_total"), expected
    )


def test_medians_are_exact(groups, amounts, several_sections):
    expected = [
        (key, float(median(values)), len(values)) for key, values in groups.items()
    ]
    assert_same_rows(exact_medians(amounts, ["key"], "amount"), expected)


def test_top_k(groups, amounts):
    expected = [
        (key, value, rank)
        for key, values in groups.items()
        for rank, value in enumerate(sorted(values, reverse=True)[:3], start=1)
    ]
    assert_same_rows(
        top_k(amounts, ["key"], [F.desc("amount")], 3, "place").drop("step"), expected
    )


@pytest.mark.parametrize("max_folded", [1000, 5], ids=["ordinary", "crowded"])
def test_grants_requests_within_remaining_limit(
    groups, amounts, several_sections, max_folded
):
    expected = []
    for key, values in groups.items():
        remaining = 75
        for step, amount in enumerate(values):
            granted = amount <= remaining
            remaining -= amount * granted
            expected.append((key, step, amount, step + 1, granted, remaining))
    requests_df = amounts.withColumn("limit", F.lit(75))
    allocations_df = allocate_in_order(
        requests_df, ["key"], ["step", "amount"], "amount", "limit", max_folded
    )
    assert_same_rows(allocations_df, expected)


def test_connected_components_of_chain_star_cycle_and_isolated_nodes(spark):
    nodes = Random(3).sample(range(100), 100)
    chain = nodes[:60]
    star = nodes[60:90]
    cycle = nodes[90:97]
    edges = [
        *pairwise(chain),
        *[(star[0], node) for node in star],
        *pairwise(cycle * 2),
    ]
    components = [chain, star, cycle, *[[node] for node in nodes[97:]]]
    components_df = with_components(
        frame(spark, "node int", [(node,) for node in nodes]),
        "node",
        frame(spark, "one int, other int", edges),
    )
    assert_same_rows(
        components_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


@pytest.mark.parametrize(("min_baskets", "small_basket"), [(4, 32), (4, 3), (20, 2)])
def test_frequent_itemsets_are_exact_regardless_of_partitioning(
    spark, monkeypatch, min_baskets, small_basket
):
    monkeypatch.setattr("tillbook.operators.itemsets.ITEMS_PER_BLOCK", 3)
    rng = Random(4)
    baskets = [set(range(30))] + [
        {0, *rng.choices(range(14), k=rng.choice([1, 2, 4, 9]))} for _ in range(90)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = frame(
        spark, "basket int, item int", [*rows, *rows[:40], (None, 1), (1, None)]
    )
    itemsets_df = Baskets(
        basket_items_df, "basket", "item", small_basket
    ).frequent_sets(min_baskets, 4)
    expected = [
        (list(items), count) for items, count in counts.items() if count >= min_baskets
    ]
    assert expected
    assert_same_rows(itemsets_df, expected)


def test_nearest_spellings_match_brute_force_search(spark):
    def edit_distance(source, target):
        costs = defaultdict(int)
        for i in range(len(source) + 1):
            for j in range(len(target) + 1):
                substitution_cost = costs[i - 1, j - 1] + (
                    source[i - 1 : i] != target[j - 1 : j]
                )
                min_cost = min(
                    costs[i - 1, j] + 1, costs[i, j - 1] + 1, substitution_cost
                )
                costs[i, j] = min_cost if i and j else i + j
        return costs[len(source), len(target)]

    rng = Random(5)
    words, vocabulary = (
        {"".join(rng.choices("abü🛒", k=rng.randrange(8))) for _ in range(count)}
        for count in (150, 25)
    )
    nearest = {
        word: min(
            (edit_distance(word, candidate), candidate) for candidate in vocabulary
        )
        for word in words
    }
    matches_df = find_nearest_spellings(
        frame(spark, "word string", [(word,) for word in words]),
        frame(spark, "known_word string", [(word,) for word in vocabulary]),
        by=[],
        max_edits=2,
    )
    assert_same_rows(
        matches_df,
        [
            (word, candidate)
            for word, (distance, candidate) in nearest.items()
            if distance <= 2
        ],
    )
