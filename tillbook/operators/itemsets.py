"""Exact frequent itemset counting for baskets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import coalesce_zero, sum_if
from tillbook.operators.joins import (
    broadcast_if_small,
    lookup,
    semi_join,
    union_by_name,
)
from tillbook.operators.ordered import top_k
from tillbook.session import materialize, materialize_all

# These settings control how work is distributed across tasks. They do not affect the counts.
SMALL_BASKET = 1024
MAX_DEFERRED_ITEMS = 16
ITEMS_PER_BLOCK = 512
PAIRS_PER_TASK = 1_000_000
BESTSELLER_BASKETS = 100_000


class Baskets:
    """Baskets of items, materialized once and reused across counting passes.

    Attributes:
        members: The distinct pairs of ``basket`` and ``item``.
        item_counts: The number of ``baskets`` that contain each ``item``.
        sizes: The ``size`` of each ``basket``.
        total: The number of baskets.
        largest: The size of the largest basket.
    """

    def __init__(
        self, df: DataFrame, basket: str, item: str, small_basket: int = SMALL_BASKET
    ):
        basket_items = df.select(basket, item).toDF("basket", "item")
        self.members = materialize(basket_items.dropna().distinct())
        self.item_counts, self.sizes = materialize_all(
            self.members.groupBy("item").agg(F.count("*").alias("baskets")),
            self.members.groupBy("basket").agg(F.count("*").alias("size")),
        )
        is_large = F.col("size") > small_basket
        size_stats = self.sizes.agg(
            F.count("*"),
            coalesce_zero(F.max("size")),
            F.count_if(is_large),
            _count_pairs_if(~is_large),
        )
        self.total, self.largest, large_count, self._small_pairs = size_stats.first()
        self._large_sizes = broadcast_if_small(self.sizes.filter(is_large), large_count)

    def in_blocks(self, members: DataFrame) -> GroupedData:
        """Group (``basket``, ``item``) rows by basket, splitting large baskets by ``block``.

        A small basket forms a single group and has a null ``size``.
        """
        return _group_by_block(lookup(members, self._large_sizes, ["basket"]))

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

        ``baskets`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are its items'.

        Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids enumerating every pair in
        large baskets. Each item defers its largest ones, but fewer than ``min_baskets``, so a
        frequent pair still co-occurs in a basket that neither item deferred. Its count is then
        completed by a lookup in the deferred baskets. The largest basket generates no pairs.
        Only pairs that could reach the threshold with the deferred baskets are materialized.
        """
        max_deferred = min(min_baskets - 1, MAX_DEFERRED_ITEMS)
        small, large = self._members_by_size(min_baskets, max_deferred)
        non_deferred = large.filter("NOT aside")
        remaining_sizes = non_deferred.groupBy("basket").agg(F.count("*").alias("size"))
        pair_count = (
            self._small_pairs
            + remaining_sizes.agg(_count_pairs_if(F.lit(True))).first()[0]
        )
        cooccurrences = _count_cooccurrences(
            _build_partner_lists(small, non_deferred), int(pair_count)
        )
        candidates = materialize(
            cooccurrences.filter(F.col("met") + F.col("unseen") >= min_baskets)
        )
        pairs = (
            lookup(
                candidates,
                _count_deferred_pairs(candidates, large),
                ["item_a", "item_b"],
            )
            .select(
                "item_a",
                "item_b",
                (F.col("met") + coalesce_zero("found")).alias("baskets"),
            )
            .filter(F.col("baskets") >= min_baskets)
        )
        for side in "ab":
            counts = self.item_counts.toDF(f"item_{side}", f"baskets_{side}")
            pairs = lookup(pairs, counts, [f"item_{side}"])
        return pairs

    def frequent_sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """Return itemsets of two to ``max_size`` items found in at least ``min_baskets`` baskets.

        ``items`` is the itemset and ``baskets`` is its support count.

        An itemset is extended only with a more frequent item, and only if every subset of the
        result is frequent. Each candidate is then checked against the baskets that contain its
        prefix. This avoids enumerating each basket's subsets, and the most frequent item never
        starts an itemset.
        """
        rarest_first_expr = (
            "if(baskets_a <= baskets_b, array(item_a, item_b), array(item_b, item_a))"
        )
        pairs = self.frequent_pairs(min_baskets).selectExpr(
            f"{rarest_first_expr} AS items", "baskets"
        )
        levels = [materialize(pairs)]
        supporting_baskets = None
        for size in range(3, max_size + 1):
            candidates = materialize(_generate_candidates(levels[-1], levels[0], size))
            if candidates.isEmpty():
                break
            if supporting_baskets is None:
                singletons = self.members.selectExpr("basket", "array(item) AS items")
                prefixes = candidates.selectExpr(
                    "slice(items, 1, 2) AS items"
                ).distinct()
                supporting_baskets = self._grow(singletons, prefixes)
            supporting_baskets = materialize(self._grow(supporting_baskets, candidates))
            support_counts = supporting_baskets.groupBy("items").agg(
                F.count("*").alias("baskets")
            )
            levels.append(support_counts.filter(F.col("baskets") >= min_baskets))
        return union_by_name(levels).withColumn("items", F.sort_array("items"))

    def _members_by_size(
        self, min_baskets: int, max_deferred: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows of frequent items into those from small and from large baskets.

        ``aside`` flags the deferred rows of large baskets. ``unseen`` is the total number of an
        item's ``baskets`` that are deferred.
        """
        is_large = F.isnotnull("size")
        members_with_size = lookup(self.members, self._large_sizes, ["basket"])
        frequent_items = lookup(
            self.item_counts.filter(F.col("baskets") >= min_baskets),
            members_with_size.filter(is_large).groupBy("item").count(),
            ["item"],
        ).select(
            "item",
            "baskets",
            F.least(coalesce_zero("count"), F.lit(max_deferred)).alias("unseen"),
        )
        members = lookup(
            members_with_size, materialize(frequent_items), ["item"], "inner"
        )
        large = members.filter(is_large)
        largest_per_item = top_k(
            large, ["item"], [F.desc("size"), "basket"], max_deferred, "place"
        )
        ranked = lookup(
            large,
            largest_per_item.select("basket", "item", "place"),
            ["basket", "item"],
        )
        flagged = ranked.withColumn("aside", F.isnotnull("place"))
        return members.filter(~is_large), materialize(flagged)

    def _grow(self, prefix_baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
        """Find the baskets containing each itemset, given those containing all but its last item."""
        extensions = itemsets.selectExpr(
            "slice(items, 1, size(items) - 1) AS items", "element_at(items, -1) AS item"
        )
        candidates = lookup(prefix_baskets, extensions, ["items"], "inner")
        matches = lookup(candidates, self.members, ["basket", "item"], "inner")
        return matches.select(
            "basket", F.array_append("items", F.col("item")).alias("items")
        )


def _count_pairs_if(condition: Column) -> Column:
    return sum_if(condition, F.expr("size / 2 * (size - 1)"))


def _repartition_for_explode(df: DataFrame, *by: str, at_least: int = 1) -> DataFrame:
    """Repartition before an explode so Spark does not coalesce the input into too few tasks."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, at_least), *by)


def _block_count() -> Column:
    return F.ceil(F.coalesce("size", F.lit(1)) / ITEMS_PER_BLOCK)


def _group_by_block(members: DataFrame) -> GroupedData:
    members_with_block = members.withColumn(
        "block", F.pmod(F.xxhash64("item"), _block_count())
    )
    return _repartition_for_explode(members_with_block, "basket", "block").groupBy(
        "basket", "block", "size"
    )


def _build_partner_lists(small: DataFrame, large: DataFrame) -> DataFrame:
    """For each ``item`` in a basket, list the basket's more frequent items as ``partners``.

    The non-deferred items of a large basket are split into blocks and distributed across tasks.
    """
    member = F.struct("baskets", "item", "unseen")
    sorted_members = F.sort_array(F.collect_list(member)).alias("members")
    small_basket_partners = (
        _group_by_block(small)
        .agg(sorted_members)
        .select("members", F.col("members.item").alias("items"))
        .select("items", F.posexplode("members").alias("index", "own"))
        .selectExpr("own.*", "slice(items, index + 2, size(items)) AS partners")
    )
    block_ids = F.explode(F.sequence(F.lit(0), _block_count() - 1)).alias("block")
    large_basket_partners = (
        _repartition_for_explode(
            large.select("basket", block_ids, member.alias("own")), "basket", "block"
        )
        .join(_group_by_block(large).agg(sorted_members), ["basket", "block"])
        .selectExpr("own.*", "filter(members, other -> other > own).item AS partners")
    )
    return union_by_name([small_basket_partners, large_basket_partners])


def _count_cooccurrences(partner_lists: DataFrame, pair_count: int) -> DataFrame:
    """Count each pair's co-occurrences (``met``) and bound its deferred ones (``unseen``).

    Most pairs occur once, so map-side aggregation would save little. The partner lists are
    shuffled instead, and an item's pairs are exploded only in the task that counts them. A hot
    item has too many lists for one task but few partners more frequent than itself, so its pairs
    are aggregated map-side to avoid skew.
    """
    is_hot_item = F.col("baskets") > BESTSELLER_BASKETS
    repartitioned = _repartition_for_explode(
        partner_lists.filter(~is_hot_item),
        "item",
        at_least=pair_count // PAIRS_PER_TASK,
    )
    counts = union_by_name(
        df.select("item", "unseen", F.explode("partners").alias("partner"))
        .groupBy("item", "partner")
        .agg(F.count("*").alias("met"), F.max("unseen").alias("unseen"))
        for df in (repartitioned, partner_lists.filter(is_hot_item))
    )
    pair_exprs = ["least(item, partner) AS item_a", "greatest(item, partner) AS item_b"]
    return counts.selectExpr(*pair_exprs, "met", "unseen")


def _count_deferred_pairs(pairs: DataFrame, large: DataFrame) -> DataFrame:
    """Count each pair's co-occurrences (``found``) in baskets deferred by either of its items."""
    deferred_baskets = (
        large.filter("aside").groupBy("item").agg(F.collect_list("basket"))
    )
    pairs = pairs.filter("unseen > 0")
    for side in "ab":
        item_col = f"item_{side}"
        pairs = lookup(
            pairs, deferred_baskets.toDF(item_col, f"aside_{side}"), [item_col], "inner"
        )
    pair_baskets = pairs.withColumn(
        "basket", F.explode(F.array_union("aside_a", "aside_b"))
    )
    for side in "ab":
        members = large.selectExpr("basket", f"item AS item_{side}")
        pair_baskets = lookup(
            pair_baskets, members, ["basket", f"item_{side}"], "inner"
        )
    return pair_baskets.groupBy("item_a", "item_b").agg(F.count("*").alias("found"))


def _generate_candidates(
    previous_level: DataFrame, pairs: DataFrame, size: int
) -> DataFrame:
    extensions = pairs.selectExpr("items[0] AS last", "items[1] AS next")
    prefixes = previous_level.selectExpr("items", "element_at(items, -1) AS last")
    candidates = lookup(prefixes, extensions, ["last"], "inner").selectExpr(
        "array_append(items, next) AS items"
    )
    for omitted_index in range(size - 1):
        subsets = candidates.selectExpr(
            "items", f"array_remove(items, items[{omitted_index}]) AS subset"
        )
        candidates = semi_join(
            subsets, previous_level.selectExpr("items AS subset"), ["subset"]
        )
    return candidates.select("items")
