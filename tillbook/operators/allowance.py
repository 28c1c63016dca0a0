"""Allocate a limited allowance to requests in order, rejecting those that exceed the balance.

Rejected requests consume nothing, so each decision depends on all earlier ones. Small groups are
collected into an array and folded. Skewed groups are processed in a few distributed passes instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, semi_join, anti_join, union_by_name
from tillbook.operators.ordered import with_running_totals
from tillbook.session import materialize

MAX_FOLDED_REQUESTS = 1_000


def allocate_in_order(
    requests: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount_col: str,
    allowance_col: str,
    max_fold_size: int = MAX_FOLDED_REQUESTS,
) -> DataFrame:
    """Grant or reject each group's requests by ascending ``order_by``, which must have no ties.

    ``amount_col`` is a positive integer column included in ``order_by``; ``allowance_col`` is
    constant within a group. Returns ``keys``, ``order_by``, the 1-based ``position``, a ``granted``
    flag and the ``remaining`` balance after each request.
    """
    requests = materialize(
        requests.select(*keys, *order_by, F.col(allowance_col).alias("_allowance"))
    )
    hot_keys = requests.groupBy(*keys).count().filter(F.col("count") > max_fold_size)
    if hot_keys.isEmpty():
        return _allocate_by_fold(requests, keys, order_by, amount_col)
    regular = _allocate_by_fold(
        anti_join(requests, hot_keys, keys, nulls_match=True),
        keys,
        order_by,
        amount_col,
    )
    skewed = _allocate_by_halving(
        semi_join(requests, hot_keys, keys, nulls_match=True),
        keys,
        order_by,
        amount_col,
    )
    return regular.unionByName(skewed)


def _allocate_by_fold(
    requests: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount_col: str
) -> DataFrame:
    def apply_request(balances: Column, request: Column) -> Column:
        balance = F.element_at(balances, -1)
        amount = request[amount_col]
        return F.array_append(
            balances, F.when(amount <= balance, balance - amount).otherwise(balance)
        )

    initial_balances = F.array("_allowance").cast("array<bigint>")
    balance_before, balance_after = (
        F.get("_balances", F.col("_index") + offset) for offset in (0, 1)
    )
    return (
        requests.groupBy(*keys, "_allowance")
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("_queue"))
        .withColumn("_balances", F.aggregate("_queue", initial_balances, apply_request))
        .select(*keys, "_balances", F.posexplode("_queue").alias("_index", "_request"))
        .select(
            *keys,
            "_request.*",
            (F.col("_index") + 1).cast("bigint").alias("position"),
            (balance_after < balance_before).alias("granted"),
            balance_after.alias("remaining"),
        )
    )


def _allocate_by_halving(
    requests: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Allocate large groups in passes that each consume more than half of the remaining balance.

    A request is small if it is at most half the balance. Small requests are granted until their
    total exceeds half, and large ones are rejected until one fits. A running total therefore
    resolves every request up to the earlier of these two cutoffs. An allowance of ``n`` takes at
    most ``log2(n) + 1`` passes.
    """
    numbered = materialize(
        with_running_totals(requests, keys, order_by, {"position": F.lit(1)})
    )
    amount = F.col(amount_col)
    balance = F.col("_left")
    position = F.col("position")
    is_small = amount <= F.floor(balance / 2)
    balance_after = balance - F.col("_small") - F.when(is_small, 0).otherwise(amount)

    pending = numbered.select(
        *keys, position, amount, F.col("_allowance").alias("_left")
    )
    grants = []
    while not grants or not pending.isEmpty():
        totals = with_running_totals(
            pending, keys, [position], {"_small": amount * is_small.cast("int")}
        )
        cutoffs = (
            totals.filter((balance_after >= 0) & (balance_after * 2 < balance))
            .groupBy(*keys)
            .agg(
                F.min(position).alias("_turn"),
                F.min_by(balance_after, position).alias("_left_after"),
            )
        )
        with_cutoffs = materialize(lookup(totals, cutoffs, keys, nulls_match=True))
        cutoff = F.col("_turn")
        before_cutoff = cutoff.isNull() | (position < cutoff)
        grants.append(
            with_cutoffs.filter((position == cutoff) | (is_small & before_cutoff))
        )
        pending = with_cutoffs.filter(
            (position > cutoff) & (amount <= F.col("_left_after"))
        ).select(*keys, position, amount, F.col("_left_after").alias("_left"))

    granted = union_by_name(grants).select(*keys, position, amount.alias("_taken"))
    allocations = lookup(
        numbered, granted, [*keys, "position"], nulls_match=True
    ).fillna(0, ["_taken"])
    return with_running_totals(
        allocations, keys, [position], {"_used": F.col("_taken")}
    ).select(
        *keys,
        *order_by,
        position,
        (F.col("_taken") > 0).alias("granted"),
        (F.col("_allowance") - F.col("_used")).alias("remaining"),
    )
