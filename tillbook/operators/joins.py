"""Many-to-one joins that stay eligible for Spark's skew join optimization.

Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
directly from a shuffle and nothing downstream relies on the join's partitioning. Aggregating by the
join key just before or after the join silently disables this. Null-safe equality gives the join its
own partitioning, so skew handling still applies between aggregations. Two of these joins on the
same key do share a partitioning: aggregate or materialize between them.

The joins never force a broadcast: Spark decides based on the measured size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 500_000


def _join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = False,
    condition: str = "true",
) -> DataFrame:
    key_aliases = {name: f"_their_{name}" for name in on}
    if not nulls_match:
        table = table.filter(" AND ".join(f"{name} IS NOT NULL" for name in on))
    predicates = [
        *(f"{name} <=> {alias}" for name, alias in key_aliases.items()),
        f"({condition})",
    ]
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined.drop(*key_aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``table`` onto ``rows``."""
    return _join(rows, table, on, how, nulls_match)


def semi_join(
    rows: DataFrame, right: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key occurs in ``right``, which may contain duplicate keys."""
    return _join(rows, right.select(*on).distinct(), on, "left_semi", nulls_match)


def anti_join(
    rows: DataFrame, right: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key does not occur in ``right``."""
    return _join(rows, right.select(*on).distinct(), on, "left_anti", nulls_match)


def filter_by_parent(
    children: DataFrame, parents: DataFrame, on: Sequence[str], condition: str
) -> DataFrame:
    """Return the child rows that have a matching parent satisfying the SQL ``condition``."""
    return _join(children, parents, on, "left_semi", condition=condition)


def filter_by_parent_keep_orphans(
    children: DataFrame, parents: DataFrame, on: Sequence[str], condition: str
) -> DataFrame:
    """Like :func:`filter_by_parent`, but also keep child rows that have no parent."""
    return _join(children, parents, on, "left_anti", condition=f"NOT ({condition})")


def apply_changes(
    rows: DataFrame, changes: DataFrame, on: Sequence[str], join_fn: Callable = lookup
) -> DataFrame:
    """Update matching rows with the non-key columns of ``changes``, including null values."""
    update_cols = [name for name in changes.columns if name not in on]
    updates = changes.selectExpr(*on, f"struct({', '.join(update_cols)}) AS _new")
    update_exprs = {
        name: F.expr(f"if(_new IS NULL, {name}, _new.{name})") for name in update_cols
    }
    return join_fn(rows, updates, on).withColumns(update_exprs).drop("_new")


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the broadcast limit."""
    return F.broadcast(table) if row_count <= BROADCAST_ROW_LIMIT else table


def shuffle_if_large(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a materialized table that has too many rows to broadcast.

    Spark estimates the size of a key column as a fraction of its table's compressed files. This is
    a severe underestimate, so it would otherwise broadcast millions of keys through the driver.
    """
    return table.hint("merge") if table.count() > BROADCAST_ROW_LIMIT else table


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
