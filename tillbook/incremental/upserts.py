"""Idempotent writes that compare against the target table and apply only the changes.

A job that fails between these writes can be recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.duplicates import deduplicate, new_rows, find_new_rows_by_key
from tillbook.operators.joins import anti_join, union_by_name
from tillbook.operators.routing import is_large, sparse_lookup, sparse_semi_join
from tillbook.session import materialize
from tillbook.sources.warehouse import PartitionSpec, Warehouse


def find_new_rows(
    warehouse: Warehouse,
    table: str,
    source_df: DataFrame,
    partition_spec: PartitionSpec,
    ignore_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct source rows not yet in the table, reading only the matching partitions.

    ``ignore_cols`` are excluded from the comparison and take the minimum value across duplicates.
    """
    if not warehouse.arranged(table, partition_spec):
        return deduplicate(source_df, ignore_cols)
    return new_rows(
        source_df,
        warehouse.read(table, partition_spec.values_in(source_df)).drop(
            partition_spec.column
        ),
        ignore_cols,
    )


def append_new(
    warehouse: Warehouse,
    table: str,
    source_df: DataFrame,
    partition_spec: PartitionSpec,
    ignore_cols: Sequence[str] = (),
    key_cols: Sequence[str] = (),
) -> None:
    """Append the distinct source rows that are not already in the table.

    If ``key_cols`` form a nearly unique key, most rows of a large materialised batch skip the shuffle.
    """
    if not (key_cols and is_large(source_df)):
        warehouse.append(
            table,
            find_new_rows(warehouse, table, source_df, partition_spec, ignore_cols),
            partition_spec,
        )
        return
    existing_df = source_df.limit(0)
    if warehouse.arranged(table, partition_spec):
        existing_df = warehouse.read(table, partition_spec.values_in(source_df)).drop(
            partition_spec.column
        )
    shuffled_df, unshuffled_df = find_new_rows_by_key(
        source_df, existing_df, key_cols, ignore_cols
    )
    warehouse.append(
        table,
        shuffled_df,
        partition_spec,
        carried=union_by_name([existing_df.limit(0), unshuffled_df]),
    )


def replace_rows(
    warehouse: Warehouse,
    table: str,
    key_cols: Sequence[str],
    old_df: DataFrame,
    new_df: DataFrame,
    partition_spec: PartitionSpec,
) -> None:
    """Replace ``old_df``, which must hold all existing rows for its keys, with ``new_df``.

    Only partitions with changed rows are rewritten. Both inputs must be free of duplicates, and
    should be materialised because they are read twice.
    """
    combined_df = old_df.select(*new_df.columns).unionByName(new_df)
    changed_partitions = partition_spec.values_in(
        combined_df.groupBy(*new_df.columns).count().filter("count = 1")
    )
    if changed_partitions:
        unaffected_df = anti_join(
            warehouse.read(table, changed_partitions), old_df, key_cols
        )
        replacement_df = new_df.filter(
            F.expr(partition_spec.formula).isin(changed_partitions)
        )
        warehouse.append(
            table,
            replacement_df,
            partition_spec,
            replacing=changed_partitions,
            carried=unaffected_df,
        )


def upsert(
    warehouse: Warehouse,
    table: str,
    key_cols: Sequence[str],
    source_df: DataFrame,
    merge_agg: Column,
    partition_spec: PartitionSpec,
) -> None:
    """Upsert ``source_df`` into a table with one row per key.

    ``merge_agg`` aggregates each key's source rows and existing row into a struct of the row to
    keep. New rows are appended; only partitions containing a replaced row are rewritten.
    """
    if not warehouse.arranged(table, partition_spec):
        initial_df = source_df.groupBy(*key_cols).agg(merge_agg.alias("new"))
        warehouse.replace(table, initial_df.select("new.*"), partition_spec)
        return
    source_df = materialize(source_df)
    target_df = warehouse.read(table)
    matched_df = sparse_semi_join(target_df, source_df, key_cols)
    changes_df = materialize(
        union_by_name([source_df, matched_df.withColumn("is_stored", F.lit(True))])
        .groupBy(*key_cols)
        .agg(
            F.max(F.when(F.col("is_stored"), F.struct(*source_df.columns))).alias(
                "old"
            ),
            merge_agg.alias("new"),
        )
        .filter("old IS DISTINCT FROM new")
    )
    old_df = changes_df.filter("old IS NOT NULL").select("old.*")
    new_df = changes_df.select("new.*")
    if not changes_df.isEmpty():
        partitions_to_rewrite = partition_spec.values_in(old_df)
        replaced_keys_df = old_df.selectExpr(*key_cols, "true AS _replaced")
        flagged_df = sparse_lookup(
            partition_spec.within(target_df, partitions_to_rewrite),
            replaced_keys_df,
            key_cols,
        )
        unaffected_df = flagged_df.filter("_replaced IS NULL").drop("_replaced")
        warehouse.append(
            table,
            new_df,
            partition_spec,
            replacing=partitions_to_rewrite,
            carried=unaffected_df,
        )
