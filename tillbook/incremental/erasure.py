"""Erase customers whose retention period has expired from stored tables, preserving their sales.

IDs that differ only in case, surrounding spaces or leading zeros identify the same customer. Like
any write, an erasure leaves superseded directories on disk. Their paths are returned, and the data
is not permanently erased until they are deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import CUSTOMERS, SALES
from tillbook.functions.labels import normalize_id
from tillbook.functions.periods import timestamp_ntz_literal
from tillbook.incremental.latest import CUSTOMERS_TABLE
from tillbook.incremental.rollback import ERASURES_TABLE, quarantine_table
from tillbook.incremental.star_schema import (
    CUSTOMER_DIMENSION,
    UNKNOWN_MEMBER_KEY,
    STAR_FACT_TABLE,
)
from tillbook.operators.joins import (
    BROADCAST_ROW_LIMIT,
    lookup,
    anti_join,
    union_by_name,
)
from tillbook.operators.routing import key_filter
from tillbook.plans.gold import FACT_TABLE
from tillbook.session import materialize, run_concurrently
from tillbook.sources.extracts import get_arrival_time
from tillbook.sources.warehouse import PartitionSpec, Warehouse

# Rows are deleted from these customer tables. In all other tables, the customer ID is set to null.
_MASTER_TABLES = (
    CUSTOMERS.bronze_table,
    CUSTOMERS.silver_table,
    quarantine_table(CUSTOMERS),
    CUSTOMERS_TABLE,
    CUSTOMER_DIMENSION.table,
)
_PERSON, _EXPIRED = "_person", "_expired"
_RowFlagger = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


def erase_customers(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Erase customers whose records and sales were all delivered before ``cutoff``.

    Invalid, conflicting and rolled-back rows also count as deliveries. Sales are never deleted or
    merged, so revenue is unchanged. Only partitions containing an expired customer are rewritten.
    The operation is idempotent: a rerun resumes an interrupted erasure or writes nothing.

    Returns the superseded directories that may still contain erased values.
    """
    tables = [name for name in warehouse.tables() if _has_customer_key(warehouse, name)]
    raw_tables = {SALES.bronze_table, CUSTOMERS.bronze_table}
    raw_tables |= {quarantine_table(SALES), quarantine_table(CUSTOMERS)}.intersection(
        tables
    )
    mark = _build_expiry_flagger(
        _find_expired_customers(map(warehouse.read, raw_tables), cutoff)
    )
    pending_tables = _record_erasures(warehouse, tables, mark, cutoff)

    # Erase references before dimension rows to preserve referential integrity. Raw tables go last
    # because a rerun needs them to identify expired customers.
    master_tables = pending_tables.intersection(_MASTER_TABLES)
    for table_group in filter(
        None,
        (
            pending_tables - master_tables - raw_tables,
            master_tables - raw_tables,
            pending_tables & raw_tables,
        ),
    ):
        run_concurrently(
            warehouse.spark,
            *[
                partial(_erase_from_table, warehouse, name, mark)
                for name in table_group
            ],
        )

    superseded_folders = [
        folder for name in tables for folder in warehouse.superseded_folders(name)
    ]
    if superseded_folders:
        _log.warning(
            "Erased values may remain in %d superseded folders.",
            len(superseded_folders),
        )
    return superseded_folders


def count_rows_by_customer(warehouse: Warehouse, table: str) -> DataFrame:
    """Count rows per customer ID as stored. For the fact table, also sum net revenue."""
    revenue = (
        F.sum("net_revenue")
        if table == FACT_TABLE
        else F.lit(None).cast("decimal(38,10)")
    )
    by_customer = warehouse.read(table).groupBy(
        F.lit(table).alias("table_name"), CUSTOMERS.key
    )
    return by_customer.agg(
        F.count("*").alias("row_count"), revenue.alias("net_revenue")
    )


def _has_customer_key(warehouse: Warehouse, table: str) -> bool:
    return CUSTOMERS.key in warehouse.read(table, []).columns


def _find_expired_customers(raw_dfs: Iterable[DataFrame], cutoff: date) -> DataFrame:
    normalized_id = normalize_id(F.col(CUSTOMERS.key)).alias(_PERSON)
    arrivals_df = union_by_name(
        df.select(normalized_id, get_arrival_time(df).alias("arrived"))
        for df in raw_dfs
    )
    latest_df = (
        arrivals_df.dropna().groupBy(_PERSON).agg(F.max("arrived").alias("arrived"))
    )
    expired_df = latest_df.filter(F.col("arrived") < timestamp_ntz_literal(cutoff))
    return materialize(expired_df.select(_PERSON, F.lit(True).alias(_EXPIRED)))


def _build_expiry_flagger(expired_df: DataFrame) -> _RowFlagger:
    """Build a function that flags expired customers' rows and avoids shuffling the rest."""
    split = (
        key_filter(expired_df, [_PERSON])
        if expired_df.count() > BROADCAST_ROW_LIMIT
        else None
    )

    def flag_expired(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn(_PERSON, normalize_id(F.col(CUSTOMERS.key)))
        if split is None:
            return lookup(keyed_df, F.broadcast(expired_df), [_PERSON]).drop(_PERSON)
        candidate_df, unmatched_df = split(keyed_df)
        return union_by_name(
            [lookup(candidate_df, expired_df.hint("merge"), [_PERSON]), unmatched_df]
        ).drop(_PERSON)

    return flag_expired


def _record_erasures(
    warehouse: Warehouse, tables: list[str], mark: _RowFlagger, cutoff: date
) -> set[str]:
    """Write per-table counts of rows to erase to the audit table and return the affected tables.

    Each audit record includes the table version, so a rerun does not count it twice.
    """
    counts_df = union_by_name(
        mark(warehouse.read(name)).select(
            F.lit(cutoff).alias("cutoff"),
            F.lit(name).alias("table_name"),
            F.lit(warehouse.manifest(name).version).alias("from_version"),
            F.count(_EXPIRED).alias("rows_erased"),
        )
        for name in tables
    )
    pending_df = materialize(counts_df.filter("rows_erased > 0"))
    new_records = anti_join(
        pending_df,
        warehouse.read_or_empty(ERASURES_TABLE, pending_df),
        pending_df.columns,
    )
    if not new_records.isEmpty():
        warehouse.append(ERASURES_TABLE, new_records)
    return {row.table_name for row in pending_df.collect()}


def _erase_from_table(warehouse: Warehouse, table: str, mark: _RowFlagger) -> None:
    flagged_df = mark(warehouse.read(table))
    is_retained = F.isnull(_EXPIRED)
    if table in _MASTER_TABLES:
        result_df = flagged_df.filter(is_retained)
    else:
        result_df = flagged_df.withColumn(
            CUSTOMERS.key, F.when(is_retained, F.col(CUSTOMERS.key))
        )
    if table == STAR_FACT_TABLE:
        key = CUSTOMER_DIMENSION.key
        result_df = result_df.withColumn(
            key, F.when(is_retained, F.col(key)).otherwise(UNKNOWN_MEMBER_KEY)
        )

    result_df = result_df.drop(_EXPIRED)
    manifest = warehouse.manifest(table)
    if manifest.partition_by is None:
        warehouse.replace(table, result_df, label=manifest.label)
    else:
        partition_spec = PartitionSpec(manifest.partition_by, manifest.partition_by)
        affected_partitions = partition_spec.values_in(flagged_df.filter(~is_retained))
        warehouse.replace_partitions(
            table, result_df, partition_spec, affected_partitions, manifest.label
        )
