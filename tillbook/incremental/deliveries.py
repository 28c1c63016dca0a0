"""Merge new raw rows into the bronze, silver and gold layers.

Bronze is the only source of history. It retains rows excluded from silver that a later delivery
may need: returns without a matching sale yet, and conflicting records. Each step writes only the
difference from the stored data, so an interrupted merge can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import (
    CUSTOMERS,
    DELIVERED_AT,
    INGESTED_AT,
    LAYOUT_COLUMN,
    PRODUCTS,
    RETURNS,
    SALES,
    SOURCE_FILE,
    TARGETS,
    Feed,
)
from tillbook.incremental.fact_updates import (
    BY_MONTH_AND_BUCKET,
    MERGED_LABEL,
    merge_into_fact,
    update_performance,
)
from tillbook.incremental.upserts import append_new
from tillbook.operators.duplicates import new_rows
from tillbook.operators.joins import (
    semi_join,
    anti_join,
    shuffle_if_large,
    union_by_name,
)
from tillbook.operators.routing import sparse_semi_join
from tillbook.plans import cleaning
from tillbook.plans.cleaning import LINE_KEY
from tillbook.plans.fact import build_routed_fact
from tillbook.plans.gold import BY_ORDER_MONTH, FACT_TABLE
from tillbook.plans.options import DEFAULT_OPTIONS, Options
from tillbook.plans.silver import build_silver
from tillbook.session import materialize, materialize_all, run_concurrently
from tillbook.sources.warehouse import PartitionSpec, Warehouse

FACT_FEEDS = (SALES, PRODUCTS, RETURNS)
MASTER_FEEDS = (PRODUCTS, CUSTOMERS)

KEY_BUCKETS = 16
SILVER_PARTITIONING = {
    SALES: PartitionSpec(LAYOUT_COLUMN, BY_ORDER_MONTH.formula),
    RETURNS: PartitionSpec(LAYOUT_COLUMN, "trunc(return_date, 'month')"),
    **{
        feed: PartitionSpec(LAYOUT_COLUMN, f"pmod(hash({feed.key}), {KEY_BUCKETS})")
        for feed in MASTER_FEEDS
    },
}


class MissingHistory(RuntimeError):
    """Raised when a merge target exists but its upstream table is missing."""


def merge_deliveries(
    warehouse: Warehouse,
    deliveries: Mapping[Feed, DataFrame],
    options: Options = DEFAULT_OPTIONS,
) -> None:
    """Merge new raw rows from any set of feeds into the bronze, silver and gold tables.

    The result matches a full refresh of all data merged so far, regardless of batching or order.
    Extra columns and lineage are preserved. Monthly performance is updated once targets exist.
    """
    require_history(warehouse, {*deliveries, SALES, RETURNS})
    missing_feeds = [
        feed for feed in FACT_FEEDS if not warehouse.exists(feed.silver_table)
    ]
    deliveries = {
        feed: _empty_raw_df(warehouse, feed) for feed in missing_feeds
    } | dict(deliveries)
    load_tasks = [
        partial(record_in_bronze, warehouse, *delivery, options)
        for delivery in deliveries.items()
    ]
    run_concurrently(warehouse.spark, *load_tasks)

    if warehouse.exists(FACT_TABLE):
        _merge_layers(warehouse, deliveries, options)
    else:
        bronze_dfs = {
            feed: warehouse.read(feed.bronze_table) for feed in {*deliveries, RETURNS}
        }
        build_silver(warehouse, bronze_dfs, options, layouts=SILVER_PARTITIONING)
        # Silver is partitioned by month, so only rows shuffled by a join need repartitioning.
        fact = build_routed_fact(
            *[warehouse.read(feed.silver_table) for feed in FACT_FEEDS]
        )
        warehouse.replace(
            FACT_TABLE, fact.moved, BY_MONTH_AND_BUCKET, MERGED_LABEL, fact.stayed
        )
    if warehouse.exists(TARGETS.silver_table):
        update_performance(warehouse, warehouse.read(TARGETS.silver_table))


def require_history(warehouse: Warehouse, feeds: Iterable[Feed]) -> None:
    """Raise :class:`MissingHistory` if merging these feeds would lose previously loaded rows."""
    dependencies = [(feed.silver_table, feed.bronze_table) for feed in feeds]
    dependencies += [(FACT_TABLE, feed.silver_table) for feed in FACT_FEEDS]
    for table, source in dependencies:
        if warehouse.exists(table) and not warehouse.exists(source):
            raise MissingHistory(
                f"{table} was stored without {source}, so a merge could lose refunds and costs. "
                "Run a full refresh first."
            )


def record_in_bronze(
    warehouse: Warehouse, feed: Feed, raw: DataFrame, options: Options
) -> None:
    """Append raw rows to bronze, skipping those already ingested from the same delivery or file."""
    if options.strict:
        cleaning.require_parseable_numbers(raw, feed)
    bronze_df = warehouse.read_or_empty(feed.bronze_table, raw)
    lineage_column = SOURCE_FILE if SOURCE_FILE in raw.columns else DELIVERED_AT
    if warehouse.exists(feed.bronze_table) and lineage_column in bronze_df.columns:
        # A range filter on the lineage column lets the scan skip files from other deliveries.
        bounds = raw.agg(
            F.min(lineage_column).cast("string"), F.max(lineage_column).cast("string")
        ).first()
        lower, upper = (
            F.lit(bound).cast(raw.schema[lineage_column].dataType) for bound in bounds
        )
        incoming_df = union_by_name([bronze_df.limit(0), raw]).drop(INGESTED_AT)
        existing_df = union_by_name(
            [
                bronze_df.filter(F.col(lineage_column).between(lower, upper)),
                raw.limit(0),
            ]
        )
        new_df = (
            incoming_df
            if existing_df.isEmpty()
            else incoming_df.exceptAll(existing_df.drop(INGESTED_AT))
        )
        if INGESTED_AT in raw.columns:
            new_df = new_df.withColumn(
                INGESTED_AT, raw.agg(F.max(INGESTED_AT)).scalar()
            )
        raw = new_df
    warehouse.append(feed.bronze_table, raw)


def append_to_silver(
    warehouse: Warehouse, feed: Feed, df: DataFrame, options: Options
) -> None:
    """Append sales or returns not yet in silver, reading only the affected month partitions."""
    table = feed.silver_table
    existing_columns = (
        warehouse.read(table, []).columns if warehouse.exists(table) else []
    )
    ignored_columns = options.ignored(feed, df.columns + existing_columns)
    append_new(
        warehouse, table, df, SILVER_PARTITIONING[feed], ignored_columns, LINE_KEY
    )


def merge_master(
    warehouse: Warehouse, feed: Feed, raw: DataFrame, options: Options
) -> None:
    """Recompute silver master data from bronze for the keys in ``raw``.

    New keys are appended. Only buckets in which a conflict removes a key are rewritten.
    """
    table = feed.silver_table
    join_keys = [feed.key]
    partition_spec = SILVER_PARTITIONING[feed]
    bronze_df = warehouse.read(feed.bronze_table)
    ignored_columns = options.ignored(feed, bronze_df.columns)
    if not warehouse.arranged(table, partition_spec):
        warehouse.replace(
            table,
            cleaning.clean_master_data(bronze_df, feed, ignored_columns),
            partition_spec,
        )
        return
    silver_df = warehouse.read(table)
    incoming_df = shuffle_if_large(raw)
    old_df, new_df = materialize_all(
        semi_join(silver_df, incoming_df, join_keys, nulls_match=True).drop(
            LAYOUT_COLUMN
        ),
        cleaning.clean_master_data(
            semi_join(bronze_df, incoming_df, join_keys, nulls_match=True),
            feed,
            ignored_columns,
        ),
    )
    deleted_keys = materialize(
        new_rows(old_df, new_df, ignored_columns).select(*join_keys).dropna()
    )
    affected_partitions = partition_spec.values_in(deleted_keys)
    retained_df = anti_join(
        partition_spec.within(silver_df, affected_partitions), deleted_keys, join_keys
    )
    warehouse.append(
        table,
        new_rows(new_df, old_df, ignored_columns),
        partition_spec,
        replacing=affected_partitions,
        carried=retained_df,
    )


def _merge_layers(
    warehouse: Warehouse, deliveries: Mapping[Feed, DataFrame], options: Options
) -> None:
    raw_sales, raw_products, raw_returns = (
        deliveries[feed] if feed in deliveries else _empty_raw_df(warehouse, feed)
        for feed in FACT_FEEDS
    )

    def merge_sales_and_returns() -> tuple[DataFrame, DataFrame]:
        """Update silver and return valid new sales and all sales whose returns may have changed."""
        affected_keys = shuffle_if_large(
            raw_sales.select(*LINE_KEY).unionByName(raw_returns.select(*LINE_KEY))
        )
        affected_returns = semi_join(
            warehouse.read(RETURNS.bronze_table), affected_keys, LINE_KEY
        )
        sales, returns = materialize_all(
            cleaning.valid_rows(raw_sales, SALES),
            cleaning.valid_rows(affected_returns, RETURNS),
        )
        append_to_silver(warehouse, SALES, sales, options)
        silver_sales = warehouse.read(SALES.silver_table).select(
            *LINE_KEY, "units", "order_date", "product_id"
        )
        returned_sales = materialize(sparse_semi_join(silver_sales, returns, LINE_KEY))
        accepted_returns = materialize(
            cleaning.filter_returns_within_units_sold(
                returns, shuffle_if_large(returned_sales)
            )
        )
        append_to_silver(warehouse, RETURNS, accepted_returns, options)
        return sales, returned_sales

    tasks = [merge_sales_and_returns]
    for feed in deliveries.keys() & MASTER_FEEDS:
        tasks.append(partial(merge_master, warehouse, feed, deliveries[feed], options))
    if TARGETS in deliveries:
        bronze_targets = {TARGETS: warehouse.read(TARGETS.bronze_table)}
        tasks.append(partial(build_silver, warehouse, bronze_targets, options))
    (sales, returned_sales), *_ = run_concurrently(warehouse.spark, *tasks)
    merge_into_fact(warehouse, sales, returned_sales, raw_products, options)


def _empty_raw_df(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return warehouse.spark.read.schema(feed.raw_schema).parquet().limit(0)
