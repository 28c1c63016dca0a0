"""Incremental load jobs that replay a folder's deliveries in arrival order.

``cuts`` are the delivery-time boundaries between consecutive batches. Each job writes its table to
``warehouse_dir``, or to a temporary warehouse, and returns the table after the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALES
from tillbook.incremental import star_schema
from tillbook.incremental.change_feed import compute_changes_since
from tillbook.incremental.deliveries import FACT_FEEDS
from tillbook.incremental.erasure import erase_customers, count_rows_by_customer
from tillbook.incremental.fact_updates import backfill_months, build_fact_from_raw
from tillbook.incremental.historic_costs import compute_historic_margins
from tillbook.incremental.latest import (
    BY_FIRST_YEAR,
    CUSTOMERS_TABLE,
    ORDER_LINES_TABLE,
)
from tillbook.incremental.merges import merge_extracts
from tillbook.incremental.product_versions import (
    BY_START_YEAR,
    HISTORY_TABLE,
    parse_product_records,
    build_product_versions,
)
from tillbook.incremental.rollback import withdraw_deliveries
from tillbook.operators.joins import union_by_name
from tillbook.plans.fact import FACT_COLUMNS
from tillbook.plans.gold import BY_ORDER_MONTH, FACT_BY_MONTH, FACT_TABLE, write_fact
from tillbook.plans.refresh import refresh_from_extracts
from tillbook.plans.silver import build_silver
from tillbook.plans.tables import RetailTables, open_warehouse
from tillbook.session import run_concurrently
from tillbook.sources.extracts import delivered_between

Days = Sequence[date]

FIRST_LOAD_END = date(2025, 10, 1)
BATCH_CUTOFFS = (FIRST_LOAD_END, date(2025, 12, 1))
DEFAULT_BACKFILL_MONTHS = (date(2025, 7, 1), date(2025, 8, 1), date(2025, 9, 1))


def _merge_and_read(
    table: str,
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    cuts: Days,
) -> DataFrame:
    warehouse = open_warehouse(spark, warehouse_dir)
    merge_extracts(warehouse, table, data_dir, cuts)
    return warehouse.read(table)


def incremental_fact_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Days = BATCH_CUTOFFS,
) -> DataFrame:
    """Keep ``gold.fact_sales`` current by merging sales, products and returns as they come."""
    return _merge_and_read(FACT_TABLE, spark, data_dir, warehouse_dir, cuts).select(
        *FACT_COLUMNS
    )


def order_line_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Days = BATCH_CUTOFFS,
) -> DataFrame:
    """Keep ``current.order_lines``, in which a correction replaces the line's earlier version."""
    order_lines_df = _merge_and_read(
        ORDER_LINES_TABLE, spark, data_dir, warehouse_dir, cuts
    )
    return order_lines_df.drop(BY_ORDER_MONTH.column)


def customer_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Days = BATCH_CUTOFFS,
) -> DataFrame:
    """Keep ``current.customers``, in which a changed customer is updated instead of dropped."""
    return _merge_and_read(CUSTOMERS_TABLE, spark, data_dir, warehouse_dir, cuts).drop(
        BY_FIRST_YEAR.column
    )


def product_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Days = BATCH_CUTOFFS,
) -> DataFrame:
    """Maintain ``history.products``, an SCD Type 2 table of product versions and validity periods."""
    return _merge_and_read(HISTORY_TABLE, spark, data_dir, warehouse_dir, cuts).drop(
        BY_START_YEAR.column
    )


def fact_month_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Days = DEFAULT_BACKFILL_MONTHS,
    first_load_end: date = FIRST_LOAD_END,
) -> DataFrame:
    """Rebuild some months of ``gold.fact_sales`` from all deliveries and leave the rest alone.

    A warehouse without a fact table first gets one from the deliveries before ``first_load_end``.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    raw_dfs = list(map(RetailTables(spark, data_dir).as_sent, FACT_FEEDS))
    if not warehouse.exists(FACT_TABLE):
        initial_dfs = [delivered_between(df, None, first_load_end) for df in raw_dfs]
        warehouse.replace(FACT_TABLE, build_fact_from_raw(*initial_dfs), FACT_BY_MONTH)
    backfill_months(warehouse, build_fact_from_raw(*raw_dfs), months)
    return warehouse.read(FACT_TABLE).select(*FACT_COLUMNS)


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = date(2024, 11, 1),
    end: date = date(2024, 12, 1),
) -> DataFrame:
    """Roll back the deliveries in a date range across all layers and return the updated fact table.

    If the fact table is missing, the warehouse is first loaded from the folder's extracts.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.exists(FACT_TABLE):
        refresh_from_extracts(warehouse, data_dir)
    withdraw_deliveries(warehouse, FEEDS, start, end)
    return warehouse.read(FACT_TABLE).select(*FACT_COLUMNS)


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Erase customers inactive since the cutoff and return each layer's row counts by customer id.

    If the fact table is missing, the warehouse is first loaded from the folder's extracts. Folders
    superseded by the erasure are not deleted; ``Warehouse.superseded_folders`` lists them.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.exists(FACT_TABLE):
        raw_dfs = {
            feed: RetailTables(spark, data_dir).as_sent(feed)
            for feed in (*FACT_FEEDS, CUSTOMERS)
        }
        bronze_tasks = [
            partial(warehouse.replace, feed.bronze_table, raw_dfs[feed])
            for feed in raw_dfs
        ]
        run_concurrently(
            spark, *bronze_tasks, partial(build_silver, warehouse, raw_dfs)
        )
        write_fact(warehouse)
    erase_customers(warehouse, cutoff)
    customer_tables = CUSTOMERS.bronze_table, CUSTOMERS.silver_table
    sales_tables = SALES.bronze_table, SALES.silver_table, FACT_TABLE
    return union_by_name(
        count_rows_by_customer(warehouse, table)
        for table in customer_tables + sales_tables
    )


def star_schema_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_load_end: date = FIRST_LOAD_END,
) -> DataFrame:
    """Load the star schema and report each member's sales and current and previous key and status.

    If the star schema is missing, it is initialised from the deliveries before ``first_load_end``.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    raw_dfs = {
        feed: RetailTables(spark, data_dir).as_sent(feed)
        for feed in star_schema.STAR_FEEDS
    }
    if not warehouse.exists(star_schema.STAR_FACT_TABLE):
        initial_dfs = {
            feed: delivered_between(df, None, first_load_end)
            for feed, df in raw_dfs.items()
        }
        star_schema.load_star(warehouse, initial_dfs)
    previous_members_df = star_schema.members(warehouse)
    star_schema.load_star(warehouse, raw_dfs)
    return star_schema.build_member_report(warehouse, previous_members_df)


def fact_change_feed(
    spark: SparkSession, data_dir: str, since: date = FIRST_LOAD_END
) -> DataFrame:
    """Return fact rows inserted or updated by later deliveries, with before and after values."""
    return compute_changes_since(
        *RetailTables(spark, data_dir).raw_feeds(*FACT_FEEDS).values(), since
    )


def margin_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported monthly margins with margins based on the cost as of each order date."""
    tables = RetailTables(spark, data_dir)
    return compute_historic_margins(
        tables.fact(),
        build_product_versions(parse_product_records(tables.raw(PRODUCTS))),
    )
