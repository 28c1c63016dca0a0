"""Build the silver and gold tables from a directory of feed extracts.

Each job writes its tables to ``warehouse_dir``, or to a temporary warehouse if none is given, and
returns rows read back from there. A persistent warehouse also registers the extracts as its bronze
tables, so that later merges can see the rows excluded from silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds import CUSTOMERS, FEEDS, PRODUCTS, RETURNS, SALES, TARGETS, Feed
from tillbook.plans import gold, silver
from tillbook.plans.fact import FACT_COLUMNS
from tillbook.plans.refresh import control_totals, refresh_from_extracts
from tillbook.plans.tables import open_warehouse
from tillbook.sources.extracts import get_extract_path, read_extract
from tillbook.sources.warehouse import Warehouse


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *feeds: Feed
) -> Warehouse:
    warehouse = open_warehouse(spark, warehouse_dir)
    bronze_dfs = {
        feed: read_extract(spark, data_dir, feed, keep_unlisted=True) for feed in feeds
    }
    if warehouse_dir:
        for feed in feeds:
            warehouse.link(feed.bronze_table, get_extract_path(data_dir, feed))
    silver.build_silver(warehouse, bronze_dfs)
    return warehouse


def _read_silver_columns(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return warehouse.read(feed.silver_table).select(*feed.silver_columns)


def silver_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write typed, validated and deduplicated order lines to ``silver.sales``."""
    return _read_silver_columns(
        _build_silver_warehouse(spark, data_dir, warehouse_dir, SALES), SALES
    )


def silver_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write customers with no conflicting records to ``silver.customers``."""
    return _read_silver_columns(
        _build_silver_warehouse(spark, data_dir, warehouse_dir, CUSTOMERS), CUSTOMERS
    )


def silver_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the products whose records agree as ``silver.products``."""
    return _read_silver_columns(
        _build_silver_warehouse(spark, data_dir, warehouse_dir, PRODUCTS), PRODUCTS
    )


def silver_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the complete returns that a stored sale covers as ``silver.returns``."""
    return _read_silver_columns(
        _build_silver_warehouse(spark, data_dir, warehouse_dir, SALES, RETURNS), RETURNS
    )


def silver_monthly_targets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write typed revenue and margin targets to ``silver.monthly_targets``."""
    return _read_silver_columns(
        _build_silver_warehouse(spark, data_dir, warehouse_dir, TARGETS), TARGETS
    )


def gold_fact_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each order line with its cost, returns, revenue and profit as ``gold.fact_sales``."""
    warehouse = _build_silver_warehouse(
        spark, data_dir, warehouse_dir, SALES, PRODUCTS, RETURNS
    )
    gold.write_fact(warehouse)
    return warehouse.read(gold.FACT_TABLE).select(*FACT_COLUMNS)


def gold_monthly_channel_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write metrics and targets by month and channel to the gold layer."""
    warehouse = _build_silver_warehouse(
        spark, data_dir, warehouse_dir, SALES, PRODUCTS, RETURNS, TARGETS
    )
    gold.write_performance(warehouse, gold.build_fact_from_silver(warehouse))
    return warehouse.read(gold.PERFORMANCE_TABLE)


def run_silver_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the extracts as bronze, build silver and return a row count reconciliation."""
    warehouse = open_warehouse(spark, warehouse_dir)
    for feed in FEEDS:
        warehouse.link(feed.bronze_table, get_extract_path(data_dir, feed))
    silver.build_silver(warehouse)
    return silver.reconcile_row_counts(warehouse)


def run_gold_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build both gold tables from silver and return the metrics sorted by month and channel."""
    warehouse = _build_silver_warehouse(
        spark, data_dir, warehouse_dir, SALES, PRODUCTS, RETURNS, TARGETS
    )
    return gold.build_gold(warehouse)


def table_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh all twelve tables from the extracts and return their control totals."""
    warehouse = open_warehouse(spark, warehouse_dir)
    refresh_from_extracts(warehouse, data_dir)
    return control_totals(warehouse)
