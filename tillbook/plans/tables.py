"""Input tables for reports and audits, read from a warehouse or derived from extracts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds import (
    CUSTOMERS,
    DELIVERED_AT,
    LINEAGE_COLUMNS,
    PRODUCTS,
    RETURNS,
    SALES,
    TARGETS,
    Feed,
)
from tillbook.operators.joins import semi_join
from tillbook.operators.routing import is_large
from tillbook.plans import cleaning, fact
from tillbook.plans.cleaning import LINE_KEY
from tillbook.plans.gold import FACT_TABLE
from tillbook.session import materialize, new_scratch_path
from tillbook.sources.extracts import get_arrival_time, read_extract
from tillbook.sources.warehouse import Warehouse


def open_warehouse(spark: SparkSession, warehouse_dir: str | None = None) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``, or a temporary one scoped to the application."""
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))


def overwrite_table(
    spark: SparkSession, warehouse_dir: str | None, table: str, df: DataFrame
) -> DataFrame:
    """Overwrite a warehouse table with ``df`` and read it back. See :func:`open_warehouse`."""
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.replace(table, df)
    return warehouse.read(table)


class RetailTables:
    """Accessor for the retail tables in a directory.

    If the directory is a warehouse, its stored tables are read. If it holds Parquet extracts of
    the feeds, the same rows are derived lazily as part of the consuming query.

    ``store_sales`` cleans a large sales feed once and materializes it in scratch space, for jobs
    that scan it repeatedly.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_sales: bool = False):
        self._spark = spark
        self._folder = data_dir
        self._store_sales = store_sales
        self._warehouse = Warehouse(spark, data_dir)
        self._raw: dict[Feed, DataFrame] = {}

    def raw(self, feed: Feed) -> DataFrame:
        """Return the feed's raw string columns and ``delivered_at`` (load time for CSV files)."""
        if feed not in self._raw:
            self._raw[feed] = self._read_raw(feed)
        return self._raw[feed]

    def raw_feeds(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in feeds}

    @cached_property
    def sales(self) -> DataFrame:
        def clean(raw_df: DataFrame) -> DataFrame:
            sales_df = cleaning.clean_sales(raw_df).select(*SALES.columns)
            return (
                materialize(sales_df, dense=True)
                if self._store_sales and is_large(raw_df)
                else sales_df
            )

        return self._silver(SALES, clean)

    @cached_property
    def sales_with_repeats(self) -> DataFrame:
        """Silver sales that may contain duplicates. Avoids a shuffle where those are harmless."""
        return self._silver(SALES, lambda raw_df: cleaning.valid_rows(raw_df, SALES))

    @cached_property
    def returns(self) -> DataFrame:
        def clean(raw_df: DataFrame) -> DataFrame:
            return cleaning.clean_returns(
                raw_df, cleaning.get_valid_sales_for_lines(self.raw(SALES), raw_df)
            )

        return self._silver(RETURNS, clean)

    @cached_property
    def returns_with_orphans(self) -> DataFrame:
        """Silver returns that may include rows with no matching sale. Cheaper to join to sales."""
        return self._silver(
            RETURNS,
            lambda raw_df: cleaning.prepare_returns_for_fact(raw_df, self.raw(SALES)),
        )

    @cached_property
    def products(self) -> DataFrame:
        return self._silver(
            PRODUCTS, lambda raw_df: cleaning.clean_master_data(raw_df, PRODUCTS)
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self._silver(
            CUSTOMERS, lambda raw_df: cleaning.clean_master_data(raw_df, CUSTOMERS)
        )

    @cached_property
    def targets(self) -> DataFrame:
        return self._silver(TARGETS, cleaning.clean_targets)

    def returns_with_sales(self) -> tuple[DataFrame, DataFrame]:
        """Return the silver returns and a small subset of silver sales with all matching rows."""
        if self._warehouse.exists(RETURNS.silver_table):
            return self.returns, materialize(
                semi_join(self.sales, self.returns, LINE_KEY)
            )
        raw_sales_df, raw_returns_df = map(self._compared, (SALES, RETURNS))
        returned_sales_df = cleaning.clean_sales(
            semi_join(raw_sales_df, raw_returns_df, LINE_KEY)
        )
        sales_df = materialize(returned_sales_df.select(*SALES.columns))
        return (
            cleaning.clean_returns(raw_returns_df, sales_df).select(*RETURNS.columns),
            sales_df,
        )

    def fact(self, products: bool = True, returns: bool = True) -> DataFrame:
        """Read or build the fact table. Jobs may skip the products or returns feed if unused."""
        if self._warehouse.exists(FACT_TABLE):
            return self._warehouse.read(FACT_TABLE).select(*fact.FACT_COLUMNS)
        return fact.build_fact(
            self.sales,
            self.products if products else None,
            self.returns_with_orphans if returns else None,
        )

    def as_sent(self, feed: Feed) -> DataFrame:
        """Return the raw feed, including any lineage columns and columns outside its schema."""
        if self._warehouse.exists(feed.bronze_table):
            return self._warehouse.read(feed.bronze_table)
        return read_extract(self._spark, self._folder, feed, keep_unlisted=True)

    def _read_raw(self, feed: Feed) -> DataFrame:
        if not self._warehouse.exists(feed.bronze_table):
            return read_extract(self._spark, self._folder, feed)
        bronze_df = self._warehouse.read(feed.bronze_table)
        return bronze_df.select(
            *feed.columns, get_arrival_time(bronze_df).alias(DELIVERED_AT)
        )

    def _silver(self, feed: Feed, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if self._warehouse.exists(feed.silver_table):
            return self._warehouse.read(feed.silver_table).select(*feed.silver_columns)
        return clean(self._compared(feed)).select(*feed.silver_columns)

    def _compared(self, feed: Feed) -> DataFrame:
        return self.as_sent(feed).drop(*LINEAGE_COLUMNS)
