"""Individual refresh steps, for tracing a metric back to its raw source values.

These jobs write no tables. Parsing jobs also return each original string in ``raw_<column>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import CUSTOMERS, LINEAGE_COLUMNS, PRODUCTS, SALES, TARGETS, Feed
from tillbook.operators import duplicates
from tillbook.operators.joins import union_by_name
from tillbook.plans import cleaning, fact, performance
from tillbook.plans.tables import RetailTables


def _select_raw_and_cleaned(
    tables: RetailTables, feed: Feed, id_column: str, *columns: str
) -> DataFrame:
    raw_columns = [F.col(name).alias(f"raw_{name}") for name in columns]
    cleaned_columns = [feed.readers[name](F.col(name)).alias(name) for name in columns]
    return tables.raw(feed).select(id_column, *raw_columns, *cleaned_columns)


def sales_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the channel and currency code of each order line."""
    return _select_raw_and_cleaned(
        RetailTables(spark, data_dir), SALES, SALES.key, "channel", "currency"
    )


def sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order date of each order line from any supported format."""
    return _select_raw_and_cleaned(
        RetailTables(spark, data_dir), SALES, SALES.key, "order_date"
    )


def sales_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the units, price and discount fraction of each order line."""
    return _select_raw_and_cleaned(
        RetailTables(spark, data_dir), SALES, SALES.key, *SALES.numbers
    )


def customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the segment, region, signup date and country of each customer record."""
    return _select_raw_and_cleaned(
        RetailTables(spark, data_dir), CUSTOMERS, CUSTOMERS.key, *CUSTOMERS.readers
    )


def product_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the category, active flag, cost and list price of each product record."""
    return _select_raw_and_cleaned(
        RetailTables(spark, data_dir), PRODUCTS, PRODUCTS.key, *PRODUCTS.readers
    )


def target_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month, revenue and margin of each target."""
    return _select_raw_and_cleaned(
        RetailTables(spark, data_dir), TARGETS, "channel", *TARGETS.readers
    )


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that pass validation, before deduplication."""
    return cleaning.valid_rows(RetailTables(spark, data_dir).raw(SALES), SALES)


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids with conflicting records after standardization."""
    tables = RetailTables(spark, data_dir)

    def find_feed_conflicts(feed: Feed) -> DataFrame:
        standardized_df = cleaning.standardize_feed(tables.raw(feed), feed)
        return duplicates.find_conflicting_keys(
            standardized_df, feed.key, LINEAGE_COLUMNS
        ).select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.key).alias("master_id"),
            "versions",
        )

    return union_by_name(map(find_feed_conflicts, (CUSTOMERS, PRODUCTS)))


def returns_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid returns by order line."""
    return fact.aggregate_returns_by_line(RetailTables(spark, data_dir).returns)


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean order lines with category, cost and return totals, before deriving measures."""
    tables = RetailTables(spark, data_dir)
    enriched_df = fact.enrich_sales(tables.sales, tables.products, tables.returns)
    return enriched_df.select(*SALES.columns, *fact.ENRICHMENT_COLUMNS)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and ratios by month and channel, before the targets join can fan them out."""
    totals_df = performance.summarize(
        RetailTables(spark, data_dir).fact(), performance.MONTH_AND_CHANNEL
    )
    return performance.with_ratios(totals_df)
