"""Audit jobs that run against a warehouse or a directory of feed extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.audits import coverage, plausibility, profiles, rejects, suggestions
from tillbook.audits.files import audit_files
from tillbook.audits.repairs import find_repairable_sales
from tillbook.audits.return_limits import cap_returns
from tillbook.audits.volumes import check_delivery_volumes
from tillbook.feeds import CUSTOMERS, FEEDS, PRODUCTS, RETURNS, SALES, TARGETS
from tillbook.operators.joins import union_by_name
from tillbook.plans.cleaning import find_unparseable_numbers
from tillbook.plans.tables import RetailTables, overwrite_table
from tillbook.sources.csv_files import read_csv_lines
from tillbook.sources.extracts import LINE_ARCHIVE_NAME, read_feed_lines
from tillbook.sources.filesystem import HadoopPath


def sales_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write rejected order lines and their failed rules to ``quarantine.sales``."""
    rejected = rejects.find_rejected_sales(RetailTables(spark, data_dir).raw(SALES))
    return overwrite_table(spark, warehouse_dir, "quarantine.sales", rejected)


def returns_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write rejected returns and their failed rules to ``quarantine.returns``."""
    tables = RetailTables(spark, data_dir)
    rejected = rejects.find_rejected_returns(tables.raw(RETURNS), tables.raw(SALES))
    return overwrite_table(spark, warehouse_dir, "quarantine.returns", rejected)


def recoverable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines rejected only for formatting, with their repaired values and revenue."""
    return find_repairable_sales(RetailTables(spark, data_dir).raw(SALES))


def master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products dropped from silver, with their conflicting columns."""
    raw_feeds = RetailTables(spark, data_dir).raw_feeds(CUSTOMERS, PRODUCTS)
    return union_by_name(
        rejects.find_conflicting_records(df, feed) for feed, df in raw_feeds.items()
    )


def sales_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that were delivered more than once."""
    return rejects.find_duplicate_sales(RetailTables(spark, data_dir).raw(SALES))


def strict_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all unparseable numbers, any of which would fail a strict load."""
    raw_feeds = RetailTables(spark, data_dir).raw_feeds(
        *[feed for feed in FEEDS if feed.numbers]
    )
    return union_by_name(
        find_unparseable_numbers(df, feed) for feed, df in raw_feeds.items()
    )


def value_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of dates, months and discounts by delivery month."""
    return profiles.profile_formats(
        RetailTables(spark, data_dir).raw_feeds(*profiles.FORMAT_DETECTORS)
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the five feeds."""
    return profiles.profile_columns(RetailTables(spark, data_dir).raw_feeds(*FEEDS))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delivery delays of sales and returns to show how long a month must stay open."""
    return profiles.profile_delivery_delays(
        RetailTables(spark, data_dir).raw_feeds(*profiles.EVENT_DATE_COLUMNS)
    )


def delivery_volume_check(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare daily feed row counts with a baseline to detect missing or duplicate deliveries."""
    raw_feeds = RetailTables(spark, data_dir).raw_feeds(
        SALES, CUSTOMERS, PRODUCTS, RETURNS
    )
    return check_delivery_volumes(raw_feeds, as_of)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw CSV files, or their line archive, for header changes and wrong field counts."""
    has_archive = (HadoopPath(spark, data_dir) / LINE_ARCHIVE_NAME).exists()
    read_lines = read_feed_lines if has_archive else read_csv_lines
    return audit_files(read_lines(spark, data_dir))


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels missing from the label mappings and suggest the closest known label."""
    tables = RetailTables(spark, data_dir)
    feeds_with_labels = tables.raw_feeds(*suggestions.KNOWN_LABELS)
    return suggestions.find_unknown_labels(feeds_with_labels, tables.raw(TARGETS))


def orphan_key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan product, customer and line ids and suggest the likely parent key."""
    raw_feeds = RetailTables(spark, data_dir).raw_feeds(
        SALES, CUSTOMERS, PRODUCTS, RETURNS
    )
    return suggestions.find_orphan_ids(raw_feeds)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced far from the product median, e.g. due to a misplaced decimal."""
    return plausibility.find_price_outliers(RetailTables(spark, data_dir).sales)


def fact_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with more than one fact row."""
    tables = RetailTables(spark, data_dir)
    return plausibility.find_grain_violations(tables.sales, tables.returns_with_orphans)


def implausible_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose accepted returns are inconsistent with the sale."""
    return plausibility.find_implausible_returns(
        *RetailTables(spark, data_dir).returns_with_sales()
    )


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting lines, which the monthly metrics may double-count."""
    return plausibility.find_inconsistent_orders(RetailTables(spark, data_dir).sales)


def returns_capped_at_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate accepted returns cumulatively against the units sold on each order line."""
    return cap_returns(*RetailTables(spark, data_dir).returns_with_sales())


def unknown_cost_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue excluded from gross margin because of a missing cost, by cause."""
    tables = RetailTables(spark, data_dir)
    return coverage.cost_exposure(tables.fact(products=False), tables.raw(PRODUCTS))


def target_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile targets with sales to find missing, unmatched and duplicate targets."""
    tables = RetailTables(spark, data_dir)
    return coverage.target_coverage(tables.sales, tables.targets)


def gross_to_net_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross to net revenue by currency to show where totals mix currencies."""
    return coverage.currency_reconciliation(
        RetailTables(spark, data_dir).fact(products=False)
    )
