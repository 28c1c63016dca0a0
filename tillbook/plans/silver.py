"""Silver layer: cast, validate and deduplicate the bronze tables and drop conflicting records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import CUSTOMERS, FEEDS, PRODUCTS, RETURNS, SALES, TARGETS, Feed
from tillbook.operators.joins import semi_join, union_by_name
from tillbook.operators.routing import RoutedRows, is_large, split_by_keys
from tillbook.plans import cleaning
from tillbook.plans.options import DEFAULT_OPTIONS, Options
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import PartitionSpec, Warehouse

# Feeds in a chain are cleaned sequentially, since returns are validated against silver sales.
FEED_DEPENDENCY_CHAINS = ((SALES, RETURNS), (CUSTOMERS,), (PRODUCTS,), (TARGETS,))


def build_silver_rows(
    warehouse: Warehouse,
    feed: Feed,
    bronze: DataFrame,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build a feed's silver rows, validating returns against the warehouse's ``silver.sales``."""
    return _build_routed_rows(warehouse, feed, bronze, options).rows


def _build_routed_rows(
    warehouse: Warehouse, feed: Feed, bronze: DataFrame, options: Options
) -> RoutedRows:
    if options.strict:
        cleaning.require_parseable_numbers(bronze, feed)
    ignored_columns = options.ignored(feed, bronze.columns)
    if feed is SALES:
        return cleaning.deduplicate_valid_rows(bronze, SALES, ignored_columns)
    if feed is RETURNS:
        return RoutedRows(
            cleaning.clean_returns(
                bronze, _read_sales_for_returns(warehouse, bronze), ignored_columns
            )
        )
    if feed is TARGETS:
        return RoutedRows(cleaning.clean_targets(bronze))
    return RoutedRows(cleaning.clean_master_data(bronze, feed, ignored_columns))


def _read_sales_for_returns(warehouse: Warehouse, returns_df: DataFrame) -> DataFrame:
    """Read the silver sales for the returned order lines. May include a few unmatched rows."""
    sales_df = warehouse.read(SALES.silver_table)
    if is_large(sales_df):
        return split_by_keys(sales_df, returns_df, cleaning.LINE_KEY)[0]
    return semi_join(sales_df, returns_df, cleaning.LINE_KEY)


def build_silver(
    warehouse: Warehouse,
    bronze: dict[Feed, DataFrame] | None = None,
    options: Options = DEFAULT_OPTIONS,
    label: str | None = None,
    layouts: Mapping[Feed, PartitionSpec] | None = None,
) -> None:
    """Overwrite the silver tables for the feeds in ``bronze`` (default: all bronze tables)."""
    if bronze is None:
        bronze = {feed: warehouse.read(feed.bronze_table) for feed in FEEDS}

    def write_feed_chain(chain: tuple[Feed, ...]) -> None:
        for feed in chain:
            if feed not in bronze:
                continue
            routed = _build_routed_rows(warehouse, feed, bronze[feed], options)
            if partition_spec := (layouts or {}).get(feed):
                warehouse.replace(
                    feed.silver_table,
                    routed.moved,
                    partition_spec,
                    label,
                    routed.stayed,
                )
            else:
                warehouse.replace(feed.silver_table, routed.rows, label=label)

    run_concurrently(
        warehouse.spark,
        *[partial(write_feed_chain, chain) for chain in FEED_DEPENDENCY_CHAINS],
    )


def reconcile_row_counts(
    warehouse: Warehouse, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count the input, rejected, duplicate, conflicting and output rows for each silver table.

    Counts are computed from the stored tables. Metrics collected during the write would be
    cheaper, but double-count when Spark retries a stage after losing an executor.
    """
    counts_df = union_by_name(
        stage_df.select(
            F.lit(feed.silver_table).alias("table_name"), F.count("*").alias(stage)
        )
        for feed in FEEDS
        for stage, stage_df in _build_cleaning_stages(warehouse, feed, options).items()
    )
    rows_in = F.max("rows_in")
    rows_out = F.max("rows_out")
    valid_count = F.coalesce(F.max("valid"), rows_in)
    distinct_count = F.coalesce(F.max("distinct"), rows_out)
    return counts_df.groupBy("table_name").agg(
        rows_in.alias("rows_in"),
        (rows_in - valid_count).alias("rows_rejected"),
        (valid_count - distinct_count).alias("rows_duplicate"),
        (distinct_count - rows_out).alias("rows_conflicting"),
        rows_out.alias("rows_out"),
    )


def _build_cleaning_stages(
    warehouse: Warehouse, feed: Feed, options: Options
) -> dict[str, DataFrame]:
    bronze = warehouse.read(feed.bronze_table)
    bronze = bronze.drop(*options.ignored(feed, bronze.columns))
    stages = {"rows_in": bronze, "rows_out": warehouse.read(feed.silver_table)}
    if feed is SALES:
        stages["valid"] = cleaning.valid_rows(bronze, feed)
    elif feed is RETURNS:
        sales_df = _read_sales_for_returns(warehouse, bronze)
        stages["valid"] = cleaning.filter_returns_within_units_sold(
            cleaning.valid_rows(bronze, feed), sales_df
        )
    elif feed is not TARGETS:
        stages["distinct"] = cleaning.standardize_feed(bronze, feed).distinct()
    return stages
