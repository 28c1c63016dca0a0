"""Merge entry points for incrementally maintained tables and their source feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from tillbook.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALES, Feed
from tillbook.incremental import latest, product_versions
from tillbook.incremental.deliveries import FACT_FEEDS, merge_deliveries
from tillbook.plans.gold import FACT_TABLE
from tillbook.plans.bronze import ingest
from tillbook.plans.options import DEFAULT_OPTIONS, Options
from tillbook.plans.tables import RetailTables
from tillbook.session import materialize, run_concurrently, scratch_scope
from tillbook.sources.extracts import delivered_between
from tillbook.sources.warehouse import Warehouse

# Single-feed tables with their own merge logic: table -> (source feed, merge function for raw rows).
_AUXILIARY_TABLES = {
    latest.ORDER_LINES_TABLE: (SALES, latest.merge_order_lines),
    latest.CUSTOMERS_TABLE: (CUSTOMERS, latest.merge_customers),
    product_versions.HISTORY_TABLE: (PRODUCTS, product_versions.merge_product_history),
}
MERGED_TABLES = (FACT_TABLE, *_AUXILIARY_TABLES)


def merge_csv_files(
    warehouse: Warehouse,
    raw_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    options: Options = DEFAULT_OPTIONS,
) -> None:
    """Merge a folder of raw CSV files into the bronze, silver and gold layers."""

    def load_feed(feed: Feed) -> DataFrame:
        return materialize(ingest(warehouse.spark, raw_dir, feed, options))

    with scratch_scope(warehouse.spark):
        source_dfs = run_concurrently(
            warehouse.spark, *[partial(load_feed, feed) for feed in feeds]
        )
        merge_deliveries(warehouse, dict(zip(feeds, source_dfs)), options)


def merge_extracts(
    warehouse: Warehouse,
    table: str,
    data_dir: str,
    cuts: Sequence[date] = (),
    options: Options = DEFAULT_OPTIONS,
) -> None:
    """Merge a folder of extracts into ``table``, as one batch or split by delivery time at ``cuts``.

    Merging into the fact table also updates the bronze and silver tables of its three source feeds.
    """
    tables = RetailTables(warehouse.spark, data_dir)
    for start, end in pairwise([None, *cuts, None]):
        filter_batch = partial(delivered_between, start=start, end=end)
        with scratch_scope(warehouse.spark):
            if table == FACT_TABLE:
                source_dfs = {
                    feed: filter_batch(tables.as_sent(feed)) for feed in FACT_FEEDS
                }
                merge_deliveries(warehouse, source_dfs, options)
            else:
                feed, merge_fn = _AUXILIARY_TABLES[table]
                merge_fn(warehouse, filter_batch(tables.raw(feed)))
