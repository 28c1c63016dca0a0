"""Streams that incrementally update bronze, silver and gold tables to match a full refresh.

Each function starts a query and returns it. See :func:`tillbook.streaming.runner.start` for
``interval``. Lineage columns and columns outside the feed schema are preserved. A stream that
writes a silver table also records the raw rows in bronze, so that they are available to later
merges, rollbacks and rebuilds.
"""

from __future__ import annotations

import logging
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.feeds import FEEDS, PRODUCTS, RETURNS, SALES, TARGETS, Feed
from tillbook.incremental.deliveries import (
    SILVER_PARTITIONING,
    append_to_silver,
    merge_deliveries,
    merge_master,
    record_in_bronze,
    require_history,
)
from tillbook.operators.duplicates import new_rows
from tillbook.operators.joins import lookup, semi_join, union_by_name
from tillbook.plans.bronze import open_feed_files
from tillbook.plans.cleaning import (
    RETURN_QTY_CONDITION,
    LINE_KEY,
    max_units_sold_per_line,
    valid_rows,
)
from tillbook.plans.gold import PERFORMANCE_TABLE
from tillbook.plans.options import DEFAULT_OPTIONS, Options
from tillbook.session import materialize, materialize_all, run_concurrently
from tillbook.sources.csv_files import (
    check_no_hidden_csv_files,
    add_ingestion_timestamp,
)
from tillbook.sources.filesystem import HadoopPath
from tillbook.sources.warehouse import STATE_LAYER, Warehouse
from tillbook.streaming.runner import (
    append_batch_idempotently,
    read_feed_stream_all_columns,
    read_multi_feed_stream,
    read_file_path_stream,
    select_feed_rows,
    start,
)

ALL_LAYERS = "all"
QUARANTINED_FILES_TABLE = "monitor.files_set_aside"
SOLD_UNITS_TABLE = f"{STATE_LAYER}.sold_units"
PENDING_RETURNS_TABLE = f"{STATE_LAYER}.pending_returns"
# Initial lookback window for matching a new return to its sale, including the month of the return.
RECENT_MONTHS = 3

_log = logging.getLogger(__name__)


def stream_bronze(
    warehouse: Warehouse,
    feed: Feed,
    folder: str,
    interval: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Append each CSV file that lands in ``folder`` to the feed's bronze table, exactly once.

    The stream only discovers new files, up to a limit per micro-batch. The batch reader then parses
    each file using its own header.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch_df.collect()]
        raw_df = _read_landed_files(warehouse, feed, folder, paths, options)
        append_batch_idempotently(warehouse, feed.bronze_table, raw_df, batch_id)

    check_no_hidden_csv_files(warehouse.spark, folder)
    stream = read_file_path_stream(warehouse.spark, folder)
    return start(stream, warehouse, feed.bronze_table, process_batch, interval)


def stream_all_layers(
    warehouse: Warehouse,
    landing_dir: str,
    interval: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Incrementally update all twelve tables as CSV files land in the feed folders.

    The stream can continue from a full refresh: files already ingested into bronze add no rows.
    """
    root = HadoopPath(warehouse.spark, landing_dir).absolute()

    def load_feed(feed: Feed, paths: list[str]) -> DataFrame:
        return materialize(
            _read_landed_files(warehouse, feed, str(root / feed.name), paths, options)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        paths = [row.path for row in batch_df.collect()]
        loaders = {
            feed: partial(load_feed, feed, feed_paths)
            for feed in FEEDS
            if (
                feed_paths := [
                    path for path in paths if path.startswith(f"{root}/{feed.name}/")
                ]
            )
        }
        if loaders:
            feed_dfs = run_concurrently(warehouse.spark, *loaders.values())
            merge_deliveries(warehouse, dict(zip(loaders, feed_dfs)), options)

    check_no_hidden_csv_files(warehouse.spark, landing_dir)
    return start(
        read_file_path_stream(warehouse.spark, landing_dir),
        warehouse,
        ALL_LAYERS,
        process_batch,
        interval,
    )


def _read_landed_files(
    warehouse: Warehouse, feed: Feed, folder: str, paths: list[str], options: Options
) -> DataFrame:
    """Read the given CSV files and add an ingestion timestamp.

    Unless ``options.any_headers`` is set, a file whose header has none of the feed's columns is
    skipped and recorded in the quarantine table.
    """
    files = open_feed_files(warehouse.spark, folder, paths, feed, options)
    mismatched_files = files.foreign_files()
    if not options.any_headers and (
        quarantined_paths := {unquote(row.path) for row in mismatched_files.collect()}
    ):
        _log.warning(
            "These files are not of the %s feed: %s",
            feed.name,
            sorted(quarantined_paths),
        )
        quarantine_entries = mismatched_files.drop("path").select(
            F.lit(feed.name).alias("feed"), "*"
        )
        existing_entries = warehouse.read_or_empty(
            QUARANTINED_FILES_TABLE, quarantine_entries
        )
        warehouse.append(
            QUARANTINED_FILES_TABLE, new_rows(quarantine_entries, existing_entries)
        )
        files = open_feed_files(
            warehouse.spark,
            folder,
            sorted(set(paths) - quarantined_paths),
            feed,
            options,
        )
    return add_ingestion_timestamp(files.rows())


def stream_sales(
    warehouse: Warehouse,
    folder: str,
    interval: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Append valid order lines that are not already in ``silver.sales``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        record_in_bronze(warehouse, SALES, batch_df, options)
        valid_sales = materialize(valid_rows(batch_df, SALES), dense=True)
        append_to_silver(warehouse, SALES, valid_sales, options)

    require_history(warehouse, [SALES])
    stream = read_feed_stream_all_columns(warehouse.spark, folder, SALES)
    return start(stream, warehouse, SALES.silver_table, process_batch, interval)


def stream_master(
    warehouse: Warehouse,
    feed: Feed,
    folder: str,
    interval: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Merge new customers or products into silver, removing any whose records now conflict."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        record_in_bronze(warehouse, feed, batch_df, options)
        merge_master(warehouse, feed, batch_df, options)

    require_history(warehouse, [feed])
    stream = read_feed_stream_all_columns(warehouse.spark, folder, feed)
    return start(stream, warehouse, feed.silver_table, process_batch, interval)


def stream_returns(
    warehouse: Warehouse,
    sales_folder: str,
    returns_folder: str,
    interval: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Add returns to ``silver.returns`` once a sale covers them; until then they are pending.

    Pending returns are only held against each batch's new sales. New returns are held against the
    sales that came through ``sales_folder`` or are in ``silver.sales``: those of recent months
    first, and older ones only for what is still unmatched. A return stops being pending only after
    it is in silver, so a stop loses none.
    """
    sales_partitioning = SILVER_PARTITIONING[SALES]
    returns_partitioning = SILVER_PARTITIONING[RETURNS]
    is_matched = F.expr(f"({RETURN_QTY_CONDITION}) IS TRUE")

    def with_units_sold(returns: DataFrame, sales: DataFrame) -> DataFrame:
        return lookup(
            returns.drop("units_sold"),
            max_units_sold_per_line(semi_join(sales, returns, LINE_KEY)),
            LINE_KEY,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_in_bronze(
            warehouse, RETURNS, select_feed_rows(batch_df, RETURNS), options
        )
        new_sales, new_returns = materialize_all(
            valid_rows(select_feed_rows(batch_df, SALES), SALES).select(
                *LINE_KEY, "order_date", "units"
            ),
            valid_rows(select_feed_rows(batch_df, RETURNS), RETURNS).filter(
                "order_line_id IS NOT NULL"
            ),
        )
        append_batch_idempotently(
            warehouse, SOLD_UNITS_TABLE, new_sales, batch_id, sales_partitioning
        )
        tables = (SOLD_UNITS_TABLE, SALES.silver_table)
        sales = union_by_name(
            warehouse.read(name)
            for name in tables
            if warehouse.arranged(name, sales_partitioning)
        )
        lookback_dates = [
            F.add_months("return_date", -offset) for offset in range(RECENT_MONTHS)
        ]
        months = sales_partitioning.values_in(
            new_returns.select(F.explode(F.array(lookback_dates)).alias("order_date"))
        )
        pending_returns = warehouse.read_or_empty(
            PENDING_RETURNS_TABLE, returns_partitioning.gathered(new_returns)
        )

        recent_joined, pending_joined = materialize_all(
            with_units_sold(new_returns, sales_partitioning.within(sales, months)),
            with_units_sold(pending_returns, new_sales),
        )
        older_sales = sales.filter(~F.col(sales_partitioning.column).isin(months))
        older_joined = materialize(
            with_units_sold(recent_joined.filter(~is_matched), older_sales)
        )
        matched_returns = union_by_name(
            [recent_joined, older_joined, pending_joined]
        ).filter(is_matched)
        append_to_silver(
            warehouse,
            RETURNS,
            matched_returns.drop("units_sold", returns_partitioning.column),
            options,
        )

        affected_partitions = returns_partitioning.values_in(
            pending_joined.filter(is_matched)
        )
        new_pending, still_pending = (
            df.filter(~is_matched).drop("units_sold")
            for df in (older_joined, pending_joined)
        )
        retained = returns_partitioning.within(still_pending, affected_partitions)
        warehouse.append(
            PENDING_RETURNS_TABLE,
            new_pending,
            returns_partitioning,
            replacing=affected_partitions,
            carried=retained,
        )

    require_history(warehouse, [RETURNS])
    stream = read_multi_feed_stream(
        warehouse.spark, {SALES: sales_folder, RETURNS: returns_folder}
    )
    return start(stream, warehouse, RETURNS.silver_table, process_batch, interval)


def stream_performance(
    warehouse: Warehouse,
    sales_folder: str,
    returns_folder: str,
    interval: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Incrementally update gold from sales and returns, using the stored products and targets."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_deliveries(
            warehouse,
            {feed: select_feed_rows(batch_df, feed) for feed in folders},
            options,
        )

    for table in (PRODUCTS.silver_table, TARGETS.silver_table):
        warehouse.require(table)
    folders = {SALES: sales_folder, RETURNS: returns_folder}
    stream = read_multi_feed_stream(warehouse.spark, folders)
    return start(stream, warehouse, PERFORMANCE_TABLE, process_batch, interval)
