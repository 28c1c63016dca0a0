"""Start a stream on a landing directory that has a subfolder for each feed, such as ``sales``.

Bronze streams and the all-layers stream read CSV files; the others read Parquet extracts. With an
``interval`` a stream runs indefinitely. Without one it processes the available files and stops,
which suits scheduled jobs. Every starter accepts the warehouse, the landing directory, the trigger
interval and the pipeline options.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tillbook.feeds import CUSTOMERS, FEEDS, PRODUCTS, RETURNS, SALES, TARGETS, Feed
from tillbook.plans.gold import PERFORMANCE_TABLE
from tillbook.plans.options import DEFAULT_OPTIONS, Options
from tillbook.plans.tables import RetailTables
from tillbook.reports.attainment import build_revenue_plan
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import layers, monitors

StreamStarter = Callable[..., StreamingQuery]


def _bind_feed_folders(stream: StreamStarter, *feeds: Feed) -> StreamStarter:
    def start(
        warehouse: Warehouse,
        landing_dir: str,
        interval: str | None = None,
        options: Options = DEFAULT_OPTIONS,
    ) -> StreamingQuery:
        folders = [f"{landing_dir}/{feed.name}" for feed in feeds]
        return stream(warehouse, *folders, interval, options)

    return start


def _start_feed_stream(
    stream: StreamStarter, feed: Feed, warehouse: Warehouse, *arguments
) -> StreamingQuery:
    return stream(warehouse, feed, *arguments)


def _start_reject_rates_stream(
    warehouse: Warehouse, folder: str, interval: str | None, _: Options
) -> StreamingQuery:
    return monitors.monitor_reject_rates(warehouse, folder, interval)


def _start_targets_reached_stream(
    warehouse: Warehouse, folder: str, interval: str | None, _: Options
) -> StreamingQuery:
    """Start the target monitor with a revenue plan built from the targets stored at startup."""
    revenue_plan = build_revenue_plan(
        RetailTables(warehouse.spark, str(warehouse.root)).raw(TARGETS)
    )
    return monitors.monitor_targets_reached(warehouse, folder, revenue_plan, interval)


# Stream starters, keyed by the table each one maintains.
STREAMS: dict[str, StreamStarter] = {
    layers.ALL_LAYERS: layers.stream_all_layers,
    **{
        feed.bronze_table: _bind_feed_folders(
            partial(_start_feed_stream, layers.stream_bronze, feed), feed
        )
        for feed in FEEDS
    },
    **{
        feed.silver_table: _bind_feed_folders(
            partial(_start_feed_stream, layers.stream_master, feed), feed
        )
        for feed in (CUSTOMERS, PRODUCTS)
    },
    SALES.silver_table: _bind_feed_folders(layers.stream_sales, SALES),
    RETURNS.silver_table: _bind_feed_folders(layers.stream_returns, SALES, RETURNS),
    PERFORMANCE_TABLE: _bind_feed_folders(layers.stream_performance, SALES, RETURNS),
    monitors.REJECT_RATES_TABLE: _bind_feed_folders(_start_reject_rates_stream, SALES),
    monitors.TARGETS_REACHED_TABLE: _bind_feed_folders(
        _start_targets_reached_stream, SALES
    ),
}
