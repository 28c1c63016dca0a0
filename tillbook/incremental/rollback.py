"""Roll back faulty deliveries across all layers, using only data stored in the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame

from tillbook.feeds import CUSTOMERS, FEEDS, PRODUCTS, RETURNS, SALES, TARGETS, Feed
from tillbook.functions.periods import timestamp_ntz_literal
from tillbook.operators.joins import union_by_name
from tillbook.operators.routing import key_filter
from tillbook.plans.cleaning import LINE_KEY
from tillbook.plans.fact import build_fact
from tillbook.plans.gold import (
    FACT_BY_MONTH,
    FACT_TABLE,
    PERFORMANCE_TABLE,
    write_fact,
    write_performance,
)
from tillbook.plans.options import DEFAULT_OPTIONS, Options
from tillbook.plans.refresh import is_consistent, refresh_label
from tillbook.plans.silver import (
    FEED_DEPENDENCY_CHAINS,
    build_silver,
    build_silver_rows,
)
from tillbook.session import materialize, run_concurrently, scratch_scope
from tillbook.sources.extracts import get_arrival_time
from tillbook.sources.warehouse import Warehouse

ERASURES_TABLE = "monitor.erasures"

# Maps each downstream table to the feeds whose bronze tables it depends on.
_SOURCE_FEEDS = {
    **{
        feed.silver_table: chain[: chain.index(feed) + 1]
        for chain in FEED_DEPENDENCY_CHAINS
        for feed in chain
    },
    FACT_TABLE: (SALES, PRODUCTS, RETURNS),
    PERFORMANCE_TABLE: (SALES, PRODUCTS, RETURNS, TARGETS),
}


def quarantine_table(feed: Feed) -> str:
    return f"withdrawn.{feed.name}"


def withdraw_deliveries(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    start: date,
    end: date,
    options: Options = DEFAULT_OPTIONS,
) -> None:
    """Move the rows that ``feeds`` delivered in ``[start, end)`` from bronze to quarantine.

    Rows are quarantined unchanged. Silver and gold then match a full refresh without them, so a row
    also delivered outside the range is retained. Each table is labelled with its source bronze
    versions, so an interrupted rollback can resume and a repeated one is a no-op.

    If the tables are known to be in sync with bronze, only the affected keys are recomputed.
    Otherwise, such as after an interrupted run, the tables are fully rebuilt.
    """

    def is_in_rollback_range(bronze_df: DataFrame) -> Column:
        arrival_time = get_arrival_time(bronze_df)
        return (arrival_time >= timestamp_ntz_literal(start)) & (
            arrival_time < timestamp_ntz_literal(end)
        )

    def quarantine_rows(feed: Feed) -> DataFrame:
        bronze_df = warehouse.read(feed.bronze_table)
        if (
            feed not in feeds
            or (
                withdrawn_df := bronze_df.filter(is_in_rollback_range(bronze_df))
            ).isEmpty()
        ):
            return bronze_df.limit(0)
        label = f"{start} to {end} of {format_bronze_versions(feed)}"
        if warehouse.label(quarantine_table(feed)) != label:
            warehouse.append(quarantine_table(feed), withdrawn_df, label=label)
        warehouse.replace(
            feed.bronze_table,
            bronze_df.filter(~is_in_rollback_range(bronze_df).eqNullSafe(True)),
        )
        return withdrawn_df

    def format_bronze_versions(*source_feeds: Feed) -> str:
        return " ".join(
            f"{f.name}@{warehouse.manifest(f.bronze_table).version}"
            for f in source_feeds
        )

    def get_pending_label(table: str) -> str | None:
        label = refresh_label(format_bronze_versions(*_SOURCE_FEEDS[table]), options)
        return None if warehouse.label(table) == label else label

    def refresh_silver(*chain: Feed) -> None:
        for feed in chain:
            if label := get_pending_label(feed.silver_table):
                recomputation.silver(feed, label)

    for feed in FEEDS:
        warehouse.require(feed.bronze_table)
    # An erasure preserves labels, but can leave duplicate sales that a refresh would deduplicate.
    in_sync_with_bronze = not warehouse.exists(ERASURES_TABLE) and (
        _is_up_to_date(warehouse, options)
        or not any(map(get_pending_label, _SOURCE_FEEDS))
    )
    withdrawn_dfs = run_concurrently(
        warehouse.spark, *[partial(quarantine_rows, feed) for feed in FEEDS]
    )
    if not any(map(get_pending_label, _SOURCE_FEEDS)):
        return
    with scratch_scope(warehouse.spark):
        recomputation = _KeyRecomputation(
            warehouse,
            options,
            dict(zip(FEEDS, withdrawn_dfs)) if in_sync_with_bronze else {},
        )
        run_concurrently(
            warehouse.spark,
            *[partial(refresh_silver, *chain) for chain in FEED_DEPENDENCY_CHAINS],
        )
        if label := get_pending_label(FACT_TABLE):
            recomputation.fact(label)
        if label := get_pending_label(PERFORMANCE_TABLE):
            write_performance(warehouse, warehouse.read(FACT_TABLE), options, label)


def _is_up_to_date(warehouse: Warehouse, options: Options) -> bool:
    options_suffix = refresh_label("", options)
    return is_consistent(warehouse) and warehouse.label(FACT_TABLE).endswith(
        options_suffix
    )


class _KeyRecomputation:
    """Recomputes the keys found in ``withdrawn_dfs``, or all keys if the mapping is empty.

    The same filter selects the existing rows to drop and the source rows to recompute, so a false
    positive only causes redundant work. All other rows are copied without a shuffle.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        options: Options,
        withdrawn_dfs: Mapping[Feed, DataFrame],
    ):
        self._warehouse = warehouse
        self._options = options
        self._filters = {}
        if withdrawn_dfs:
            line_keys_df = union_by_name(
                withdrawn_dfs[feed].select(*LINE_KEY) for feed in (SALES, RETURNS)
            )
            line_filter, product_filter, customer_filter = run_concurrently(
                warehouse.spark,
                partial(key_filter, line_keys_df, LINE_KEY),
                partial(key_filter, withdrawn_dfs[PRODUCTS], [PRODUCTS.key]),
                partial(key_filter, withdrawn_dfs[CUSTOMERS], [CUSTOMERS.key]),
            )
            self._filters = {
                SALES: line_filter,
                RETURNS: line_filter,
                PRODUCTS: product_filter,
                CUSTOMERS: customer_filter,
            }

    def silver(self, feed: Feed, label: str) -> None:
        warehouse = self._warehouse
        split_by_key = self._filters.get(feed)
        bronze_df = warehouse.read(feed.bronze_table)
        if split_by_key is None:
            build_silver(warehouse, {feed: bronze_df}, self._options, label)
            return
        (affected_df, _), (_, unaffected_df) = split_by_key(bronze_df), split_by_key(
            warehouse.read(feed.silver_table)
        )
        recomputed_df = build_silver_rows(
            warehouse, feed, materialize(affected_df), self._options
        )
        warehouse.replace(
            feed.silver_table, recomputed_df, label=label, carried=unaffected_df
        )

    def fact(self, label: str) -> None:
        warehouse = self._warehouse
        if not self._filters:
            write_fact(warehouse, self._options, label)
            return
        sales_df, *lookup_dfs = (
            warehouse.read(feed.silver_table) for feed in _SOURCE_FEEDS[FACT_TABLE]
        )
        (affected_df, _), (_, unaffected_df) = map(
            self._split_sales, (sales_df, warehouse.read(FACT_TABLE))
        )
        partition_spec = FACT_BY_MONTH if self._options.by_month else None
        warehouse.replace(
            FACT_TABLE,
            build_fact(materialize(affected_df), *lookup_dfs),
            partition_spec,
            label,
            unaffected_df,
        )

    def _split_sales(self, sales_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        line_matches_df, remaining_df = self._filters[SALES](sales_df)
        product_matches_df, unaffected_df = self._filters[PRODUCTS](remaining_df)
        return union_by_name([line_matches_df, product_matches_df]), unaffected_df
