"""Update the gold tables incrementally, rewriting as little data as possible."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import (
    LAYOUT_COLUMN,
    LINEAGE_COLUMNS,
    PRODUCTS,
    RETURNS,
    SALES,
    TARGETS,
)
from tillbook.operators.duplicates import find_new_rows_by_key
from tillbook.operators.joins import apply_changes, semi_join, shuffle_if_large
from tillbook.operators.routing import sparse_lookup
from tillbook.plans import cleaning
from tillbook.plans.cleaning import LINE_KEY
from tillbook.plans.fact import (
    ENRICHMENT_COLUMNS,
    DERIVED_COLUMNS,
    rename_conflicting_columns,
    build_fact,
    line_measures,
    aggregate_returns_by_line,
    with_product,
)
from tillbook.plans.gold import (
    FACT_BY_MONTH,
    FACT_TABLE,
    PERFORMANCE_TABLE,
    build_fact_from_silver,
)
from tillbook.plans.options import Options
from tillbook.plans.performance import (
    MONTH_AND_CHANNEL,
    summarize_stored,
    with_ratios,
    with_targets,
)
from tillbook.session import materialize, materialize_all, run_concurrently
from tillbook.sources.warehouse import PartitionSpec, Warehouse

MERGED_LABEL = "merged"

# Merges split each month into product buckets, so a product change rewrites only part of a month.
PRODUCT_BUCKETS = 8
_PRODUCT_BUCKET_EXPR = f"pmod(xxhash64(product_id), {PRODUCT_BUCKETS})"
_MONTH_BUCKET_EXPR = f"concat_ws('_', {FACT_BY_MONTH.formula}, {_PRODUCT_BUCKET_EXPR})"
BY_MONTH_AND_BUCKET = PartitionSpec(
    LAYOUT_COLUMN, _MONTH_BUCKET_EXPR, derive=line_measures
)


def get_month_partitions(months: Iterable[date | str]) -> list[str]:
    """Return the partition names of a merged fact table for the given months."""
    return [
        f"{month}_{bucket}" for month in months for bucket in range(PRODUCT_BUCKETS)
    ]


def _get_partition_month(partition: str) -> str:
    return partition.partition("_")[0]


def merge_into_fact(
    warehouse: Warehouse,
    new_sales: DataFrame,
    returned_sales: DataFrame,
    affected_products: DataFrame,
    options: Options,
) -> None:
    """Insert valid sales into the fact table and update existing rows from silver.

    Only ``returned_sales`` and sales of ``affected_products`` can have changed, so change detection
    scans a few columns of just their partitions. Partitions with changed rows are rewritten. New
    rows are appended without rewriting existing files.
    """
    partitions = warehouse.arranged(FACT_TABLE, BY_MONTH_AND_BUCKET).partitions
    fact_df = warehouse.read(FACT_TABLE)
    products, returns = (
        warehouse.read(feed.silver_table) for feed in (PRODUCTS, RETURNS)
    )
    incoming_df = rename_conflicting_columns(new_sales)
    existing_df = BY_MONTH_AND_BUCKET.within(
        fact_df, BY_MONTH_AND_BUCKET.values_in(incoming_df)
    ).drop(*DERIVED_COLUMNS, LAYOUT_COLUMN)
    ignored_columns = options.ignored(SALES, incoming_df.columns + existing_df.columns)
    sales_to_insert, returns, product_attributes = materialize_all(
        find_new_rows_by_key(incoming_df, existing_df, LINE_KEY, ignored_columns).rows,
        semi_join(returns, shuffle_if_large(returned_sales), LINE_KEY).select(
            *RETURNS.columns
        ),
        with_product(affected_products.select(PRODUCTS.key).distinct(), products),
    )

    def apply_updates(df: DataFrame) -> DataFrame:
        df = apply_changes(
            df, aggregate_returns_by_line(returns), LINE_KEY, sparse_lookup
        )
        return apply_changes(df, product_attributes, [PRODUCTS.key], sparse_lookup)

    def find_changed_partitions() -> list[str]:
        buckets = PartitionSpec(LAYOUT_COLUMN, _PRODUCT_BUCKET_EXPR).values_in(
            product_attributes
        )
        candidate_partitions = [
            name for name in partitions if name.partition("_")[2] in buckets
        ]
        candidate_df = BY_MONTH_AND_BUCKET.within(
            fact_df,
            candidate_partitions + BY_MONTH_AND_BUCKET.values_in(returned_sales),
        )
        enrichment = F.struct(*ENRICHMENT_COLUMNS)
        comparison_df = apply_updates(candidate_df.withColumn("_before", enrichment))
        return BY_MONTH_AND_BUCKET.values_in(
            comparison_df.filter(enrichment != F.col("_before"))
        )

    changed_partitions, inserts_df = run_concurrently(
        warehouse.spark,
        find_changed_partitions,
        partial(materialize, build_fact(sales_to_insert, products, returns)),
    )
    if changed_partitions or not inserts_df.isEmpty():
        updated_df = line_measures(
            apply_updates(BY_MONTH_AND_BUCKET.within(fact_df, changed_partitions))
        )
        warehouse.append(
            FACT_TABLE,
            inserts_df,
            BY_MONTH_AND_BUCKET,
            MERGED_LABEL,
            changed_partitions,
            updated_df,
        )


def _get_fact_partitioning(warehouse: Warehouse) -> PartitionSpec:
    """Return month-and-bucket partitioning if the fact table already uses it, otherwise monthly."""
    manifest = warehouse.manifest(FACT_TABLE)
    return (
        BY_MONTH_AND_BUCKET
        if manifest and manifest.partition_by == BY_MONTH_AND_BUCKET.column
        else FACT_BY_MONTH
    )


def update_performance(warehouse: Warehouse, targets: DataFrame) -> None:
    """Update the monthly performance table, reading only the fact months that changed.

    The table is labelled with the fact table's version, so the next call recovers from a failure
    between the two writes. All months are rejoined to ``targets``, which may have changed.
    """
    fact_manifest = warehouse.arranged(FACT_TABLE, _get_fact_partitioning(warehouse))
    label_prefix, _, version = (warehouse.label(PERFORMANCE_TABLE) or "").partition(" ")
    processed_version = int(version) if label_prefix == MERGED_LABEL else 0
    stale_months = {
        _get_partition_month(name)
        for name, partition_version in fact_manifest.partitions.items()
        if partition_version > processed_version
    }
    fact_df = warehouse.read(
        FACT_TABLE, [*stale_months, *get_month_partitions(stale_months)]
    )
    totals = summarize_stored(fact_df, MONTH_AND_CHANNEL)
    if unchanged_months := sorted(
        set(map(_get_partition_month, fact_manifest.partitions)) - stale_months
    ):
        existing_df = warehouse.read(PERFORMANCE_TABLE).filter(
            F.col("month").isin(unchanged_months)
        )
        totals = totals.unionByName(existing_df.select(*totals.columns).distinct())
    performance_df = with_targets(with_ratios(totals), targets)
    warehouse.replace(
        PERFORMANCE_TABLE,
        performance_df,
        label=f"{MERGED_LABEL} {fact_manifest.version}",
    )


def build_fact_from_raw(
    raw_sales: DataFrame, raw_products: DataFrame, raw_returns: DataFrame
) -> DataFrame:
    """Build fact rows directly from the raw sales, products and returns feeds."""
    return build_fact(
        cleaning.clean_sales(raw_sales.drop(*LINEAGE_COLUMNS)),
        cleaning.clean_master_data(raw_products.drop(*LINEAGE_COLUMNS), PRODUCTS),
        cleaning.prepare_returns_for_fact(
            raw_returns.drop(*LINEAGE_COLUMNS), raw_sales
        ),
    )


def backfill_months(
    warehouse: Warehouse, fact_df: DataFrame, months: Sequence[date]
) -> None:
    """Overwrite the given months of the fact table with the matching rows from ``fact_df``.

    Files for other months are untouched. Spark pushes the month filter down to the sales input,
    so only the requested months are deduplicated and joined.
    """
    month_starts = [month.replace(day=1) for month in months]
    partition_spec = _get_fact_partitioning(warehouse)
    partitions = (
        get_month_partitions(month_starts)
        if partition_spec is BY_MONTH_AND_BUCKET
        else month_starts
    )
    warehouse.replace_partitions(FACT_TABLE, fact_df, partition_spec, partitions)


def backfill_from_silver(warehouse: Warehouse, months: Sequence[date]) -> None:
    """Rebuild the given months of both gold tables from the stored silver tables."""
    backfill_months(warehouse, build_fact_from_silver(warehouse), months)
    update_performance(warehouse, warehouse.read(TARGETS.silver_table))
