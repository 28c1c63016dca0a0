"""SCD Type 2 product history: every version of each product with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.feeds import DELIVERED_AT, PRODUCTS
from tillbook.incremental.upserts import replace_rows
from tillbook.operators.duplicates import drop_conflicts
from tillbook.operators.joins import lookup, semi_join, anti_join
from tillbook.operators.ordered import with_running_totals
from tillbook.plans.cleaning import standardize_feed
from tillbook.session import materialize, materialize_all
from tillbook.sources.warehouse import STATE_LAYER, PartitionSpec, Warehouse

HISTORY_TABLE = "history.products"
DELIVERIES_TABLE = f"{STATE_LAYER}.product_deliveries"
BY_START_YEAR = PartitionSpec("start_year", "year(valid_from)")
MAX_WINDOWED_DELIVERIES = 100_000


def parse_product_records(raw_products: DataFrame) -> DataFrame:
    """Return typed product records with their delivery timestamps, dropping null ids."""
    non_null_id_df = raw_products.select(*PRODUCTS.columns, DELIVERED_AT).dropna(
        subset=PRODUCTS.key
    )
    return standardize_feed(non_null_id_df, PRODUCTS)


def build_product_versions(
    records_df: DataFrame, max_windowed: int = MAX_WINDOWED_DELIVERIES
) -> DataFrame:
    """Create a new version for each delivery that adds or changes a product.

    Conflicting records within a delivery are ignored. Records are first deduplicated by product and
    delivery, so the delivery count bounds the rows per product. Up to ``max_windowed`` rows fit in a
    single task; above that, each product's rows are distributed across several tasks.
    """
    states = drop_conflicts(records_df, [PRODUCTS.key, DELIVERED_AT])
    n_deliveries = records_df.select(DELIVERED_AT).distinct().count()
    build_versions = (
        _build_versions_with_window
        if n_deliveries <= max_windowed
        else _build_versions_with_self_join
    )
    return build_versions(states).select(
        *PRODUCTS.columns,
        F.col("version_no").cast("int"),
        F.col(DELIVERED_AT).alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def _build_versions_with_window(states: DataFrame) -> DataFrame:
    product_window = Window.partitionBy(PRODUCTS.key).orderBy(DELIVERED_AT)
    state = F.struct(*PRODUCTS.columns)
    return (
        states.withColumn("resent", state.eqNullSafe(F.lag(state).over(product_window)))
        .filter("NOT resent")
        .withColumn("version_no", F.row_number().over(product_window))
        .withColumn("valid_to", F.lead(DELIVERED_AT).over(product_window))
    )


def _build_versions_with_self_join(states: DataFrame) -> DataFrame:
    """Emulate lag and lead by self-joining on per-product row numbers computed across tasks."""

    def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
        return materialize(
            with_running_totals(
                df, [PRODUCTS.key], [DELIVERED_AT], {output_col: F.lit(1)}
            )
        )

    states = with_row_number(states, "position")
    previous_df = states.selectExpr(*PRODUCTS.columns, "position + 1 AS position")
    versions_df = with_row_number(
        anti_join(states, previous_df, previous_df.columns, nulls_match=True),
        "version_no",
    )
    valid_to_df = versions_df.selectExpr(
        PRODUCTS.key, "version_no - 1 AS version_no", f"{DELIVERED_AT} AS valid_to"
    )
    return lookup(versions_df, valid_to_df, [PRODUCTS.key, "version_no"])


def merge_product_history(warehouse: Warehouse, raw_products: DataFrame) -> None:
    """Merge a delivery into the product history.

    Versions of the affected products are recomputed from all their deliveries, so late, duplicate
    and partial batches are safe to merge.
    """
    key_cols = [PRODUCTS.key]
    warehouse.append(DELIVERIES_TABLE, parse_product_records(raw_products))
    deliveries_df = warehouse.read(DELIVERIES_TABLE)
    if not warehouse.arranged(HISTORY_TABLE, BY_START_YEAR):
        warehouse.replace(
            HISTORY_TABLE, build_product_versions(deliveries_df), BY_START_YEAR
        )
        return
    old_df, new_df = materialize_all(
        semi_join(warehouse.read(HISTORY_TABLE), raw_products, key_cols),
        build_product_versions(semi_join(deliveries_df, raw_products, key_cols)),
    )
    replace_rows(warehouse, HISTORY_TABLE, key_cols, old_df, new_df, BY_START_YEAR)
