"""Change data feed for downstream consumers that replicate the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import DELIVERED_AT, PRODUCTS, SALES
from tillbook.functions.arithmetic import coalesce_zero
from tillbook.functions.periods import timestamp_ntz_literal
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.routing import is_large, split_by_keys
from tillbook.plans.cleaning import (
    LINE_KEY,
    clean_master_data,
    clean_returns,
    clean_sales,
    get_valid_sales_for_lines,
)
from tillbook.plans.fact import (
    FACT_COLUMNS,
    PRODUCT_ATTRIBUTES,
    RETURN_TOTALS,
    line_measures,
    aggregate_returns_by_line,
)
from tillbook.session import materialize, materialize_all
from tillbook.sources.extracts import delivered_between


def compute_changes_since(
    raw_sales: DataFrame, raw_products: DataFrame, raw_returns: DataFrame, since: date
) -> DataFrame:
    """Return fact inserts and update before/after images for deliveries on or after ``since``.

    Sales are append-only; only their product attributes and returns change. The old and new values
    are therefore joined onto the sales, which avoids building and joining two fact tables. For
    large inputs, existing sales known to be unaffected are filtered out before the joins.
    """
    filter_prior_deliveries = partial(delivered_between, start=None, end=since)
    products = _combine_old_and_new(
        clean_master_data(filter_prior_deliveries(raw_products), PRODUCTS),
        clean_master_data(raw_products, PRODUCTS),
        PRODUCTS.key,
        PRODUCT_ATTRIBUTES,
    )
    units_sold = materialize(
        get_valid_sales_for_lines(raw_sales, raw_returns).select(
            *LINE_KEY, "units", DELIVERED_AT
        )
    )
    return_totals = _combine_old_and_new(
        aggregate_returns_by_line(
            clean_returns(
                filter_prior_deliveries(raw_returns),
                filter_prior_deliveries(units_sold),
            )
        ),
        aggregate_returns_by_line(clean_returns(raw_returns, units_sold)),
        SALES.key,
        RETURN_TOTALS,
    )

    sales = clean_sales(raw_sales)
    is_new = F.col(DELIVERED_AT) >= timestamp_ntz_literal(since)
    if is_large(raw_sales):
        products, return_totals = materialize_all(products, return_totals)
        existing_sales = sales.filter(~is_new.eqNullSafe(True))
        product_candidates, remaining_sales = split_by_keys(
            existing_sales,
            _filter_changed(products, PRODUCT_ATTRIBUTES),
            [PRODUCTS.key],
        )
        return_candidates, _ = split_by_keys(
            remaining_sales, _filter_changed(return_totals, RETURN_TOTALS), LINE_KEY
        )
        sales = union_by_name(
            [sales.filter(is_new), product_candidates, return_candidates]
        )

    old = _enrichment_struct("old")
    new = _enrichment_struct("new")
    insert_image = F.create_map(F.lit("insert"), new)
    update_images = F.create_map(
        F.lit("update_before"), old, F.lit("update_after"), new
    )
    changes = F.when(is_new, insert_image).when(old != new, update_images)
    changed_lines = (
        lookup(lookup(sales, products, [PRODUCTS.key]), return_totals, LINE_KEY)
        .select(*SALES.columns, F.explode(changes).alias("change_type", "attached"))
        .select(*SALES.columns, "change_type", "attached.*")
    )
    return line_measures(changed_lines).select("change_type", *FACT_COLUMNS)


def _combine_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    snapshots = {"old": old_df, "new": new_df}
    combined_df = union_by_name(
        df.select(key, *[F.col(name).alias(f"{prefix}_{name}") for name in columns])
        for prefix, df in snapshots.items()
    )
    return combined_df.groupBy(key).agg(
        *[F.max(name).alias(name) for name in combined_df.columns[1:]]
    )


def _filter_changed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(
        " OR ".join(f"old_{name} IS DISTINCT FROM new_{name}" for name in columns)
    )


def _enrichment_struct(prefix: str) -> Column:
    attributes = [F.col(f"{prefix}_{name}").alias(name) for name in PRODUCT_ATTRIBUTES]
    return_totals = [
        coalesce_zero(f"{prefix}_{name}").alias(name) for name in RETURN_TOTALS
    ]
    return F.struct(*attributes, *return_totals)
