"""The order-line fact table: revenue, returns and cost for each sale.

Monetary amounts are kept as decimals and never rounded. Currencies are not converted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import LAYOUT_COLUMN, SALES
from tillbook.functions.arithmetic import coalesce_zero
from tillbook.operators.joins import lookup, shuffle_if_large, union_by_name
from tillbook.operators.routing import (
    RoutedRows,
    is_large,
    skewed_lookup,
    make_skewed_router,
    sparse_lookup,
    split_by_keys,
)
from tillbook.plans.cleaning import LINE_KEY

PRODUCT_ATTRIBUTES = ("product_category", "standard_unit_cost")
RETURN_TOTALS = ("returned_qty", "refund_amount")
ENRICHMENT_COLUMNS = (*PRODUCT_ATTRIBUTES, *RETURN_TOTALS)
DERIVED_COLUMNS = (
    *ENRICHMENT_COLUMNS,
    "gross_revenue",
    "discount_amount",
    "sales_net_revenue",
    "net_revenue",
    "net_units",
    "cogs",
    "gross_profit",
    "month",
)
FACT_COLUMNS = (*SALES.columns, *DERIVED_COLUMNS)
# Sample one in N lines to detect hot product and customer keys. Does not affect results.
SAMPLING_MODULUS = 8

SALE_MEASURES = {
    "gross_revenue": "units * unit_price",
    "discount_amount": "gross_revenue * discount_pct",
    "sales_net_revenue": "gross_revenue - discount_amount",
    "month": "trunc(order_date, 'month')",
}
# A refund is attributed to the month of its order, regardless of when it is paid.
NET_MEASURES = {
    "net_revenue": "sales_net_revenue - refund_amount",
    "net_units": "units - returned_qty",
}
# Returned units are excluded from COGS. An unknown cost makes both measures null, not zero.
PROFIT_MEASURES = {
    "cogs": "net_units * standard_unit_cost",
    "gross_profit": "CAST(net_revenue - cogs AS DECIMAL(38, 8))",
}
MEASURES = SALE_MEASURES | NET_MEASURES | PROFIT_MEASURES


def aggregate_returns_by_line(returns: DataFrame) -> DataFrame:
    """Sum returned units and refunds per line, so that the join to sales cannot fan out."""
    return returns.groupBy(*LINE_KEY).agg(
        F.sum("return_qty").alias("returned_qty"),
        F.sum("refund_amount").alias("refund_amount"),
    )


def sample_lines(sales: DataFrame) -> DataFrame:
    """Sample sales by line id hash, a filter that Spark pushes down below parsing and joins."""
    return sales.filter(F.xxhash64(*LINE_KEY) % SAMPLING_MODULUS == 0)


def with_product(
    sales: DataFrame, products: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Add category and unit cost. Sales with an unknown product are kept, with nulls.

    Passing a ``sample`` of the sales avoids a full scan to detect hot product keys.
    """
    attributes = products.select("product_id", *PRODUCT_ATTRIBUTES)
    return skewed_lookup(
        sales, attributes, "product_id", sales if sample is None else sample
    )


def with_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Add return totals, defaulting to zero. Rows that share a line id each get the full totals."""
    return _fill_missing_return_totals(
        sparse_lookup(sales, aggregate_returns_by_line(returns), LINE_KEY)
    )


def _fill_missing_return_totals(lines: DataFrame) -> DataFrame:
    return lines.withColumns({name: coalesce_zero(name) for name in RETURN_TOTALS})


def enrich_sales(
    sales: DataFrame, products: DataFrame | None, returns: DataFrame | None
) -> DataFrame:
    """Add return totals and product attributes, skipping any feed that is ``None``."""
    lines = sales if returns is None else with_returns(sales, returns)
    return (
        lines
        if products is None
        else with_product(lines, products, sample_lines(sales))
    )


def _with_measures(lines: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Add or recompute measures. Each may reference the ones before it."""
    measure_exprs = [f"{formula} AS {name}" for name, formula in measures.items()]
    return lines.drop(*measures).selectExpr("*", *measure_exprs)


def with_sale_measures(lines: DataFrame) -> DataFrame:
    """Add the revenue before and after discount, and the order month."""
    return _with_measures(lines, SALE_MEASURES)


def line_measures(lines: DataFrame) -> DataFrame:
    """Compute all measures for sales already enriched with product attributes and return totals.

    Fact columns come first, followed by lineage and extra sales columns.
    """
    fact = _with_measures(lines, MEASURES)
    return fact.selectExpr(*FACT_COLUMNS, f"* EXCEPT ({', '.join(FACT_COLUMNS)})")


def rename_conflicting_columns(sales: DataFrame) -> DataFrame:
    """Rename columns that collide with derived ones to ``sent_<name>``; drop the layout column."""
    return sales.drop(LAYOUT_COLUMN).withColumnsRenamed(
        {name: f"sent_{name}" for name in DERIVED_COLUMNS}
    )


def build_fact(
    sales: DataFrame, products: DataFrame | None, returns: DataFrame | None
) -> DataFrame:
    """Build one fact row per silver sales row.

    If ``products`` or ``returns`` is ``None``, the columns that depend on that feed are omitted.
    """
    lines = enrich_sales(rename_conflicting_columns(sales), products, returns)
    if returns is None:
        return with_sale_measures(lines)
    return (
        _with_measures(lines, SALE_MEASURES | NET_MEASURES)
        if products is None
        else line_measures(lines)
    )


def build_routed_fact(
    sales: DataFrame, products: DataFrame, returns: DataFrame
) -> RoutedRows:
    """Like :func:`build_fact`, for stored tables. Unreturned hot-product sales skip the shuffle."""
    if not is_large(sales):
        return RoutedRows(build_fact(sales, products, returns))
    return_candidates, unreturned_sales = split_by_keys(
        rename_conflicting_columns(sales), returns, LINE_KEY
    )
    with_return_totals = lookup(
        return_candidates,
        aggregate_returns_by_line(shuffle_if_large(returns)),
        LINE_KEY,
    )
    attributes = products.select("product_id", *PRODUCT_ATTRIBUTES)
    add_product = make_skewed_router(attributes, "product_id", sample_lines(sales))
    cold_rows, hot_rows = add_product(
        union_by_name([with_return_totals.limit(0), unreturned_sales])
    )
    shuffled_rows = union_by_name([cold_rows, add_product(with_return_totals).rows])
    return RoutedRows(
        *(
            line_measures(_fill_missing_return_totals(lines))
            for lines in (shuffled_rows, hot_rows)
        )
    )
