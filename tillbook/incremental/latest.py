"""Last-write-wins (SCD Type 1) tables. Silver, by contrast, keeps or drops all versions of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import CUSTOMERS, DELIVERED_AT, SALES
from tillbook.incremental.upserts import upsert
from tillbook.plans.cleaning import LINE_KEY, standardize_feed, valid_rows
from tillbook.plans.gold import BY_ORDER_MONTH
from tillbook.sources.warehouse import PartitionSpec, Warehouse

ORDER_LINES_TABLE = "current.order_lines"
CUSTOMERS_TABLE = "current.customers"
BY_FIRST_YEAR = PartitionSpec("first_year", "year(first_delivered_at)")

# Versions of an order line are compared on these columns, in order, and the maximum is kept.
LINE_PRECEDENCE = (
    DELIVERED_AT,
    "units",
    "unit_price",
    "discount_pct",
    "order_date",
    "order_id",
    "customer_id",
    "product_id",
    "channel",
    "currency",
)
CUSTOMER_ATTRIBUTES = tuple(name for name in CUSTOMERS.columns if name != CUSTOMERS.key)


def merge_order_lines(warehouse: Warehouse, raw_sales: DataFrame) -> None:
    """Upsert a sales delivery, keeping one row per order line."""
    source_df = valid_rows(
        raw_sales.select(*SALES.columns, DELIVERED_AT), SALES
    ).dropna(subset=LINE_KEY)
    upsert(
        warehouse,
        ORDER_LINES_TABLE,
        LINE_KEY,
        source_df,
        _latest_line_agg(),
        BY_ORDER_MONTH,
    )


def _latest_line_agg() -> Column:
    latest_record = F.max(F.struct(*LINE_PRECEDENCE, *LINE_KEY))
    return F.struct(
        *[latest_record[name].alias(name) for name in (*SALES.columns, DELIVERED_AT)]
    )


def merge_customers(warehouse: Warehouse, raw_customers: DataFrame) -> None:
    """Upsert a customer delivery, keeping one row per customer.

    If a customer's latest delivery has conflicting records, the attributes are set to null and the
    row is flagged ``conflicted`` until a later delivery resolves the conflict.
    """
    source_df = standardize_feed(
        raw_customers.dropna(subset=CUSTOMERS.key), CUSTOMERS
    ).selectExpr(
        *CUSTOMERS.columns,
        "false AS conflicted",
        f"{DELIVERED_AT} AS first_delivered_at",
        f"{DELIVERED_AT} AS last_delivered_at",
    )
    upsert(
        warehouse,
        CUSTOMERS_TABLE,
        [CUSTOMERS.key],
        source_df,
        _latest_customer_agg(),
        BY_FIRST_YEAR,
    )


def _latest_customer_agg() -> Column:
    """Aggregate to the latest delivery, flagging a conflict if its min and max records differ."""
    record = F.struct("conflicted", *CUSTOMER_ATTRIBUTES).alias("record")
    latest_first = F.expr("TIMESTAMP_NTZ '1970-01-01' - last_delivered_at")
    min_record = F.min(F.struct(latest_first, record))["record"]
    max_record = F.max(F.struct("last_delivered_at", record))["record"]
    has_conflict = max_record["conflicted"] | (min_record != max_record)
    return F.struct(
        CUSTOMERS.key,
        *[
            F.when(~has_conflict, min_record[name]).alias(name)
            for name in CUSTOMER_ATTRIBUTES
        ],
        has_conflict.alias("conflicted"),
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.max("last_delivered_at").alias("last_delivered_at"),
    )
