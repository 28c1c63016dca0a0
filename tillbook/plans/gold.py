"""Gold layer: the sales fact table and the monthly channel metrics derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.feeds import PRODUCTS, RETURNS, SALES, TARGETS
from tillbook.plans.fact import SALE_MEASURES, build_fact, line_measures
from tillbook.plans.options import DEFAULT_OPTIONS, Options
from tillbook.plans.performance import (
    compute_channel_performance,
    sort_for_report,
    require_nonzero_divisors,
)
from tillbook.session import materialize
from tillbook.sources.warehouse import PartitionSpec, Warehouse

FACT_TABLE = "gold.fact_sales"
PERFORMANCE_TABLE = "gold.monthly_channel_performance"
BY_ORDER_MONTH = PartitionSpec("month", SALE_MEASURES["month"])
FACT_BY_MONTH = BY_ORDER_MONTH._replace(derive=line_measures)


def build_fact_from_silver(warehouse: Warehouse) -> DataFrame:
    """Build the fact rows from the stored silver tables."""
    return build_fact(
        *[warehouse.read(feed.silver_table) for feed in (SALES, PRODUCTS, RETURNS)]
    )


def write_fact(
    warehouse: Warehouse, options: Options = DEFAULT_OPTIONS, label: str | None = None
) -> None:
    """Overwrite the fact table from the stored silver tables."""
    partition_spec = FACT_BY_MONTH if options.by_month else None
    warehouse.replace(
        FACT_TABLE, build_fact_from_silver(warehouse), partition_spec, label
    )


def write_performance(
    warehouse: Warehouse,
    fact: DataFrame,
    options: Options = DEFAULT_OPTIONS,
    label: str | None = None,
) -> None:
    """Overwrite the monthly channel metrics using ``fact`` and the stored targets."""
    is_stored_fact = warehouse.exists(FACT_TABLE) and fact.sameSemantics(
        warehouse.read(FACT_TABLE)
    )
    metrics = compute_channel_performance(
        fact, warehouse.read(TARGETS.silver_table), is_stored_fact
    )
    if options.strict:
        require_nonzero_divisors(metrics := materialize(metrics))
    warehouse.replace(PERFORMANCE_TABLE, metrics, label=label)


def build_gold(warehouse: Warehouse, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Overwrite both gold tables and return the stored metrics in report order.

    The metrics are computed from the stored fact table, so its joins run only once.
    """
    write_fact(warehouse, options)
    write_performance(warehouse, warehouse.read(FACT_TABLE), options)
    return sort_for_report(warehouse.read(PERFORMANCE_TABLE))
