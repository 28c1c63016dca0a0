"""Point-in-time margins using the product history's cost as of each order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import sum_if, sum_columns
from tillbook.functions.periods import truncate_to_month
from tillbook.operators.joins import lookup, union_by_name
from tillbook.plans.performance import MONTH_AND_CHANNEL, gross_margin
from tillbook.session import materialize


def compute_historic_margins(
    fact_df: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Compute margins by month and channel at order-date cost, alongside the reported margins.

    Sales that predate a product's first version use that version's cost.
    """
    product_history = materialize(product_history)
    as_of_cogs = F.col("net_units") * F.col("cost_of_the_day")
    cogs = F.coalesce("steady_cogs", as_of_cogs.cast("decimal(29,2)"))
    profit = F.sum(F.col("net_revenue") - cogs).cast("decimal(38,8)")
    revenue = F.sum(F.when(cogs.isNotNull(), F.col("net_revenue")))
    reported_margin = gross_margin(F.sum("reported_profit"), F.sum("reported_revenue"))
    return (
        _join_cost_as_of(
            _preaggregate_for_costing(fact_df, product_history), product_history
        )
        .withColumn("month", truncate_to_month("day"))
        .groupBy(*MONTH_AND_CHANNEL)
        .agg(
            *sum_columns("lines"),
            sum_if(cogs.isNotNull(), "lines").alias("lines_with_cost"),
            revenue.alias("revenue_with_known_cost"),
            profit.alias("gross_profit"),
            gross_margin(profit, revenue).alias("gross_margin"),
            reported_margin.alias("reported_gross_margin"),
        )
    )


def _preaggregate_for_costing(
    fact_df: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Pre-aggregate fact rows to the coarsest grain that supports the cost lookup.

    Most products have a constant cost, so they are costed and aggregated by month immediately.
    Only products whose cost varies stay at product and day grain.
    """
    cost = F.struct("standard_unit_cost")
    product_costs = product_history.groupBy("product_id").agg(
        F.min("standard_unit_cost").alias("cost"),
        (F.min(cost) != F.max(cost)).alias("varies"),
    )
    cost_varies = F.col("varies")
    constant_cost = F.when(~cost_varies, F.col("cost"))
    has_reported_cost = F.col("standard_unit_cost").isNotNull()
    return (
        lookup(fact_df, product_costs, ["product_id"])
        .groupBy(
            "channel",
            F.when(cost_varies, F.col("product_id")).alias("product_id"),
            F.when(cost_varies, F.col("order_date"))
            .otherwise(F.col("month"))
            .alias("day"),
            constant_cost.isNotNull().alias("costed"),
        )
        .agg(
            F.count("*").alias("lines"),
            *sum_columns("net_revenue", "net_units"),
            F.sum(F.col("net_units") * constant_cost)
            .cast("decimal(29,2)")
            .alias("steady_cogs"),
            F.sum("gross_profit").alias("reported_profit"),
            F.sum(F.when(has_reported_cost, F.col("net_revenue"))).alias(
                "reported_revenue"
            ),
        )
    )


def _join_cost_as_of(daily_totals: DataFrame, product_history: DataFrame) -> DataFrame:
    """Perform an as-of join by unioning daily totals with cost changes and forward-filling costs.

    Each product's window has at most one sales row per day and channel, regardless of volume.
    """
    effective_date = F.when(F.col("version_no") > 1, F.to_date("valid_from"))
    cost_changes = product_history.groupBy(
        "product_id", effective_date.alias("day")
    ).agg(
        F.max("version_no").alias("version_no"),
        F.struct(F.max_by("standard_unit_cost", "version_no").alias("amount")).alias(
            "cost"
        ),
    )
    product_window = (
        Window.partitionBy("product_id")
        .orderBy(F.asc_nulls_first("day"), F.asc_nulls_last("version_no"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_cost = F.last("cost", ignorenulls=True).over(product_window)["amount"]
    events_df = union_by_name([daily_totals, cost_changes]).withColumn(
        "cost_of_the_day", as_of_cost
    )
    return events_df.filter("version_no IS NULL")
