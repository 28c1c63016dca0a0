"""Reports on when sales and refunds are recorded, as opposed to their fact table order month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.feeds import DELIVERED_AT, LINEAGE_COLUMNS, RETURNS
from tillbook.functions.arithmetic import (
    exact_difference,
    coalesce_zero,
    ratio,
    sum_if,
    sum_columns,
)
from tillbook.functions.periods import month_index, truncate_to_month
from tillbook.operators.duplicates import deduplicate
from tillbook.operators.joins import lookup, semi_join, union_by_name
from tillbook.plans.cleaning import LINE_KEY, clean_sales, valid_rows
from tillbook.plans.fact import with_sale_measures
from tillbook.plans.performance import MONTH_AND_CHANNEL
from tillbook.session import materialize

DAYS_OPEN = 5
MAX_AGE_MONTHS = 12


def aggregate_by_order_and_return_month(
    returns: DataFrame, returned_sales: DataFrame
) -> DataFrame:
    """Sum returned units and refunds by order ``month``, ``channel`` and ``return_month``.

    As in the fact table, a return is attributed to every sales row of its order line. Both sides
    are pre-aggregated by month to avoid join fan-out on lines with many sales rows and returns.
    """
    line_returns = returns.groupBy(
        *LINE_KEY, truncate_to_month("return_date").alias("return_month")
    ).agg(*sum_columns("return_qty", "refund_amount"))
    month = truncate_to_month("order_date").alias("month")
    line_counts = returned_sales.groupBy(*LINE_KEY, month, "channel").agg(
        F.count("*").alias("versions")
    )
    refunds = F.sum(F.expr("versions * refund_amount")).cast("decimal(38,2)")
    return (
        lookup(line_counts, line_returns, LINE_KEY, "inner")
        .groupBy(*MONTH_AND_CHANNEL, "return_month")
        .agg(
            F.expr("sum(versions * return_qty) AS returned_qty"),
            refunds.alias("refund_amount"),
        )
    )


def get_booked_revenue(sales: DataFrame, monthly_returns: DataFrame) -> DataFrame:
    """Compute net revenue with refunds attributed by order month and by return month."""
    monthly_sales = (
        with_sale_measures(sales)
        .groupBy(*MONTH_AND_CHANNEL)
        .agg(*sum_columns("sales_net_revenue"))
    )
    unpivot_expr = "stack(2, month, true, return_month, false) AS (month, by_order)"
    refunds = monthly_returns.selectExpr("channel", "refund_amount", unpivot_expr)
    revenue = F.col("sales_net_revenue")
    return (
        union_by_name([monthly_sales, refunds])
        .groupBy(*MONTH_AND_CHANNEL)
        .agg(
            coalesce_zero(F.sum(revenue)).alias("sales_net_revenue"),
            sum_if(F.col("by_order"), "refund_amount").alias("refunds_by_order_month"),
            sum_if(~F.col("by_order"), "refund_amount").alias(
                "refunds_by_return_month"
            ),
        )
        .withColumn("net_revenue", exact_difference(revenue, "refunds_by_order_month"))
        .withColumn(
            "booked_net_revenue", exact_difference(revenue, "refunds_by_return_month")
        )
    )


def get_returns_by_age(sales: DataFrame, monthly_returns: DataFrame) -> DataFrame:
    """Aggregate returns by order month, channel and age in months (0 to 12+)."""
    months_since_order = month_index("return_month") - month_index("month")
    age = F.least(F.greatest(months_since_order, F.lit(0)), F.lit(MAX_AGE_MONTHS))
    grouped_returns = monthly_returns.groupBy(
        *MONTH_AND_CHANNEL, age.alias("age_months")
    )
    returns_by_age = grouped_returns.agg(*sum_columns("returned_qty", "refund_amount"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(MAX_AGE_MONTHS))).alias("age_months")
    age_spine = (
        sales.groupBy(truncate_to_month("order_date").alias("month"), "channel")
        .agg(F.sum("units").alias("units_sold"))
        .select(*MONTH_AND_CHANNEL, ages, "units_sold")
    )
    cumulative_window = Window.partitionBy(*MONTH_AND_CHANNEL).orderBy("age_months")
    return (
        lookup(
            age_spine,
            returns_by_age,
            [*MONTH_AND_CHANNEL, "age_months"],
            nulls_match=True,
        )
        .withColumns(
            {name: coalesce_zero(name) for name in ("returned_qty", "refund_amount")}
        )
        .withColumn("cumulative_qty", F.sum("returned_qty").over(cumulative_window))
        .withColumn("cumulative_rate", ratio("cumulative_qty", "units_sold"))
    )


def get_revenue_restatement(
    raw_sales: DataFrame, raw_returns: DataFrame, days_open: int = DAYS_OPEN
) -> DataFrame:
    """Compute revenue and orders by month and channel, at close and after late-arriving data.

    A month closes ``days_open`` days after it ends. To avoid rebuilding the fact table for every
    close, each row is tagged with ``known_in``, the earliest month still open when it arrived.
    """
    known_month = truncate_to_month(F.date_sub(F.to_date(DELIVERED_AT), days_open))
    is_on_time = F.col("known_in") <= F.col("month")

    def prepare_sales(raw_df: DataFrame) -> DataFrame:
        return with_sale_measures(clean_sales(raw_df)).withColumn(
            "known_in", known_month
        )

    monthly_sales = (
        prepare_sales(raw_sales)
        .groupBy(*MONTH_AND_CHANNEL, "order_id")
        .agg(
            sum_if(is_on_time, "sales_net_revenue").alias("closed_sales"),
            sum_if(~is_on_time, "sales_net_revenue").alias("late_sales"),
            F.bool_or(is_on_time).alias("closed"),
        )
        .groupBy(*MONTH_AND_CHANNEL)
        .agg(
            *sum_columns("closed_sales", "late_sales"),
            F.expr("count_if(closed AND order_id IS NOT NULL) AS closed_orders"),
            F.count("order_id").alias("orders"),
        )
    )
    returned_sales = (
        prepare_sales(semi_join(raw_sales, raw_returns, LINE_KEY))
        .groupBy(*LINE_KEY, *MONTH_AND_CHANNEL, "known_in")
        .agg(F.count("*").alias("versions"), F.max("units").alias("units"))
    )
    refunds = _get_refunds_by_known_month(
        deduplicate(valid_rows(raw_returns, RETURNS), LINEAGE_COLUMNS).withColumn(
            "known_in", known_month
        ),
        materialize(returned_sales),
    )
    monthly_refunds = refunds.groupBy(*MONTH_AND_CHANNEL).agg(
        sum_if(is_on_time, "refund_amount").alias("closed_refunds"),
        sum_if(~is_on_time, "refund_amount").alias("late_refunds"),
    )

    revenue_at_close = exact_difference("closed_sales", coalesce_zero("closed_refunds"))
    late_adjustment = exact_difference("late_sales", coalesce_zero("late_refunds"))
    return lookup(
        monthly_sales, monthly_refunds, MONTH_AND_CHANNEL, nulls_match=True
    ).select(
        *MONTH_AND_CHANNEL,
        revenue_at_close.alias("closed_net_revenue"),
        "late_sales",
        coalesce_zero("late_refunds").cast("decimal(38,2)").alias("late_refunds"),
        (revenue_at_close + late_adjustment)
        .cast("decimal(38,10)")
        .alias("net_revenue"),
        "closed_orders",
        "orders",
    )


def _get_refunds_by_known_month(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Attribute refunds to each sales row by the month in which they became known for that row.

    A return is known once both it and a sale with enough units have arrived. Both sides are
    pre-aggregated by order line and month, so a skewed key adds only one row per month to the join.
    """
    monthly_units = sales.groupBy(*LINE_KEY, "known_in").agg(
        F.max("units").alias("units")
    )
    units_by_line = monthly_units.groupBy(*LINE_KEY).agg(
        F.expr("collect_list((known_in, units)) AS sold")
    )
    first_match_month = F.expr(
        "array_min(filter(sold, sale -> sale.units >= return_qty)).known_in"
    )
    refunds = (
        lookup(returns, units_by_line, LINE_KEY, "inner")
        .filter(first_match_month.isNotNull())
        .withColumn("accepted_in", F.greatest("known_in", first_match_month))
        .groupBy(*LINE_KEY, "accepted_in")
        .agg(*sum_columns("refund_amount"))
    )
    return lookup(sales, refunds, LINE_KEY, "inner").select(
        *MONTH_AND_CHANNEL,
        F.greatest("known_in", "accepted_in").alias("known_in"),
        F.expr("versions * refund_amount").cast("decimal(38,2)").alias("refund_amount"),
    )
