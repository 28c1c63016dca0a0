"""Revenue trend reports. Windows run over monthly or yearly aggregates, never over order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import (
    coalesce_zero,
    prorate_to_cents,
    ratio,
    sum_if,
    sum_columns,
)
from tillbook.functions.periods import month_index
from tillbook.plans.performance import MONTH_AND_CHANNEL


def get_growth_by_channel(fact: DataFrame) -> DataFrame:
    """Compute month-on-month and year-on-year revenue growth for each channel.

    Window frames span calendar months, not rows, so a month without sales counts as 0 instead of
    being skipped.
    """
    channel_window = Window.partitionBy("channel").orderBy(month_index("month"))

    def sum_revenue(start_offset: int, end_offset: int) -> Column:
        return coalesce_zero(
            F.sum("net_revenue").over(
                channel_window.rangeBetween(start_offset, end_offset)
            )
        )

    def compute_growth(prior_col: str) -> Column:
        return ratio(F.col("net_revenue") - F.col(prior_col), F.abs(prior_col))

    monthly_total = F.sum("net_revenue").over(Window.partitionBy("month"))
    return (
        fact.groupBy(*MONTH_AND_CHANNEL)
        .agg(*sum_columns("net_revenue"))
        .select(
            "*",
            sum_revenue(-1, -1).alias("prior_month_revenue"),
            sum_revenue(-12, -12).alias("prior_year_revenue"),
        )
        .select(
            "*",
            compute_growth("prior_month_revenue").alias("month_growth"),
            compute_growth("prior_year_revenue").alias("year_growth"),
            sum_revenue(-11, 0).alias("trailing_12m_revenue"),
            ratio("net_revenue", monthly_total).alias("revenue_share"),
        )
    )


def _aggregate_with_prior_year(
    fact: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Sum each measure by ``order_year`` and group, with the prior year as ``prior_<name>``."""
    yearly_totals = fact.groupBy(F.year("order_date").alias("year"), *group_cols).agg(
        *[F.sum(column).alias(name) for name, column in measures.items()]
    )
    # Emit each yearly total twice: for its own year, and as the next year's prior-year value.
    stacked_years = F.expr(
        "stack(2, year, false, year + 1, true) AS (order_year, is_prior)"
    )
    is_prior = F.col("is_prior")
    return (
        yearly_totals.select(stacked_years, *group_cols, *measures)
        .groupBy("order_year", *group_cols)
        .agg(
            *[sum_if(is_prior, name).alias(f"prior_{name}") for name in measures],
            *[sum_if(~is_prior, name).alias(name) for name in measures],
        )
    )


def build_year_on_year_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each category's sales change into volume, price, new and lost product effects."""
    product_sales = _aggregate_with_prior_year(
        fact,
        ["product_category", "product_id"],
        {"units": "units", "revenue": "sales_net_revenue"},
    )
    units = F.col("units")
    prior_units = F.col("prior_units")
    is_continuing_product = (units > 0) & (prior_units > 0)
    volume_effect = prorate_to_cents(
        F.col("prior_revenue"), units - prior_units, F.nullif(prior_units, F.lit(0))
    )
    price_effect = F.expr("revenue - prior_revenue - volume").cast("decimal(38,10)")
    year_window = Window.partitionBy("order_year")
    both_years_have_sales = (F.max(units).over(year_window) > 0) & (
        F.max(prior_units).over(year_window) > 0
    )
    return (
        product_sales.withColumn("volume", volume_effect)
        .groupBy("order_year", "product_category")
        .agg(
            *sum_columns("prior_revenue"),
            sum_if(is_continuing_product, "volume").alias("volume_effect"),
            sum_if(is_continuing_product, price_effect).alias("price_effect"),
            sum_if(prior_units == 0, "revenue").alias("new_effect"),
            sum_if(units == 0, -F.col("prior_revenue")).alias("lost_effect"),
            *sum_columns("revenue", "units", "prior_units"),
        )
        .withColumn("comparable", both_years_have_sales)
        .filter("comparable")
        .drop("units", "prior_units", "comparable")
    )


def build_margin_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each channel's year-on-year gross margin change by category.

    ``mix_effect`` is the change in a category's revenue share, weighted by how far its prior margin
    was above or below the channel's. ``rate_effect`` reflects the change in its own margin; new
    categories use the channel's prior margin as the baseline. Across all categories, the two
    effects sum to the channel's change. Only order lines with a cost are included, and only years
    in which those lines had positive revenue.
    """
    category_totals = _aggregate_with_prior_year(
        fact.filter("standard_unit_cost IS NOT NULL"),
        ["channel", "product_category"],
        {"revenue": "net_revenue", "profit": "gross_profit"},
    )
    channel_window = Window.partitionBy("order_year", "channel")
    channel_totals = {
        "prior_total": F.sum("prior_revenue").over(channel_window),
        "total": F.sum("revenue").over(channel_window),
        "prior_total_profit": F.sum("prior_profit").over(channel_window),
    }
    prior_share = ratio("prior_revenue", "prior_total")
    share = ratio("revenue", "total")
    prior_margin = ratio("prior_profit", "prior_revenue")
    prior_channel_margin = ratio("prior_total_profit", "prior_total")
    baseline_margin = F.coalesce(prior_margin, prior_channel_margin)
    contribution_change = ratio("profit", "total") - ratio(
        "prior_profit", "prior_total"
    )
    return (
        category_totals.withColumns(channel_totals)
        .filter("prior_total > 0 AND total > 0")
        .select(
            "order_year",
            "channel",
            "product_category",
            prior_share.alias("prior_share"),
            share.alias("share"),
            prior_margin.alias("prior_margin"),
            ratio("profit", "revenue").alias("margin"),
            ((share - prior_share) * (baseline_margin - prior_channel_margin)).alias(
                "mix_effect"
            ),
            (contribution_change - (share - prior_share) * baseline_margin).alias(
                "rate_effect"
            ),
        )
    )
