"""Entry points for running reports against a warehouse or a directory of feed extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds import CUSTOMERS, RETURNS, SALES, TARGETS
from tillbook.operators.itemsets import Baskets
from tillbook.plans.tables import RetailTables, overwrite_table
from tillbook.reports import (
    attainment,
    baskets,
    breakdowns,
    currencies,
    customers,
    estimates,
    products,
    refund_timing,
    target_misses,
    trends,
)
from tillbook.sources.extracts import read_exchange_rates

SCORING_DATE = date(2026, 1, 1)


def monthly_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, margin, orders and returns by month and product category."""
    return breakdowns.aggregate_by_category(RetailTables(spark, data_dir).fact())


def segment_region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, margin, orders and returns by year, customer segment and region."""
    tables = RetailTables(spark, data_dir, store_sales=True)
    return breakdowns.aggregate_by_segment_and_region(tables.fact(), tables.customers)


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, margin, orders, returns and losses by channel and discount band."""
    return breakdowns.aggregate_by_discount_band(RetailTables(spark, data_dir).fact())


def performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by month, quarter, year and overall, with exact order counts per level."""
    return breakdowns.rollup_by_period_and_channel(RetailTables(spark, data_dir).fact())


def revenue_in_one_currency(
    spark: SparkSession, data_dir: str, rates_dir: str | None = None
) -> DataFrame:
    """Report monthly channel metrics in euros, using the exchange rate on each order date."""
    tables = RetailTables(spark, data_dir)
    rates = read_exchange_rates(spark, rates_dir or data_dir)
    return currencies.performance_in_euros(tables.fact(), tables.targets, rates)


def order_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per order to ``gold.fact_orders``."""
    tables = RetailTables(spark, data_dir, store_sales=True)
    orders = breakdowns.aggregate_by_order(
        tables.fact(), tables.fact(products=False, returns=False)
    )
    return overwrite_table(spark, warehouse_dir, "gold.fact_orders", orders)


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's monthly revenue, growth, trailing 12-month revenue and share."""
    return trends.get_growth_by_channel(
        RetailTables(spark, data_dir).fact(products=False)
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-on-year sales change by driver."""
    return trends.build_year_on_year_bridge(
        RetailTables(spark, data_dir).fact(returns=False)
    )


def margin_mix_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each channel's year-on-year gross margin change into category mix and rate."""
    return trends.build_margin_bridge(RetailTables(spark, data_dir).fact())


def performance_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving sales and returns changed each month after its close."""
    tables = RetailTables(spark, data_dir)
    return refund_timing.get_revenue_restatement(tables.raw(SALES), tables.raw(RETURNS))


def revenue_by_booking_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue with refunds attributed by order month and by return month."""
    tables = RetailTables(spark, data_dir)
    monthly_returns = refund_timing.aggregate_by_order_and_return_month(
        *tables.returns_with_sales()
    )
    return refund_timing.get_booked_revenue(tables.sales, monthly_returns)


def return_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative returns by age, so that recent and older order months are comparable."""
    tables = RetailTables(spark, data_dir)
    monthly_returns = refund_timing.aggregate_by_order_and_return_month(
        *tables.returns_with_sales()
    )
    return refund_timing.get_returns_by_age(tables.sales, monthly_returns)


def ytd_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's year-to-date revenue with its year-to-date target."""
    tables = RetailTables(spark, data_dir)
    plan = attainment.build_revenue_plan(tables.raw(TARGETS))
    return attainment.year_to_date_attainment(tables.fact(products=False), plan)


def daily_target_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily pacing against its monthly target."""
    tables = RetailTables(spark, data_dir)
    plan = attainment.build_revenue_plan(tables.raw(TARGETS))
    return attainment.daily_revenue_pacing(tables.fact(products=False), plan)


def target_miss_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each missed monthly target to categories, regions, segments or discount bands."""
    tables = RetailTables(spark, data_dir)
    plan = attainment.build_revenue_plan(tables.raw(TARGETS))
    return target_misses.explain_target_misses(tables.fact(), tables.customers, plan)


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, profit, returns and price realisation for every product."""
    tables = RetailTables(spark, data_dir)
    return products.build_scorecard(tables.fact(), tables.products)


def return_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returns and refund amounts by product category and return reason."""
    tables = RetailTables(spark, data_dir)
    return products.aggregate_returns_by_reason(
        *tables.returns_with_sales(), tables.products
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(
        RetailTables(spark, data_dir).fact(products=False)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month and channel."""
    return products.rank_best_sellers(RetailTables(spark, data_dir).fact())


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return baskets.build_order_baskets(RetailTables(spark, data_dir).sales_with_repeats)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-purchased product pairs with their confidence and lift."""
    return baskets.compute_pair_affinity(_load_baskets(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return baskets.find_bundles(_load_baskets(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products connected by co-purchases."""
    return baskets.find_affinity_groups(_load_baskets(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and revenue for each signup cohort."""
    tables = RetailTables(spark, data_dir)
    return customers.cohort_retention(tables.fact(products=False), tables.customers)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer with orders."""
    fact = RetailTables(spark, data_dir).fact(products=False)
    return customers.rfm_scores(customers.compute_rfm_metrics(fact, as_of))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's distinct customers and orders over a rolling 28-day window."""
    return customers.rolling_activity(RetailTables(spark, data_dir).sales_with_repeats)


def customer_account_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts that belong to one person by shared email addresses and loyalty cards."""
    return customers.link_accounts(RetailTables(spark, data_dir).raw(CUSTOMERS))


def approx_order_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches to ``gold.order_sketches`` and estimate distinct counts from them."""
    sketches = estimates.build_monthly_sketches(RetailTables(spark, data_dir).sales)
    stored_sketches = overwrite_table(
        spark, warehouse_dir, "gold.order_sketches", sketches
    )
    return estimates.estimate_distinct_counts(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles for each month and channel."""
    return estimates.estimate_order_value_percentiles(
        RetailTables(spark, data_dir).fact(products=False)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of a channel's order lines."""
    return estimates.estimate_frequent_products(RetailTables(spark, data_dir).sales)


def audit_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted audit sample of 25 orders per month and channel."""
    return estimates.sample_orders(RetailTables(spark, data_dir).fact(products=False))
