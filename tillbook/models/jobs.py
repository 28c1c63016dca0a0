"""Jobs that fit and apply models on a warehouse or a folder of feed extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.demand import fit_discount_effects, forecast_revenue
from tillbook.models.master_data import estimate_costs, suggest_categories
from tillbook.models.recommendations import recommend
from tillbook.models.return_risk import score_return_risk
from tillbook.models.segmentation import cluster_customers
from tillbook.plans.tables import RetailTables
from tillbook.reports.customers import compute_rfm_metrics
from tillbook.reports.jobs import SCORING_DATE


def return_risk_model(
    spark: SparkSession, data_dir: str, trained_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Train on order lines before the cutoff date and predict return probability for the rest."""
    return score_return_risk(RetailTables(spark, data_dir).fact(), trained_before)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    history_from: date = date(2023, 1, 1),
    forecast_from: date = date(2025, 10, 1),
) -> DataFrame:
    """Forecast three months of revenue per channel, alongside a flat baseline and actuals."""
    fact = RetailTables(spark, data_dir).fact(products=False, returns=False)
    return forecast_revenue(fact, history_from, forecast_from)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on units per order line, by category and channel."""
    return fit_discount_effects(RetailTables(spark, data_dir).fact(returns=False))


def missing_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a unit cost for every priced product, for imputing missing costs."""
    return estimate_costs(RetailTables(spark, data_dir).products)


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a standard category for every named product, training on labelled product names."""
    return suggest_categories(RetailTables(spark, data_dir).products)


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value (RFM)."""
    return cluster_customers(
        compute_rfm_metrics(RetailTables(spark, data_dir).fact(products=False), as_of)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, trained_before: date = date(2025, 10, 1)
) -> DataFrame:
    """Recommend the top five active products for each customer."""
    tables = RetailTables(spark, data_dir)
    return recommend(tables.sales_with_repeats, tables.products, trained_before)
