"""Test that each model beats a simple baseline on holdout data and handles edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.made_up_feeds import frame, create_raw_df, make_row
from tillbook.feeds import CATEGORIES, PRODUCTS, RETURNS, SALES
from tillbook.incremental.fact_updates import build_fact_from_raw
from tillbook.models import jobs
from tillbook.models.demand import forecast_revenue
from tillbook.models.master_data import estimate_costs, suggest_categories
from tillbook.models.recommendations import recommend
from tillbook.models.return_risk import score_return_risk
from tillbook.models.segmentation import cluster_customers
from tillbook.plans.cleaning import clean_master_data
from tillbook.plans.tables import RetailTables
from tillbook.session import materialize

JULY = date(2025, 7, 1)
OCTOBER = date(2025, 10, 1)
CHANNEL_RATES_SQL = """
SELECT channel, avg(sign(returned_qty)) FROM fact_sales WHERE month < '2025-07-01' GROUP BY channel
"""
PURCHASES_SQL = """
SELECT DISTINCT customer_id, product_id, order_date < DATE '2025-10-01'
FROM silver_sales
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
"""


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def held_out(products_df, column, model):
    """Mask ``column`` for about a quarter of the products and return the predictions for them."""
    is_holdout = F.pmod(F.xxhash64("product_id"), F.lit(4)) == 0
    labels_df = products_df.where(is_holdout).select(
        "product_id", F.col(column).alias("truth")
    )
    masked_df = products_df.withColumn(column, F.when(~is_holdout, F.col(column)))
    return model(masked_df).join(labels_df, "product_id").collect()


def test_return_risk_beats_channel_rate_baseline(spark, medium_sample):
    scored_pdf = jobs.return_risk_model(spark, medium_sample).toPandas()
    baseline = scored_pdf.channel.map(
        dict(fetch_sql_rows(CHANNEL_RATES_SQL, medium_sample))
    ).fillna(0)
    auc_threshold = area_under_curve(baseline, scored_pdf.returned) + 0.02
    assert (
        area_under_curve(scored_pdf.return_probability, scored_pdf.returned)
        > auc_threshold
    )
    assert scored_pdf.return_probability.mean() == pytest.approx(
        baseline.mean(), rel=0.2
    )


def test_return_risk_has_no_label_leakage(spark, odd_sample):
    fact_df = materialize(RetailTables(spark, odd_sample).fact())
    is_holdout = F.col("order_date") >= JULY
    altered_df = fact_df.withColumn(
        "returned_qty", F.when(is_holdout, 1).otherwise(F.col("returned_qty"))
    )
    scores, altered_scores = (
        sorted(row.return_probability for row in score_return_risk(df, JULY).collect())
        for df in (fact_df, altered_df)
    )
    assert len(scores) == fact_df.where(is_holdout).count()
    assert 0 <= scores[0] <= scores[-1] <= 1
    assert scores == pytest.approx(altered_scores, abs=1e-4)


def test_return_risk_is_zero_without_returns(spark):
    sales_df = create_raw_df(
        spark,
        SALES,
        [make_row(SALES), make_row(SALES, order_date="2025-08-01", channel=None)],
    )
    fact_df = build_fact_from_raw(
        sales_df, create_raw_df(spark, PRODUCTS, []), create_raw_df(spark, RETURNS, [])
    )
    assert score_return_risk(fact_df, JULY).first().return_probability == pytest.approx(
        0, abs=0.01
    )


def test_forecast_beats_monthly_average_without_data_leakage(spark, medium_sample):
    fact_df = materialize(
        RetailTables(spark, medium_sample).fact(products=False, returns=False)
    )
    forecast_df, train_only_forecast_df = (
        forecast_revenue(df, date(2023, 1, 1), OCTOBER)
        for df in (fact_df, fact_df.where(F.col("month") < OCTOBER))
    )
    error_exprs = [
        f"sum(abs(actual_revenue - {name}_revenue))"
        for name in ("forecast", "baseline")
    ]
    forecast_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert forecast_error < baseline_error / 2
    assert_same_rows(
        forecast_df.drop("actual_revenue"),
        train_only_forecast_df.drop("actual_revenue"),
    )


def test_forecast_uses_first_month_and_tracks_steep_growth(spark):
    def forecast_october(first_month_revenue):
        sales = [
            (date(2023 + n // 12, n % 12 + 1, 1), "web", 3 ** (n / 12))
            for n in range(1, 33)
        ]
        schema = "month date, channel string, sales_net_revenue double"
        fact_df = frame(
            spark, schema, [(date(2023, 1, 1), "web", first_month_revenue), *sales]
        )
        return (
            forecast_revenue(fact_df, date(2023, 1, 1), OCTOBER, months=1)
            .first()
            .forecast_revenue
        )

    assert (
        forecast_october(2.0)
        < forecast_october(1.0)
        == pytest.approx(3 ** (33 / 12), rel=0.05)
    )


def test_recommendations_are_independent_of_basket_split_threshold(spark):
    histories = [
        range(5000),
        range(300),
        range(280),
        *[range(n, 400, 40) for n in range(30)],
    ]
    rows = [
        (f"C{n}", f"P{item}", JULY)
        for n, items in enumerate(histories)
        for item in items
    ]
    sales_df = frame(
        spark, "customer_id string, product_id string, order_date date", rows
    )
    products_df = sales_df.selectExpr("product_id", "true AS active_flag").distinct()
    split_df, unsplit_df = (
        recommend(sales_df, products_df, OCTOBER, small_basket=size)
        for size in (4, 10_000)
    )
    assert_same_rows(split_df, unsplit_df)


def test_forecast_is_finite_for_short_edge_case_history(spark, odd_sample):
    fact_df = RetailTables(spark, odd_sample).fact(products=False, returns=False)
    forecasts = forecast_revenue(
        fact_df, date(2023, 1, 1), OCTOBER, min_months=3
    ).collect()
    assert forecasts and all(row.channel is not None for row in forecasts)
    assert all(0 <= row.forecast_revenue < math.inf for row in forecasts)


def test_cost_estimates_halve_error_of_global_cost_ratio(spark, medium_sample):
    predictions = held_out(
        RetailTables(spark, medium_sample).products,
        "standard_unit_cost",
        estimate_costs,
    )
    labelled = [
        (p.truth, p.estimated_cost, p.list_price)
        for p in predictions
        if p.truth and p.truth > 0
    ]
    actual, estimate, price = np.array(labelled, dtype=float).T
    baseline = price * actual.sum() / price.sum()
    assert abs(estimate - actual).mean() < abs(baseline - actual).mean() / 2


def test_predicts_categories_from_product_names(spark, medium_sample):
    predictions = held_out(
        RetailTables(spark, medium_sample).products,
        "product_category",
        suggest_categories,
    )
    is_correct = [
        p.suggested_category == p.truth
        for p in predictions
        if p.truth in CATEGORIES.values()
    ]
    assert np.mean(is_correct) >= 0.8


def test_edge_case_products_get_cost_and_category(spark, odd_sample):
    costs = jobs.missing_cost_estimates(spark, odd_sample).collect()
    assert costs and all(0 < product.estimated_cost < math.inf for product in costs)
    products = jobs.product_category_suggestions(spark, odd_sample).collect()
    labels = {product.product_category for product in products if product.labelled}
    assert products and {product.suggested_category for product in products} <= labels


@pytest.mark.parametrize(
    ("category", "suggestion"), [("Garden", None), ("home", "Home")]
)
def test_master_data_models_handle_minimal_training_data(spark, category, suggestion):
    product_row = make_row(
        PRODUCTS, product_name="", product_category=category, standard_unit_cost="0"
    )
    products_df = clean_master_data(
        create_raw_df(spark, PRODUCTS, [product_row]), PRODUCTS
    )
    assert estimate_costs(products_df).first().estimated_cost is None
    assert suggest_categories(products_df).first().suggested_category == suggestion


def test_clusters_are_compact_and_converged(spark, medium_sample):
    customers_pdf = jobs.customer_clusters(spark, medium_sample).toPandas()
    revenue = customers_pdf.net_revenue.astype(float).clip(lower=0)
    features = np.c_[
        customers_pdf.recency_days.clip(upper=1095),
        np.log1p(customers_pdf.orders),
        np.log1p(revenue),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = customers_pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [features[cluster_ids == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == cluster_ids).mean() >= 0.95
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_identical_customers_share_a_cluster(spark):
    customers_df = spark.range(9).selectExpr(
        "7 AS recency_days", "0 AS orders", "-5.0 AS net_revenue"
    )
    assert (
        cluster_customers(customers_df).groupBy("cluster_id").count().first()["count"]
        == 9
    )


@pytest.mark.parametrize("sample", ["odd_sample", "medium_sample"])
def test_recommendations_are_unpurchased_active_products_and_beat_bestsellers(
    spark, request, sample
):
    data_dir = request.getfixturevalue(sample)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, is_train in fetch_sql_rows(PURCHASES_SQL, data_dir):
        (train_purchases if is_train else holdout_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    active_flags = dict(
        fetch_sql_rows("SELECT product_id, active_flag FROM silver_products", data_dir)
    )
    bestsellers = sorted(
        filter(active_flags.get, buyer_counts),
        key=lambda item: (-buyer_counts[item], item),
    )

    recommendations = defaultdict(dict)
    for customer, rank, product in jobs.product_recommendations(
        spark, data_dir
    ).collect():
        recommendations[customer][rank] = product
    assert recommendations.keys() <= train_purchases.keys()
    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        candidates = [product for product in bestsellers if product not in products]
        recommended = set(recommendations[customer].values())
        assert recommended <= set(candidates) and len(recommended) == len(
            candidates[:5]
        )
        assert sorted(recommendations[customer]) == list(range(1, len(recommended) + 1))
        hits += len(recommended & holdout_purchases[customer])
        baseline_hits += len(holdout_purchases[customer].intersection(candidates[:5]))
    assert sample == "odd_sample" or hits > baseline_hits
