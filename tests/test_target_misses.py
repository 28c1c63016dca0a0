"""Tests that a missed target is attributed to the slice set up to underperform."""

from datetime import date

import pytest

from tests.comparison import fetch_sql_rows
from tests.made_up_feeds import make_row, write_extracts
from tillbook.feeds import CUSTOMERS, PRODUCTS, SALES, TARGETS
from tillbook.reports.jobs import target_miss_explanation

TARGET_MISSES_SQL = """
SELECT month, channel, revenue_target - net_revenue AS gap
FROM $job(ytd_target_attainment)
WHERE gap > 0
"""


def test_miss_is_attributed_to_region_with_no_sales(spark, tmp_path):
    regions = ("west", "nord")
    categories = ("home", "office")
    customers_by_month = {"2025-01": regions, "2025-02": regions, "2025-03": ("west",)}
    feeds = {
        SALES: [
            make_row(
                SALES,
                order_date=f"{month}-05",
                customer_id=customer_id,
                product_id=product_id,
            )
            for month, customer_ids in customers_by_month.items()
            for customer_id in customer_ids
            for product_id in categories
        ],
        CUSTOMERS: [
            make_row(CUSTOMERS, customer_id=name, region=name) for name in regions
        ],
        PRODUCTS: [
            make_row(PRODUCTS, product_id=name, product_category=name)
            for name in categories
        ],
        TARGETS: [
            make_row(TARGETS, target_month=month, revenue_target="80")
            for month in customers_by_month
        ],
    }
    (cause,) = target_miss_explanation(spark, write_extracts(tmp_path, feeds)).collect()
    assert (cause.month, cause.gap) == (date(2025, 3, 1), 40)
    assert (cause.dimension, cause.slice) == ("region", "Nord")
    assert cause.share_of_gap == pytest.approx(0.8)


@pytest.mark.parametrize("sample", ["odd_sample", "small_sample"])
def test_explanations_cover_exactly_the_missed_targets(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    causes = target_miss_explanation(spark, data_dir).collect()
    explained_misses = {(cause.month, cause.channel, cause.gap) for cause in causes}
    assert explained_misses == set(fetch_sql_rows(TARGET_MISSES_SQL, data_dir))
    assert all(cause.slice_rank <= 3 and cause.shortfall > 0 for cause in causes)
