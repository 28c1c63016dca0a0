"""Test that approximate aggregates stay within their stated error bounds."""

import math

import pytest

from tests.comparison import assert_same_rows, fetch_sql_rows
from tillbook.reports import estimates, jobs

DISTINCT_COUNTS_SQL = """
SELECT
    period_level, period_start, grouping(channel) = 1, channel,
    count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
FROM (
    SELECT
        unnest(['month', 'quarter', 'year', 'all']) AS period_level,
        unnest([month, date_trunc('quarter', month), date_trunc('year', month), NULL])::DATE
            AS period_start,
        *
    FROM fact_sales
)
GROUP BY period_level, period_start, ROLLUP (channel)
"""
ORDER_VALUES_SQL = """
SELECT month, channel, list(value::DOUBLE ORDER BY value)
FROM (SELECT month, channel, order_id, sum(net_revenue) AS value FROM fact_sales GROUP BY ALL)
WHERE order_id IS NOT NULL
GROUP BY month, channel
"""
PRODUCT_LINES_SQL = """
SELECT channel, product_id, count(*), sum(count(*)) OVER (PARTITION BY channel)
FROM silver_sales
WHERE product_id IS NOT NULL
GROUP BY channel, product_id
"""


@pytest.fixture(params=["odd_sample", "medium_sample"])
def sample(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, sample):
    exact = {row[:4]: row[4:] for row in fetch_sql_rows(DISTINCT_COUNTS_SQL, sample)}
    estimated = jobs.approx_order_counts(spark, sample).collect()
    assert_same_rows([row[:4] for row in estimated], list(exact))
    for row in estimated:
        line_count, order_count, customer_count = exact[row[:4]]
        assert row.lines == line_count
        assert row.approx_orders == pytest.approx(order_count, rel=0.05)
        assert row.approx_customers == pytest.approx(customer_count, rel=0.05)


def test_percentile_rank_error_is_within_one_percent(spark, sample):
    exact = {row[:2]: row[2] for row in fetch_sql_rows(ORDER_VALUES_SQL, sample)}
    estimated = jobs.approx_order_value_quantiles(spark, sample).collect()
    assert len(estimated) == len(estimates.PERCENTILES) * len(exact)
    for month, channel, percentile, order_count, value in estimated:
        values = exact[month, channel]
        rank = math.ceil(order_count * percentile / 100) - 1
        tolerance = math.ceil(order_count / 100)
        allowed = values[max(rank - tolerance, 0) : rank + tolerance + 1]
        assert order_count == len(values)
        assert any(value == pytest.approx(candidate) for candidate in allowed)


def test_frequent_products_include_all_frequent_and_exclude_rare(spark, sample):
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(PRODUCT_LINES_SQL, sample)}
    estimated = {
        row[:2]: row[2:]
        for row in jobs.approx_frequent_products(spark, sample).collect()
    }
    assert estimated.keys() >= {
        key for key, (line_count, total) in exact.items() if line_count >= total / 200
    }
    for key, (estimate, channel_lines) in estimated.items():
        line_count, total = exact[key]
        assert channel_lines == total
        assert line_count >= total / 250 and abs(estimate - line_count) <= total / 1000


def test_finds_frequent_product_in_high_cardinality_input(spark):
    product_expr = "if(id % 200 = 0, 'frequent', if(id % 260 = 1, 'rare', string(id)))"
    sales_df = spark.range(400_000).selectExpr(
        "'online' AS channel", f"{product_expr} AS product_id"
    )
    (row,) = estimates.estimate_frequent_products(sales_df).collect()
    assert row.product_id == "frequent"
    assert row.approx_lines == pytest.approx(2000, abs=400)
