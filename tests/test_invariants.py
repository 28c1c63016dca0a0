"""Test invariants across job results that must hold for any input."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.made_up_feeds import generate_edge_case_feeds, write_extracts
from tillbook.feeds import TARGETS
from tillbook.plans.performance import summarize, with_ratios
from tillbook.plans.tables import RetailTables
from tillbook.registry import JOBS


def test_metrics_are_unaffected_by_duplicates_and_row_order(
    spark, odd_sample, tmp_path
):
    feeds = {
        feed: rows if feed is TARGETS else Random(3).sample(rows * 2, 2 * len(rows))
        for feed, rows in generate_edge_case_feeds().items()
    }
    job = JOBS["gold_monthly_channel_performance"]
    assert_same_rows(
        job(spark, write_extracts(tmp_path, feeds)), job(spark, odd_sample)
    )


def test_breakdown_revenue_reconciles_with_fact_table(spark, odd_sample):
    job_names = (
        "gold_fact_sales",
        "segment_region_performance",
        "revenue_by_booking_month",
    )
    totals = {
        JOBS[name](spark, odd_sample).agg(F.sum("net_revenue")).first()[0]
        for name in job_names
    }
    assert len(totals) == 1


def test_mix_and_rate_effects_sum_to_margin_change(spark, small_sample):
    fact_df = (
        RetailTables(spark, small_sample)
        .fact()
        .withColumn("year", F.year("order_date"))
    )
    yearly_rows = with_ratios(summarize(fact_df, ["year", "channel"])).collect()
    margins = {(row.year, row.channel): row.gross_margin for row in yearly_rows}
    grouped_bridge = JOBS["margin_mix_bridge"](spark, small_sample).groupBy(
        "order_year", "channel"
    )
    changes = grouped_bridge.agg(F.expr("sum(mix_effect + rate_effect)")).collect()
    assert changes
    for year, channel, change in changes:
        expected = margins[year, channel] - margins[year - 1, channel]
        assert change == pytest.approx(float(expected), abs=2e-6)
