"""Test that large table loads minimize shuffle volume and storage size."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.shuffles import NO_BROADCAST_CONF, max_shuffle_rows, made_up_rows
from tillbook.feeds import PRODUCTS, RETURNS, SALES
from tillbook.incremental import change_feed, deliveries, fact_updates, latest
from tillbook.plans import gold, silver, steps
from tillbook.plans.options import DEFAULT_OPTIONS
from tillbook.reports import breakdowns
from tillbook.session import materialize
from tillbook.sources.filesystem import HadoopPath

DATE_LITERAL = "'2025-01-05'"


def sales(spark, count=3000, units=1, day=0):
    exprs = (
        "id",
        "id DIV 2",
        1,
        "id % 50",
        DATE_LITERAL,
        "int(id = 0)",
        units,
        "1 + id % 9",
        0,
        1,
    )
    return made_up_rows(spark, SALES, count, *exprs, day=day)


@pytest.fixture(scope="module")
def raw(spark):
    return (
        sales(spark, day="id >= 2950"),
        made_up_rows(spark, PRODUCTS, 40, "id", 1, 1, 1, "id", 1, day="id = 3"),
        made_up_rows(
            spark, RETURNS, 100, "id * 9", DATE_LITERAL, 1, 1, 1, day="id % 2"
        ),
    )


@pytest.fixture(scope="module")
def fact(raw):
    return materialize(fact_updates.build_fact_from_raw(*raw))


@pytest.fixture
def written(warehouse, monkeypatch):
    """Capture each DataFrame written to the warehouse."""
    captured_dfs = []
    original_write = warehouse._write
    monkeypatch.setattr(
        warehouse,
        "_write",
        lambda *args: captured_dfs.append(args[1]) or original_write(*args),
    )
    return captured_dfs


def test_bronze_ingests_new_delivery_without_shuffle(spark, warehouse, written):
    for day in (0, 1, 1):
        deliveries.record_in_bronze(
            warehouse, SALES, sales(spark, day=day), DEFAULT_OPTIONS
        )
    assert warehouse.read(SALES.bronze_table).count() == 6000
    assert max_shuffle_rows(written[1]) == 0


def test_repartitioning_does_not_shuffle_derived_measures(fact):
    repartitioned_df = fact_updates.BY_MONTH_AND_BUCKET.gathered(fact)
    assert_same_rows(repartitioned_df.select(*fact.columns), fact)
    assert (
        max_shuffle_rows(repartitioned_df, "revenue")
        == 0
        < max_shuffle_rows(repartitioned_df, "units")
    )


def test_tables_are_smaller_than_plain_parquet(spark, warehouse, fact):
    warehouse.replace(gold.FACT_TABLE, fact)
    stored_df = warehouse.read(gold.FACT_TABLE)
    table_size, baseline_size = (
        sum(HadoopPath(spark, path).size() for path in df.inputFiles())
        for df in (stored_df, fact)
    )
    assert_same_rows(stored_df, fact)
    assert table_size < 0.6 * baseline_size


def test_returns_validation_does_not_shuffle_all_sales(warehouse, raw, configure):
    silver.build_silver(warehouse, {SALES: raw[0]})
    configure(NO_BROADCAST_CONF)
    returns_df = silver.build_silver_rows(warehouse, RETURNS, raw[2])
    assert len(returns_df.collect()) == 100
    assert max_shuffle_rows(returns_df) < 300


def test_change_feed_joins_only_lines_that_may_have_changed(raw, configure):
    expected = change_feed.compute_changes_since(*raw, date(2025, 2, 2)).collect()
    configure(NO_BROADCAST_CONF)
    changes_df = change_feed.compute_changes_since(*raw, date(2025, 2, 2))
    assert_same_rows(changes_df, expected)
    assert 0 < max_shuffle_rows(changes_df) < 300


def test_backfill_does_not_shuffle_derived_measures(warehouse, fact, written):
    fact_updates.backfill_months(warehouse, fact, [date(2025, 1, 1)])
    assert_same_rows(warehouse.read(gold.FACT_TABLE), fact)
    assert (
        max_shuffle_rows(written[0], "revenue")
        == 0
        < max_shuffle_rows(written[0], "units")
    )


def test_upsert_does_not_shuffle_unchanged_lines(spark, warehouse, written, configure):
    configure(NO_BROADCAST_CONF)
    for delivery_df in (sales(spark), sales(spark, count=20, units=2, day=1)):
        latest.merge_order_lines(warehouse, delivery_df)
    order_lines_df = warehouse.read(latest.ORDER_LINES_TABLE)
    assert_same_rows(order_lines_df.agg(F.count("*"), F.sum("units")), [(3000, 3020)])
    assert 0 < max_shuffle_rows(written[-1]) < 300


def test_enriched_sales_shuffle_only_returned_lines(spark, raw, tmp_path, configure):
    for feed, df in zip(deliveries.FACT_FEEDS, raw):
        df.write.parquet(str(tmp_path / f"{feed.name}_raw.parquet"))
    configure(NO_BROADCAST_CONF)
    enriched_df = steps.enriched_sales(spark, str(tmp_path))
    assert len(enriched_df.collect()) == 3000
    assert 0 < max_shuffle_rows(enriched_df) < 300


def test_rollup_joins_only_orders_spanning_multiple_groups(fact, configure):
    expected = breakdowns.rollup_by_period_and_channel(fact).collect()
    configure(NO_BROADCAST_CONF)
    rollup_df = breakdowns.rollup_by_period_and_channel(fact)
    assert_same_rows(rollup_df, expected)
    assert 0 < max_shuffle_rows(rollup_df, "standard_unit_cost") < 300
