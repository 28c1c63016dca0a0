"""Tests that refreshes, merges and reports limit shuffle volume without changing their results."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.shuffles import NO_BROADCAST_CONF, max_shuffle_rows, made_up_rows
from tillbook.feeds import CUSTOMERS, LAYOUT_COLUMN, PRODUCTS, RETURNS, SALES, TARGETS
from tillbook.incremental import deliveries, fact_updates
from tillbook.operators import joins, routing
from tillbook.plans import cleaning, gold, performance
from tillbook.plans.options import DEFAULT_OPTIONS
from tillbook.reports import breakdowns
from tillbook.session import materialize

# Includes exact duplicates, duplicate line IDs with different prices, null IDs and a skewed product ID.
SALES_EXPRS = (
    *(
        "nullif(id % 2950, 7)",
        "nullif(id % 2950 DIV 10, 3)",
        "nullif(id % 2950 DIV 25, 2)",
    ),
    *("if(id % 2 = 0, 10, id % 50)", "concat('2025-0', 1 + id % 2950 DIV 1505, '-05')"),
    *("nullif(int(id < 5), 0)", 2, "1 + id DIV 2990", 0, 1),
)
DATE_LITERAL = "'2025-01-05'"


@pytest.fixture(scope="module")
def raw(spark):
    """Return synthetic raw feeds with a few rows delivered one or two days later."""
    generate_df = partial(
        made_up_rows, spark, day="if(id % 97 = 7, 1, if(id % 97 = 41, 2, 0))"
    )
    return_exprs = (
        "nullif(id % 190 * 16, 32)",
        DATE_LITERAL,
        "if(id % 40 = 0, 3, 1 + id % 2)",
        1,
        1,
    )
    customer_exprs = (
        "nullif(id % 590, 5)",
        "id % 2",
        "id DIV 597",
        DATE_LITERAL,
        1,
        1,
        1,
    )
    return {
        SALES: generate_df(SALES, 3000, *SALES_EXPRS),
        RETURNS: generate_df(RETURNS, 200, *return_exprs),
        PRODUCTS: generate_df(PRODUCTS, 43, "id % 40", 1, 1, 1, "id", 1),
        CUSTOMERS: generate_df(CUSTOMERS, 600, *customer_exprs),
        TARGETS: generate_df(TARGETS, 8, "'2025-01'", 1, "id", 1),
    }


@pytest.fixture
def watch(warehouse, monkeypatch):
    """Return a function that starts tracking the largest shuffle of a column in each table's latest write."""

    def start_tracking(column):
        shuffle_counts = {}
        original_write = warehouse._write

        def write_with_metrics(table, df, *args):
            shuffle_counts[table] = max_shuffle_rows(df, column)
            original_write(table, df, *args)

        monkeypatch.setattr(warehouse, "_write", write_with_metrics)
        return shuffle_counts

    return start_tracking


def test_returns_deduplication_shuffles_only_duplicate_line_ids(raw, configure):
    sales_df = materialize(cleaning.clean_sales(raw[SALES]))
    expected = cleaning.clean_returns(raw[RETURNS], sales_df).collect()
    configure(NO_BROADCAST_CONF)
    returns_df = cleaning.clean_returns(raw[RETURNS], sales_df)
    assert_same_rows(returns_df, expected)
    assert 0 < max_shuffle_rows(returns_df, "_record") < 40


@pytest.fixture(scope="module")
def fact(raw):
    return materialize(
        fact_updates.build_fact_from_raw(*map(raw.get, deliveries.FACT_FEEDS))
    )


@pytest.mark.parametrize("products_broadcast", [30, 50])
def test_initial_merge_shuffles_only_non_colocated_lines(
    warehouse, raw, fact, watch, configure, monkeypatch, products_broadcast
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(routing, "BROADCAST_ROW_LIMIT", products_broadcast)
    shuffle_counts = watch(LAYOUT_COLUMN)
    deliveries.merge_deliveries(
        warehouse, {feed: raw[feed] for feed in deliveries.FACT_FEEDS}
    )
    assert_same_rows(warehouse.read(gold.FACT_TABLE).select(*fact.columns), fact)
    assert 0 < shuffle_counts[SALES.silver_table] < 100
    assert 0 < shuffle_counts[gold.FACT_TABLE] < 2000


def test_only_potentially_invalid_returns_are_joined_to_sales(raw, configure):
    sales_df = materialize(cleaning.clean_sales(raw[SALES]))
    expected = cleaning.clean_returns(raw[RETURNS], sales_df).collect()
    configure(NO_BROADCAST_CONF)
    returns_df = cleaning.clean_returns(raw[RETURNS], sales_df)
    assert_same_rows(returns_df, expected)
    assert 0 < max_shuffle_rows(returns_df, "refund_amount") < 40


def test_master_data_deduplication_shuffles_only_duplicate_keys(raw, configure):
    expected = cleaning.clean_master_data(raw[CUSTOMERS], CUSTOMERS).collect()
    configure(NO_BROADCAST_CONF)
    customers_df = cleaning.clean_master_data(raw[CUSTOMERS], CUSTOMERS)
    assert_same_rows(customers_df, expected)
    assert 0 < max_shuffle_rows(customers_df) < 40


def test_stored_fact_order_counts_are_aggregated_separately_from_sums(
    warehouse, raw, fact, watch
):
    targets_df = cleaning.clean_targets(raw[TARGETS])
    warehouse.replace(TARGETS.silver_table, targets_df)
    warehouse.replace(gold.FACT_TABLE, fact)
    shuffle_counts = watch("sum#")
    gold.write_performance(warehouse, warehouse.read(gold.FACT_TABLE))
    expected = performance.compute_channel_performance(fact, targets_df)
    assert warehouse.read(gold.PERFORMANCE_TABLE).dtypes == expected.dtypes
    assert_same_rows(warehouse.read(gold.PERFORMANCE_TABLE), expected)
    assert 0 < shuffle_counts[gold.PERFORMANCE_TABLE] < 40


def test_large_delivery_keys_are_not_broadcast(warehouse, raw, monkeypatch, capsys):
    def explain_and_materialize(*dfs):
        for df in dfs:
            df.collect()
            df.explain()
        return map(materialize, dfs)

    warehouse.replace(CUSTOMERS.bronze_table, raw[CUSTOMERS])
    expected = cleaning.clean_master_data(raw[CUSTOMERS], CUSTOMERS)
    warehouse.replace(CUSTOMERS.silver_table, expected.filter("customer_id LIKE '1%'"))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 100)
    monkeypatch.setattr(deliveries, "materialize_all", explain_and_materialize)
    deliveries.merge_master(warehouse, CUSTOMERS, raw[CUSTOMERS], DEFAULT_OPTIONS)
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert_same_rows(
        warehouse.read(CUSTOMERS.silver_table).drop(LAYOUT_COLUMN), expected
    )


def test_sales_batch_append_shuffles_only_duplicate_line_ids(
    warehouse, raw, watch, configure
):
    sales_df = cleaning.valid_rows(raw[SALES], SALES)
    configure(NO_BROADCAST_CONF)
    shuffle_counts = watch("")
    for predicate in (
        "product_id < 30",
        "product_id BETWEEN 29 AND 45",
        "product_id >= 45",
    ):
        deliveries.append_to_silver(
            warehouse, SALES, materialize(sales_df.filter(predicate)), DEFAULT_OPTIONS
        )
        assert 0 < shuffle_counts[SALES.silver_table] < 200
    silver_df = warehouse.read(SALES.silver_table)
    assert_same_rows(
        silver_df.select(*SALES.columns), sales_df.select(*SALES.columns).distinct()
    )


def test_order_amounts_are_summed_with_hash_aggregation(fact, capsys):
    orders_df = breakdowns.aggregate_by_order(fact)
    orders_df.explain()
    partial_sum_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "partial_sum" in line
    ]
    assert partial_sum_nodes and all(
        "HashAggregate" in line for line in partial_sum_nodes
    )
    subset_df = orders_df.filter("order_id IN ('0', '2')").select(
        "channel", "customer_id", "lines"
    )
    assert_same_rows(subset_df, [("1", "0", 15), (None, None, 10)])


def test_order_lines_are_aggregated_before_customer_join(raw, fact, configure):
    customers_df = materialize(cleaning.clean_master_data(raw[CUSTOMERS], CUSTOMERS))
    lines_df = breakdowns.with_customer(fact, customers_df).withColumn(
        "order_year", F.year("order_date")
    )
    customer_count = F.count_distinct("customer_id").alias("customers")
    totals_df = performance.summarize(
        lines_df, ["order_year", "customer_segment", "region"], customer_count
    )
    configure(NO_BROADCAST_CONF)
    metrics_df = breakdowns.aggregate_by_segment_and_region(fact, customers_df)
    assert_same_rows(metrics_df, performance.with_ratios(totals_df))
    assert 0 < max_shuffle_rows(metrics_df) < 1200
