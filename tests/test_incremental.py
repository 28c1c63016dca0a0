"""Test that merges match a full rebuild regardless of batching, order, replays or interruptions."""

from datetime import date
from functools import partial
from itertools import count
from random import Random

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.interruptions import run_with_interruptions
from tests.made_up_feeds import (
    DEFAULT_DELIVERED_AT,
    generate_edge_case_feeds,
    make_row,
    write_extracts,
)
from tillbook.feeds import DELIVERED_AT, LAYOUT_COLUMN, PRODUCTS, RETURNS, SALES
from tillbook.incremental.deliveries import MissingHistory
from tillbook.incremental.fact_updates import backfill_from_silver
from tillbook.incremental.jobs import fact_month_backfill
from tillbook.incremental.latest import CUSTOMERS_TABLE, ORDER_LINES_TABLE
from tillbook.incremental.merges import merge_extracts
from tillbook.incremental.product_versions import (
    HISTORY_TABLE,
    parse_product_records,
    build_product_versions,
)
from tillbook.plans import jobs
from tillbook.plans.gold import FACT_TABLE, PERFORMANCE_TABLE
from tillbook.sources.extracts import read_extract
from tillbook.sources.warehouse import Warehouse
from tillbook.sql_definitions import load_sql_definitions

# Maps each table to the job whose SQL defines its contents, then its layout and lineage columns.
EXPECTED = {
    FACT_TABLE: ("gold_fact_sales", LAYOUT_COLUMN, DELIVERED_AT),
    ORDER_LINES_TABLE: ("order_line_upsert", "month"),
    CUSTOMERS_TABLE: ("customer_upsert", "first_year"),
    HISTORY_TABLE: ("product_history", "start_year"),
}
JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
MARCH_SALE = make_row(
    SALES, order_line_id="L2", product_id="P2", order_date="2025-03-03"
)


@pytest.fixture(scope="module")
def merges(spark, side_by_side, tmp_path_factory, odd_sample):
    feeds = {
        feed: Random(1).sample(rows, len(rows))
        for feed, rows in generate_edge_case_feeds().items()
    }
    first_dir, second_dir, third_dir = (
        write_extracts(
            tmp_path_factory.mktemp("part"),
            {feed: rows[batch::3] for feed, rows in feeds.items()},
        )
        for batch in range(3)
    )
    root = tmp_path_factory.mktemp("merged")

    def merge_and_compare(table):
        warehouse = Warehouse(spark, str(root / table))
        merge_extracts(warehouse, table, first_dir)
        run_with_interruptions(
            warehouse, partial(merge_extracts, table=table, data_dir=second_dir)
        )
        merge_extracts(warehouse, table, third_dir)
        version = warehouse.manifest(table).version
        merge_extracts(warehouse, table, first_dir)
        assert warehouse.manifest(table).version == version
        job_name, *ignored_columns = EXPECTED[table]
        stored_df = warehouse.read(table).drop(*ignored_columns)
        assert_matches_sql(stored_df, load_sql_definitions()[job_name], odd_sample)

    return side_by_side(merge_and_compare)


def test_history_matches_sql_when_product_spans_partitions(
    spark, odd_sample, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records_df = parse_product_records(read_extract(spark, odd_sample, PRODUCTS))
    history_df = build_product_versions(records_df, max_windowed=0)
    assert_matches_sql(
        history_df, load_sql_definitions()["product_history"], odd_sample
    )


@pytest.fixture
def deliver(tmp_path):
    delivery_ids = count()
    return lambda feeds: write_extracts(
        tmp_path / f"delivery-{next(delivery_ids)}", feeds
    )


def make_refund_feed(amount):
    return {RETURNS: [make_row(RETURNS, refund_amount=amount)]}


def read_refunds_and_costs(warehouse):
    return warehouse.read(FACT_TABLE).select(
        "order_line_id", "refund_amount", "standard_unit_cost"
    )


def test_merge_after_gold_load_is_preserved_by_backfill(spark, warehouse, deliver):
    initial_dir = deliver(
        {
            SALES: [make_row(SALES)],
            PRODUCTS: [make_row(PRODUCTS)],
            **make_refund_feed("10"),
        }
    )
    jobs.run_gold_layer(spark, initial_dir, str(warehouse.root))
    new_sale = {SALES: [make_row(SALES, order_line_id="L2")]}
    merge_extracts(warehouse, FACT_TABLE, deliver(new_sale | make_refund_feed("7")))
    merged_df = read_refunds_and_costs(warehouse)
    backfill_from_silver(warehouse, [JANUARY])
    for df in (merged_df, read_refunds_and_costs(warehouse)):
        assert_same_rows(df, [("L1", 17, 4), ("L2", 0, 4)])


def test_merge_raises_when_fact_history_is_missing(spark, warehouse, deliver):
    fact_month_backfill(
        spark,
        deliver({SALES: [make_row(SALES)], **make_refund_feed("10")}),
        str(warehouse.root),
    )
    with pytest.raises(MissingHistory, match="full refresh"):
        merge_extracts(warehouse, FACT_TABLE, deliver(make_refund_feed("7")))
    assert warehouse.tables() == [FACT_TABLE]


@pytest.mark.parametrize("table", [FACT_TABLE, ORDER_LINES_TABLE])
def test_inserts_do_not_rewrite_existing_files(warehouse, deliver, table):
    def list_data_files():
        return {
            path
            for name in warehouse.tables()
            for path in warehouse.read(name).inputFiles()
        }

    merge_extracts(
        warehouse,
        table,
        deliver({SALES: [make_row(SALES)], PRODUCTS: [make_row(PRODUCTS)]}),
    )
    files_before = list_data_files()
    inserts = {
        SALES: [make_row(SALES, order_line_id="L2")],
        PRODUCTS: [make_row(PRODUCTS, product_id="P2")],
    }
    merge_extracts(warehouse, table, deliver(inserts))
    assert files_before < list_data_files() and warehouse.read(table).count() == 2


def test_merge_preserves_new_columns_and_lineage(warehouse, deliver):
    merge_extracts(warehouse, FACT_TABLE, deliver({SALES: [make_row(SALES)]}))
    new_schema_dir = deliver(
        {SALES: [make_row(SALES, month="Jan"), make_row(SALES, month=None)]}
    )
    for _ in range(2):
        merge_extracts(warehouse, FACT_TABLE, new_schema_dir)
    column_by_table = {
        SALES.bronze_table: "month",
        SALES.silver_table: "month",
        FACT_TABLE: "sent_month",
    }
    for table, column in column_by_table.items():
        stored_df = warehouse.read(table).select(column, DELIVERED_AT)
        assert_same_rows(
            stored_df, [(None, DEFAULT_DELIVERED_AT), ("Jan", DEFAULT_DELIVERED_AT)]
        )
