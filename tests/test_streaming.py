"""Tests that streaming output matches a batch run, regardless of batch boundaries or restarts."""

import os
from datetime import date, datetime, timedelta
from random import Random

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.interruptions import run_with_interruptions
from tests.made_up_feeds import (
    generate_edge_case_feeds,
    create_raw_df,
    make_row,
    write_rows,
)
from tillbook.feeds import CUSTOMERS, PRODUCTS, RETURNS, SALES, TARGETS
from tillbook.plans.gold import FACT_TABLE, PERFORMANCE_TABLE
from tillbook.plans.options import Options
from tillbook.plans.silver import build_silver
from tillbook.plans.tables import RetailTables
from tillbook.sources.warehouse import Warehouse
from tillbook.sql_definitions import load_sql_definitions
from tillbook.streaming.jobs import STREAMS
from tillbook.streaming.layers import ALL_LAYERS, QUARANTINED_FILES_TABLE
from tillbook.streaming.monitors import TARGETS_REACHED_TABLE, REJECT_RATES_TABLE

COLUMNS = {
    PERFORMANCE_TABLE: ("*",),
    **{
        feed.silver_table: feed.columns
        for feed in (SALES, RETURNS, PRODUCTS, CUSTOMERS)
    },
}


def ingest_landed_files(warehouse, table, landing_dir, interrupted=False):
    def run_stream(target_warehouse):
        STREAMS[table](target_warehouse, str(landing_dir)).awaitTermination()

    if interrupted:
        run_with_interruptions(warehouse, run_stream)
    else:
        run_stream(warehouse)


def stream_sales(warehouse, table, landing_dir, *batches):
    for batch_id, rows in enumerate(batches):
        write_rows(landing_dir / SALES.name / f"{batch_id}.parquet", SALES, rows)
        ingest_landed_files(warehouse, table, landing_dir, interrupted=batch_id == 1)
    return warehouse.read(table)


@pytest.fixture(scope="module")
def streams(spark, side_by_side, tmp_path_factory, odd_sample):
    feeds = {
        feed: Random(2).sample(rows, len(rows))
        for feed, rows in generate_edge_case_feeds().items()
    }
    root = tmp_path_factory.mktemp("streamed")

    def stream_and_compare(table):
        warehouse = Warehouse(spark, str(root / table))
        landing_dir = root / "landing" / table
        if table == PERFORMANCE_TABLE:
            build_silver(
                warehouse, RetailTables(spark, odd_sample).raw_feeds(PRODUCTS, TARGETS)
            )
        for batch_id in range(3):
            for feed, rows in feeds.items():
                write_rows(
                    landing_dir / feed.name / f"{batch_id}.parquet",
                    feed,
                    rows[batch_id::3],
                )
            ingest_landed_files(
                warehouse, table, landing_dir, interrupted=batch_id == 1
            )
        expected_sql = load_sql_definitions()[table.replace(".", "_")]
        assert_matches_sql(
            warehouse.read(table).select(*COLUMNS[table]), expected_sql, odd_sample
        )

    return side_by_side(stream_and_compare)


@pytest.mark.parametrize("case", COLUMNS)
def test_random_micro_batches_with_restarts_match_batch_run(streams, case):
    streams[case].result()


def test_each_csv_file_is_ingested_once_regardless_of_age(warehouse, tmp_path):
    feed_dir = tmp_path / SALES.name
    feed_dir.mkdir()
    (feed_dir / "new.csv").write_text("order_id,units\nO1,1\nO1,1\n")
    ingest_landed_files(warehouse, SALES.bronze_table, tmp_path)
    (feed_dir / "old [1] 5%.csv").write_text("units,batch,order_id\n2,7,O2\n")
    os.utime(feed_dir / "old [1] 5%.csv", (1e9, 1e9))
    ingest_landed_files(warehouse, SALES.bronze_table, tmp_path, interrupted=True)
    bronze_df = warehouse.read(SALES.bronze_table).select(
        "order_id", "units", "batch", "_source_file"
    )
    new_row = ("O1", "1", None, "new.csv")
    old_row = ("O2", "2", "7", "old [1] 5%.csv")
    assert_same_rows(bronze_df, [new_row, new_row, old_row])


def test_all_layers_stream_accepts_loose_headers_and_quarantines_invalid_files(
    warehouse, tmp_path
):
    def write_and_ingest(files):
        for name, text in files.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_text(text)
        options = Options(loose_headers=True)
        STREAMS[ALL_LAYERS](
            warehouse, str(tmp_path / "in"), None, options
        ).awaitTermination()

    sales_header = (
        "OrderLineID,ProductID,OrderDate,Channel,Units,UnitPrice,DiscountPct,Till\n"
    )
    write_and_ingest(
        {
            "sales/1.csv": sales_header + "L1,P1,2025-01-05,online,2,10,0,7",
            "sales/b 2%.csv": "x,y\n1,2",
        }
    )
    late_files = {
        "products/1.csv": "ProductID,StandardUnitCost\nP1,4",
        "returns/1.csv": "OrderLineID,ReturnDate,ReturnQty,RefundAmount\nL1,2025-03-01,1,10",
        "monthly_targets/1.csv": "Month,Channel,RevenueTarget\n01/2025,Online,40",
    }
    write_and_ingest(late_files)
    metrics_df = warehouse.read(PERFORMANCE_TABLE).select(
        "gross_profit", "revenue_target_attainment"
    )
    assert_same_rows(metrics_df, [(6, 0.25)])
    for table in (SALES.bronze_table, FACT_TABLE):
        assert_same_rows(
            warehouse.read(table).select("Till", "_source_file"), [("7", "1.csv")]
        )
    assert_same_rows(
        warehouse.read(QUARANTINED_FILES_TABLE), [("sales", "b 2%.csv", "x,y")]
    )


def test_running_stream_permanently_removes_conflicting_product(warehouse, tmp_path):
    def count_committed_batches():
        manifest = warehouse.manifest(PRODUCTS.silver_table)
        return manifest.version if manifest else 0

    feed_dir = tmp_path / PRODUCTS.name
    feed_dir.mkdir()
    query = STREAMS[PRODUCTS.silver_table](warehouse, str(tmp_path), "100 milliseconds")
    row_counts = []
    try:
        for batch_id, price in enumerate(["10", "10.00", "11", "10"]):
            write_rows(
                tmp_path / "landing.parquet",
                PRODUCTS,
                [make_row(PRODUCTS, list_price=price)],
            )
            (tmp_path / "landing.parquet").rename(feed_dir / f"{batch_id}.parquet")
            while count_committed_batches() <= batch_id:
                query.processAllAvailable()
            row_counts.append(warehouse.read(PRODUCTS.silver_table).count())
    finally:
        query.stop()
    assert row_counts == [1, 1, 0, 0]


def test_alert_requires_minimum_rows_and_reject_rate_above_20_percent(
    warehouse, tmp_path
):
    # This midnight falls in a daylight saving time gap in the session time zone.
    midnight = datetime(2025, 9, 7)
    valid_row, invalid_row = (
        make_row(SALES, units=units, delivered_at=midnight) for units in ("1", "0")
    )
    previous_day_row = invalid_row | {
        "delivered_at": midnight - timedelta(microseconds=1)
    }
    batches = ([valid_row] * 16, [invalid_row] * 4, [previous_day_row])
    reject_rates_df = stream_sales(warehouse, REJECT_RATES_TABLE, tmp_path, *batches)
    expected = [
        (date(2025, 8, 31), "online", 1, 1, 1.0, False),
        *[(date(2025, 9, day), "online", 21, 5, 5 / 21, True) for day in range(1, 7)],
        (date(2025, 9, 7), "online", 20, 4, 0.2, False),
    ]
    assert_same_rows(reject_rates_df, expected)


def test_threshold_events_are_emitted_once_and_ignore_duplicates(
    spark, warehouse, tmp_path
):
    first_ts = datetime(2025, 1, 6)
    second_ts = datetime(2025, 1, 7)
    late_ts = datetime(2025, 6, 1)
    warehouse.replace(
        TARGETS.bronze_table, create_raw_df(spark, TARGETS, [make_row(TARGETS)])
    )
    batches = (
        [make_row(SALES, units="4", delivered_at=first_ts)],
        [make_row(SALES, units=units, delivered_at=second_ts) for units in (" 4", "1")],
        [make_row(SALES, units="6", delivered_at=late_ts)],
    )
    events_df = stream_sales(warehouse, TARGETS_REACHED_TABLE, tmp_path, *batches)
    expected = [(50, second_ts, 50), (75, late_ts, 110), (100, late_ts, 110)]
    assert_same_rows(
        events_df.select("threshold_pct", "reached_at", "revenue_reached"), expected
    )
