"""Tests that audits detect data quality issues injected into synthetic rows, without false positives."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.comparison import assert_same_rows
from tests.made_up_feeds import (
    frame,
    generate_malformed_feed_lines,
    create_raw_df,
    make_row,
)
from tillbook.audits.jobs import csv_file_audit
from tillbook.audits.rejects import find_rejected_returns, find_rejected_sales
from tillbook.audits.repairs import find_repairable_sales
from tillbook.audits.volumes import check_delivery_volumes
from tillbook.feeds import RETURNS, SALES


def test_rejected_sale_lists_all_failed_rules(spark):
    invalid_row = make_row(
        SALES, order_date="soon", unit_price="0.004", discount_pct="10"
    )
    (rejected_row,) = find_rejected_sales(
        create_raw_df(spark, SALES, [make_row(SALES), invalid_row])
    ).collect()
    expected_rules = "date_missing,price_not_positive,discount_above_one"
    assert rejected_row.asDict() == invalid_row | {"failed_rules": expected_rules}


def test_distinguishes_orphan_returns_from_returns_of_rejected_sales(spark):
    sales = [
        make_row(SALES),
        make_row(SALES, units="3"),
        make_row(SALES, order_line_id="bad", units="0"),
    ]
    returns = [
        make_row(RETURNS, return_qty="3"),
        make_row(RETURNS, return_qty="4", refund_amount=""),
        make_row(RETURNS, order_line_id="bad"),
        make_row(RETURNS, order_line_id=None, return_qty="0"),
    ]
    rejected_df = find_rejected_returns(
        create_raw_df(spark, RETURNS, returns), create_raw_df(spark, SALES, sales)
    )
    expected = [
        ("L1", "qty_above_sold,refund_missing"),
        ("bad", "sale_rejected"),
        (None, "unknown_line,qty_not_positive"),
    ]
    assert_same_rows(rejected_df.select("order_line_id", "failed_rules"), expected)


def test_repairs_only_unambiguous_order_lines(spark):
    february_2 = datetime(2025, 2, 2)
    sales = [
        make_row(SALES, order_line_id="month first", order_date="01/05/2025"),
        make_row(
            SALES,
            order_line_id="sloppy",
            order_date=" 5.1.25",
            units="3.0",
            unit_price="4,5 €",
        ),
        make_row(
            SALES,
            order_line_id="ambiguous",
            order_date="01/02/2025",
            delivered_at=february_2,
        ),
        make_row(SALES, order_line_id="in words", units="two"),
        make_row(SALES, order_line_id="thousands", unit_price="1,500"),
        make_row(SALES, order_line_id="sent again", units="2.0"),
        make_row(SALES, order_line_id="sent again"),
    ]
    repaired_df = find_repairable_sales(create_raw_df(spark, SALES, sales))
    january_5 = date(2025, 1, 5)
    expected = [("month first", january_5, 20), ("sloppy", january_5, Decimal("13.5"))]
    assert_same_rows(
        repaired_df.select("order_line_id", "order_date", "sales_net_revenue"), expected
    )


def test_repairs_unambiguous_date_in_late_arriving_row(spark):
    late_row = make_row(
        SALES, order_date=" 2025-01-25", delivered_at=datetime(2025, 3, 6)
    )
    assert find_repairable_sales(
        create_raw_df(spark, SALES, [late_row])
    ).first().order_date == date(2025, 1, 25)


def get_volume_anomalies(spark, row_counts_by_feed, as_of=None):
    """Return anomaly statuses keyed by (feed, day, time slot), given row counts per day and hour."""
    monday = datetime(2025, 1, 6)
    raw_dfs = {
        feed: frame(
            spark,
            "delivered_at timestamp_ntz",
            [
                (monday + timedelta(day, hours=hour),)
                for day, hour in Counter(row_counts).elements()
            ],
        )
        for feed, row_counts in row_counts_by_feed.items()
    }
    return {
        (row.feed, (row.delivery_date - monday.date()).days, row.from_hour): row.status
        for row in check_delivery_volumes(raw_dfs, as_of).collect()
        if row.status not in ("normal", "unknown")
    }


def test_flags_missing_low_and_high_volumes_but_not_regular_empty_sundays(spark):
    row_counts = {day: 0 if day % 7 == 6 else 100 for day in range(60)} | {
        42: 0,
        44: 50,
        52: 200,
    }
    anomalies = get_volume_anomalies(
        spark, {SALES: {(day, 2): count for day, count in row_counts.items()}}
    )
    expected = {42: "missing", 44: "low", 52: "high"}
    assert anomalies == {
        ("sales", day, hour): expected[day] for day in expected for hour in (0, None)
    }


def test_detects_single_missing_intraday_delivery(spark):
    row_counts = {(day, hour): 50 for day in range(40) for hour in (2, 8, 14, 20)} | {
        (33, 14): 0
    }
    assert get_volume_anomalies(spark, {SALES: row_counts}) == {
        ("sales", 33, 12): "missing"
    }


def test_stopped_feed_remains_flagged_as_missing(spark):
    row_counts_by_feed = {
        SALES: {(day, 2): 30 for day in range(35)},
        RETURNS: {(49, 23): 1},
    }
    for as_of, days in ((None, range(35, 50)), (date(2025, 5, 6), range(35, 120))):
        missing_slots = [("sales", day, hour) for day in days for hour in (0, None)]
        assert get_volume_anomalies(spark, row_counts_by_feed, as_of) == dict.fromkeys(
            missing_slots, "missing"
        )


def test_csv_audit_reports_ragged_rows_and_schema_drift(spark, odd_sample):
    stats_by_file = {
        row.file_name: row[2:] for row in csv_file_audit(spark, odd_sample).collect()
    }
    assert stats_by_file["plain.csv"] == (6, 1, 2, 1, 1, "", "")
    missing_columns = "channel,currency,customer_id,order_id,product_id"
    assert stats_by_file["March (2) 100%+[a].csv"] == (
        2,
        1,
        1,
        0,
        0,
        missing_columns,
        "export_batch",
    )
    assert stats_by_file[".blank"] == (
        0,
        2,
        0,
        0,
        0,
        ",".join(sorted(SALES.columns)),
        "",
    )


def test_csv_audit_matches_for_on_disk_and_archived_files(
    spark, odd_sample, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    file_names = ["plain.csv", "March (2) 100%+[a].csv"]
    (tmp_path / SALES.name).mkdir()
    for name in file_names:
        text = "\n".join(generate_malformed_feed_lines()[SALES.name, name])
        (tmp_path / SALES.name / name).write_text(text, encoding="utf-8")
    archived_df = csv_file_audit(spark, odd_sample)
    on_disk_df = csv_file_audit(spark, str(tmp_path))
    assert_same_rows(
        on_disk_df, archived_df.filter(archived_df.file_name.isin(file_names))
    )
