"""Test the quality gate, rollbacks and star schema on synthetic data with hand-computed results."""

from datetime import date, datetime

from tests.comparison import assert_same_rows
from tests.made_up_feeds import make_row, write_extracts
from tillbook.cli import main
from tillbook.feeds import CUSTOMERS, PRODUCTS, SALES
from tillbook.incremental.jobs import star_schema_load
from tillbook.plans.gold import FACT_TABLE

FAULTY = datetime(2025, 2, 1)
LATE = datetime(2025, 10, 1)


def lines(feed, valid_count, invalid_count=0):
    key_column = feed.key or "return_reason"
    rows = [make_row(feed, **{key_column: f"L{i}"}) for i in range(valid_count)]
    return (
        rows + [dict.fromkeys(feed.columns) | {"delivered_at": FAULTY}] * invalid_count
    )


def get_table_versions(warehouse):
    return {table: warehouse.manifest(table).version for table in warehouse.tables()}


def test_surrogate_keys_are_stable_when_member_status_changes(spark, tmp_path):
    feeds = {
        SALES: [
            make_row(SALES),
            make_row(SALES, product_id="P2", customer_id=None),
            make_row(SALES, product_id="P0", delivered_at=LATE),
        ],
        PRODUCTS: [
            make_row(PRODUCTS),
            make_row(PRODUCTS, list_price="1", delivered_at=LATE),
            make_row(PRODUCTS, product_id="P2", delivered_at=LATE),
            make_row(PRODUCTS, product_id=None),
        ],
        CUSTOMERS: [make_row(CUSTOMERS), make_row(CUSTOMERS, customer_id="C2")],
    }
    paths = write_extracts(tmp_path / "raw", feeds), str(tmp_path / "star")
    report_df = star_schema_load(spark, *paths)
    expected = [
        ("product", None, 0, "no_id", None, 0, "no_id", 0, 0),
        ("product", "P1", 1, "conflict", None, 1, "known", 1, 20),
        ("product", "P2", 2, "known", "Home", 2, "inferred", 1, 20),
        ("product", "P0", 3, "inferred", None, None, None, 1, 20),
        ("customer", None, 0, "no_id", None, 0, "no_id", 1, 20),
        ("customer", "C1", 1, "known", "New", 1, "known", 2, 40),
        ("customer", "C2", 2, "known", "New", 2, "known", 0, 0),
    ]
    assert_same_rows(report_df, expected)
    first_load_columns = ("first_key", "first_status")
    assert_same_rows(
        star_schema_load(spark, *paths).drop(*first_load_columns),
        report_df.drop(*first_load_columns),
    )
