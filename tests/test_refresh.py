"""End-to-end tests from CSV files to monthly metrics, on synthetic rows with known results."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.made_up_feeds import create_raw_df, make_row, write_extracts
from tillbook.feeds import PRODUCTS, RETURNS, SALES
from tillbook.plans.bronze import describe_bronze, store_bronze
from tillbook.plans.cleaning import UnreadableNumbers
from tillbook.plans.gold import FACT_TABLE, PERFORMANCE_TABLE
from tillbook.plans.options import Options
from tillbook.plans.silver import reconcile_row_counts, build_silver
from tillbook.plans.tables import RetailTables
from tillbook.registry import JOBS

CSV_FILES = {
    "sales": """OrderLineID,OrderID,ProductID,OrderDate,Channel,Units,UnitPrice,DiscountPct,Currency
L1,O1,P1,05.01.2025,Online,2,100.00,10%,eur
L1,O1,P1,2025-01-05,ONLINE,2,100,"0,10",EUR
L2,O1,P3,2025/01/05,online,1,50.00,0,EUR
L3,O2,P2,2025-01-20,online,4,25.00,0.20,USD
L4,O3,P2,2025-01-21,Store,3,20.00,0,EUR
L5,O4,P9,2025-02-02,Market Place,1,40.00,25%,EUR
L6,O5,P1,2025-02-03,online,1,100.00,0,EUR
L6,O5,P1,2025-02-03,online,2,100.00,0,EUR
L7,O6,P1,31.02.2025,online,1,10.00,0,EUR
L8,O6,P1,2025-02-04,online,0,10.00,0,EUR
L9,O6,P1,2025-02-04,online,1,-10.00,0,EUR
L10,O6,P1,2025-02-04,online,1,10.00,10,EUR
L11,O6,P1,2025-02-04,online,1,10.00,,EUR
""",
    "customers": """CustomerID,CustomerSegment,Region,SignupDate,Country
C1,vip,HH,01.03.2024,de
C1,VIP,hamburg,2024-03-01,DE
C2,new,north,2024/04/01,DE
C2,returning,Nord,2024/04/01,DE
C3,partner,sued,unknown,at
,new,west,2024-05-01,DE
,vip,berlin,2024-05-02,DE
""",
    "products": """ProductID,ProductCategory,ActiveFlag,StandardUnitCost,ListPrice
P1,electronics,Y,60.00,100.00
P1,ELECTRONICS,1,60,100
P2,Home & Living,no,10.00,25.00
P3,office,yes,20.00,50.00
P3,office,yes,22.00,50.00
P4,Garden,true,,15.00
""",
    "returns": """OrderLineID,ReturnDate,ReturnQty,RefundAmount
L1,10.02.2025,1,90.00
L1,2025-02-10,1,90
L4,2025-01-25,2,40.00
L4,2025-01-26,2,40.00
L6,2025-02-01,1,100.00
L3,2025-01-25,5,100.00
L3,2025-01-25,0,0.00
L3,never,1,20.00
L3,2025-01-25,1,
L7,2025-03-01,1,10.00
L99,2025-01-25,1,10.00
""",
    "monthly_targets": """Month,Channel,RevenueTarget,GrossMarginTargetPct
01/2025,ONLINE,200.00,0.4000
2025-01,Store,100.00,0.3000
2025-02,Marketplace,60.00,0.2500
02/2025,marketplace,120.00,0.2500
2025-03,online,500.00,0.4000
2025/02,online,500.00,0.4000
""",
}
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def test_strict_load_fails_before_overwriting_table(spark, warehouse):
    strict_options = Options(strict=True)
    parseable_rows = [
        make_row(SALES),
        make_row(SALES, units="-1"),
        make_row(SALES, units=None),
    ]
    build_silver(
        warehouse, {SALES: create_raw_df(spark, SALES, parseable_rows)}, strict_options
    )
    with pytest.raises(UnreadableNumbers, match="units='two'"):
        build_silver(
            warehouse,
            {SALES: create_raw_df(spark, SALES, [make_row(SALES, units="two")])},
            strict_options,
        )
    assert warehouse.read(SALES.silver_table).count() == 1


@pytest.mark.parametrize(("ignore", "count"), [(True, 1), (False, 2)])
def test_unlisted_columns_pass_through(warehouse, tmp_path, ignore, count):
    header = "order_line_id,order_date,units,unit_price,discount_pct,export.batch"
    lines = [f"L1,2025-01-05,1,1,0,{batch}" for batch in "21"]
    (tmp_path / "sales_raw.csv").write_text("\n".join([header, *lines]))
    store_bronze(warehouse, str(tmp_path), SALES)
    bronze_dfs = {SALES: warehouse.read(SALES.bronze_table)}
    build_silver(warehouse, bronze_dfs, Options(ignore_unlisted=ignore))
    silver_rows = warehouse.read(SALES.silver_table).collect()
    assert (
        len({row["export.batch"] for row in silver_rows} & {"1", "2"})
        == len(silver_rows)
        == count
    )


def test_unlisted_columns_affect_deduplication_and_conflict_detection(spark, tmp_path):
    feeds = {
        SALES: [make_row(SALES)],
        RETURNS: [make_row(RETURNS, return_id=return_id) for return_id in "112"],
        PRODUCTS: [make_row(PRODUCTS, supplier=supplier) for supplier in "AAB"],
    }
    counts_df = JOBS["run_silver_layer"](spark, write_extracts(tmp_path, feeds)).filter(
        "rows_in = 3"
    )
    expected = [("silver.returns", 3, 0, 1, 0, 2), ("silver.products", 3, 0, 1, 2, 0)]
    assert_same_rows(counts_df, expected)
    fact_row = RetailTables(spark, str(tmp_path)).fact().first()
    assert (fact_row.refund_amount, fact_row.standard_unit_cost) == (20, None)


def test_feed_without_files_is_empty_but_missing_directory_raises(warehouse, tmp_path):
    store_bronze(warehouse, str(tmp_path), RETURNS)
    assert warehouse.read(RETURNS.bronze_table).select(*RETURNS.columns).isEmpty()
    with pytest.raises(FileNotFoundError):
        store_bronze(warehouse, str(tmp_path / "mistyped"), RETURNS)
