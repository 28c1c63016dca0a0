"""Tests for audit, report and merge jobs on small synthetic inputs with hand-calculated results.

Unless a case overrides the defaults, a sale is two units at 10.00 of a product that costs 4.00,
ordered online on 5 January 2025, and a return is one unit with a refund of 10.00.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256
from typing import NamedTuple

import pytest

from tests.comparison import assert_same_rows
from tests.made_up_feeds import DEFAULT_DELIVERED_AT, Rows, make_row, write_extracts
from tillbook.feeds import CUSTOMERS, PRODUCTS, RETURNS, SALES, TARGETS, Feed
from tillbook.registry import JOBS

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in range(1, 5))
OCT = datetime(2025, 10, 1)
DEC = datetime(2025, 12, 1)
CLOSE = datetime(2025, 2, 6)
JUST_IN_TIME = datetime(2025, 2, 5, 23, 59, 59)
DEFAULT_PRODUCTS = [make_row(PRODUCTS)]
ORDER_IDS = [f"O{number}" for number in range(30)]


class Example(NamedTuple):
    feeds: Mapping[Feed, Rows]
    columns: str
    expected: list[tuple]
    where: str = "true"
    rates: Sequence[tuple] = ()


def make_sale(line_id="L1", **overrides):
    return make_row(SALES, order_line_id=line_id, **overrides)


def make_return(line_id="L1", **overrides):
    return make_row(RETURNS, order_line_id=line_id, **overrides)


def make_target(month, **overrides):
    return make_row(TARGETS, target_month=f"2025-{month:02d}", **overrides)


def audit_digest(order):
    return sha256(f"audit:{order}".encode()).digest()


AUDIT_EXAMPLES = {
    "master_conflicts": Example(
        {
            PRODUCTS: [
                *DEFAULT_PRODUCTS,
                *DEFAULT_PRODUCTS,
                make_row(PRODUCTS, product_name=None, list_price="11"),
            ],
            CUSTOMERS: [
                make_row(CUSTOMERS),
                make_row(CUSTOMERS, region="WEST ", delivered_at=OCT),
            ],
        },
        "*",
        [("products", "P1", 2, 3, "list_price,product_name")],
    ),
    "sales_duplicate_report": Example(
        {
            SALES: [
                make_sale(),
                make_sale(),
                make_sale(units="+2", delivered_at=OCT),
                make_sale(units="3"),
            ]
        },
        "units copies spellings first_delivered_at last_delivered_at",
        [(2, 3, 2, DEFAULT_DELIVERED_AT, OCT)],
    ),
    "value_format_census": Example(
        {
            SALES: [
                make_sale(discount_pct=discount)
                for discount in ("1,5%", "0,1", "7", None, "")
            ]
        },
        "notation share",
        [
            (notation, 0.2)
            for notation in "percent comma_fraction fraction missing unreadable".split()
        ],
        "column_name = 'discount_pct'",
    ),
    "feed_column_profile": Example(
        {
            SALES: [
                make_sale(channel=channel)
                for channel in (None, "", " ", " a", "\t🛒🛒", *"bbaa")
            ]
        },
        "*",
        [("sales", "channel", 9, 1, 2, 1, 6, 3, "a", 2)],
        "feed = 'sales' AND column_name = 'channel'",
    ),
    "delivery_lateness": Example(
        {
            SALES: [
                make_sale(order_date=f"2025-01-{day}")
                for day in ("07", "05", "04", "01", "x")
            ]
        },
        "*",
        [("sales", JAN, 4, 2, 1, 5, 5)],
    ),
    "orphan_key_suggestions": Example(
        {
            SALES: [
                make_sale(product_id=product_id)
                for product_id in ("P1", " p1", " p1", "7", "00")
            ],
            PRODUCTS: [
                make_row(PRODUCTS, product_id=product_id)
                for product_id in ("P1", "P1", "07", "007", "0")
            ],
        },
        "orphan_id row_count candidates suggested_id",
        [(" p1", 2, 1, "P1"), ("7", 1, 2, None), ("00", 1, 0, None)],
        "relation = 'sales.product_id'",
    ),
    "fact_grain_violations": Example(
        {
            SALES: [
                make_sale(),
                make_sale(units="3"),
                make_sale(units="0"),
                make_sale("L2"),
            ],
            RETURNS: [make_return()],
        },
        "*",
        [("L1", 2, 2, 3, 10, 10, 30, 10)],
    ),
    "implausible_returns": Example(
        {
            SALES: [make_sale(line_id) for line_id in ("fine", "dear", "odd")],
            RETURNS: [
                make_return("fine", refund_amount="20.01", return_date="2025-01-05"),
                make_return("dear", refund_amount="20.02"),
                make_return("odd", return_qty="2"),
                make_return("odd", refund_amount="-1", return_date="2025-01-04"),
            ],
        },
        "order_line_id over_returned over_refunded negative_refund before_order",
        [("dear", False, True, False, False), ("odd", True, False, True, True)],
    ),
    "inconsistent_orders": Example(
        {
            SALES: [
                make_sale(),
                make_sale(order_date="2025-01-31", customer_id=None),
                make_sale(order_date="2025-02-01"),
                *[
                    make_sale(channel, order_id="O2", channel=channel)
                    for channel in ("Store", "retail store")
                ],
            ]
        },
        "*",
        [("O1", 3, 3, 1, 1, 2, 2)],
    ),
    "unknown_cost_exposure": Example(
        {
            SALES: [
                make_sale(product_id=product_id)
                for product_id in ("free", None, "p1", "P1", "bare")
            ],
            PRODUCTS: [
                *[make_row(PRODUCTS, list_price=price) for price in "12"],
                make_row(PRODUCTS, product_id="free", standard_unit_cost="0"),
                make_row(PRODUCTS, product_id="bare", standard_unit_cost="?"),
            ],
        },
        "cost_status products revenue_share",
        [
            *[
                (status, 1, 0.2)
                for status in ("known", "not_in_master", "master_conflict")
            ],
            *[("cost_missing", 1, 0.2), ("no_product_id", 0, 0.2)],
        ],
    ),
    "target_coverage_audit": Example(
        {
            SALES: [make_sale(order_date=f"2025-0{month}-05") for month in range(1, 6)],
            TARGETS: [
                *[
                    make_target(1),
                    make_target(3),
                    make_target(3, revenue_target=None),
                    make_target(4),
                    make_target(4),
                ],
                *[
                    make_target(5, revenue_target="0"),
                    make_target(6),
                    make_target(7, channel="Store"),
                    make_target(13),
                ],
            ],
        },
        "month(month) status",
        [
            *[
                (1, "ok"),
                (2, "no_target"),
                (3, "conflicting_targets"),
                (4, "repeated_target"),
            ],
            *[(5, "unusable_target"), (6, "no_sales"), (7, "needs_alias")],
            (None, "incomplete_key"),
        ],
    ),
    "gross_to_net_by_currency": Example(
        {
            SALES: [
                make_sale(discount_pct="25%"),
                *[make_sale("L2", currency=c) for c in (" eur", None)],
            ],
            RETURNS: [make_return(refund_amount="5")],
        },
        "*",
        [
            (JAN, "online", "EUR", 2, 40, 5, 5, 30, 2, 0.6),
            (JAN, "online", None, 1, 20, 0, 0, 20, 2, 0.4),
        ],
    ),
}

REPORT_EXAMPLES = {
    "monthly_category_performance": Example(
        {
            SALES: [make_sale(), make_sale("L2", product_id="P9")],
            PRODUCTS: DEFAULT_PRODUCTS,
            RETURNS: [make_return()],
        },
        "*",
        [
            (JAN, "Home", 10, 6, 10, 1, 1, 1, Decimal("0.6"), 10, 1.0),
            (JAN, None, 20, None, None, 1, 2, 0, None, 20, 0.0),
        ],
    ),
    "discount_band_performance": Example(
        {
            SALES: [
                make_sale(discount_pct=discount)
                for discount in ("0", "10%", ".1001", "0,5", ".6", ".61")
            ],
            PRODUCTS: DEFAULT_PRODUCTS,
        },
        "discount_band lines loss_lines",
        [
            ("none", 1, 0),
            ("to_10", 1, 0),
            ("to_20", 1, 0),
            ("to_50", 1, 0),
            ("over_50", 2, 1),
        ],
    ),
    "performance_rollup": Example(
        {
            SALES: [
                make_sale(channel=None),
                make_sale(order_date="2025-03-31"),
                make_sale(order_date=str(APR)),
            ]
        },
        "period_level period_start net_revenue orders",
        [
            *[("month", month, 20, 1) for month in (JAN, MAR, APR)],
            *[("quarter", JAN, 40, 1), ("quarter", APR, 20, 1)],
            *[("year", JAN, 60, 1), ("all", None, 60, 1)],
        ],
        "all_channels",
    ),
    "order_fact": Example(
        {
            SALES: [
                make_sale(),
                make_sale("L2", channel="b2b", customer_id=None, product_id=None),
                make_sale("L3", order_id="O2"),
            ],
            PRODUCTS: DEFAULT_PRODUCTS,
            RETURNS: [make_return(return_qty="2"), make_return("L3", return_qty="2")],
        },
        "order_id channel customer_id net_revenue gross_profit cost_complete return_status",
        [
            ("O1", None, "C1", 30, 10, False, "partial"),
            ("O2", "online", "C1", 10, 10, True, "full"),
        ],
    ),
    "channel_growth": Example(
        {
            SALES: [
                make_sale(order_date="2024-01-09", units="1"),
                make_sale("L2", order_date="2024-02-09"),
                make_sale("L3"),
            ],
            RETURNS: [make_return(refund_amount="15")],
        },
        "*",
        [(JAN, "online", 20, 0, -5, None, 5.0, 40, 1.0)],
        "year(month) = 2025",
    ),
    "price_volume_bridge": Example(
        {
            SALES: [
                *[
                    make_sale(order_date="2024-06-01", product_id=product_id)
                    for product_id in ("P1", "lost")
                ],
                make_sale(units="3", unit_price="12"),
                make_sale(product_id="new", units="1"),
            ]
        },
        "*",
        [(2025, None, 40, 10, 6, 10, -20, 46)],
    ),
    "performance_restatement": Example(
        {
            SALES: [
                *[
                    make_sale(delivered_at=timestamp)
                    for timestamp in (JUST_IN_TIME, OCT)
                ],
                make_sale("L2", order_id="O2", delivered_at=CLOSE),
            ],
            RETURNS: [
                make_return(refund_amount="1"),
                make_return(delivered_at=CLOSE),
                make_return("L2"),
            ],
        },
        "*",
        [(JAN, "online", 19, 20, 20, 19, 1, 2)],
    ),
    "revenue_in_one_currency": Example(
        {
            SALES: [
                make_sale(currency="chf"),
                make_sale(currency="CHF", order_date="2025-02-01"),
                make_sale(currency="CHF", order_date="2024-12-31"),
                make_sale(order_date="2025-03-01"),
            ],
            PRODUCTS: DEFAULT_PRODUCTS,
        },
        "month(month) net_revenue gross_profit orders unconverted_lines",
        [
            (12, None, None, 0, 1),
            (1, Decimal("20.01"), Decimal("12.01"), 1, 0),
            *[(2, 40, 32, 1, 0), (3, 20, 12, 1, 0)],
        ],
        rates=[
            ("01.01.2025", "CHF", "3", OCT),
            ("2025-01-01", "CHF", "1.00025", DEC),
            *[("2025-01-06", currency, "2", OCT) for currency in ("CHF", "EUR")],
        ],
    ),
    "return_maturity": Example(
        {
            SALES: [make_sale(units="4", order_date="2025-01-31")],
            RETURNS: [
                make_return(return_date=day)
                for day in ("2024-12-01", "2025-02-01", "2026-06-01")
            ],
        },
        "age_months cumulative_qty cumulative_rate",
        [(0, 1, 0.25), *[(age, 2, 0.5) for age in range(1, 12)], (12, 3, 0.75)],
    ),
    "ytd_target_attainment": Example(
        {
            SALES: [make_sale(), make_sale(order_date="2025-02-05")],
            TARGETS: [
                make_target(1),
                make_target(1, revenue_target="60", delivered_at=OCT),
                make_target(3),
            ],
        },
        "*",
        [
            (JAN, "online", 60, 20, 60, 20, 1 / 3),
            (MAR, "online", 100, 0, 160, 20, 0.125),
        ],
    ),
    "daily_target_pacing": Example(
        {
            SALES: [make_sale(order_date="2025-02-02")],
            TARGETS: [make_target(2, revenue_target="280")],
        },
        "day(report_date) month_to_date target_to_date pace",
        [(1, 0, 10.0, 0.0), *[(day, 20, 10.0 * day, 2 / day) for day in range(2, 29)]],
    ),
    "product_scorecard": Example(
        {
            SALES: [make_sale(discount_pct="10%"), make_sale("L2", product_id="P9")],
            PRODUCTS: [*DEFAULT_PRODUCTS, make_row(PRODUCTS, product_id="P2")],
            RETURNS: [make_return()],
        },
        "product_id lines net_revenue gross_profit unit_return_rate price_realisation",
        [("P1", 1, 8, 4, 0.5, 0.9), ("P2", 0, 0, None, None, None)],
    ),
    "return_reason_breakdown": Example(
        {
            SALES: [make_sale(), make_sale(units="3")],
            PRODUCTS: DEFAULT_PRODUCTS,
            RETURNS: [
                make_return(return_reason="Too small"),
                make_return(return_reason=" too\n small", return_qty="2"),
                make_return(return_reason=" "),
            ],
        },
        "*",
        [("Home", "too small", 2, 3, 20, 0.75), ("Home", None, 1, 1, 10, 0.25)],
    ),
    "product_abc_classes": Example(
        {
            SALES: [
                *[
                    make_sale(product_id=product_id, units=units)
                    for product_id, units in zip("abcd", ("40", "40", "15", "5"))
                ],
                make_sale(product_id="e", discount_pct="1"),
            ]
        },
        "product_id revenue_rank cumulative_share abc_class",
        list(zip("abcde", range(1, 6), (0.4, 0.8, 0.95, 1.0, 1.0), "AABCC")),
    ),
    "customer_cohort_retention": Example(
        {
            CUSTOMERS: [
                make_row(CUSTOMERS),
                make_row(CUSTOMERS, customer_id="C2", signup_date="31.05.2024"),
            ],
            SALES: [
                make_sale(order_date=day)
                for day in ("2024-04-30", "2024-05-01", "2025-01-05")
            ],
        },
        "months_since_signup cohort_size retention cumulative_revenue_per_customer",
        [(0, 2, 0.5, 10.0), (8, 2, 0.5, 20.0)],
    ),
    "customer_rfm_scores": Example(
        {
            SALES: [
                *[
                    make_sale(customer_id=customer_id, units=units)
                    for customer_id, units in zip("abcd", "1223")
                ],
                make_sale(
                    customer_id="e", units="4", order_id=None, order_date="2025-12-31"
                ),
                make_sale(customer_id="f", order_date="2026-01-01"),
            ]
        },
        "customer_id recency_days recency_score frequency_score monetary_score",
        [
            *[
                (customer_id, 361, 1, 2, score)
                for customer_id, score in zip("abcd", (1, 2, 2, 4))
            ],
            ("e", 1, 5, 1, 5),
        ],
    ),
    "rolling_active_customers": Example(
        {
            SALES: [
                *[
                    make_sale(customer_id=customer_id, order_date="2025-01-01")
                    for customer_id in ("once", "again")
                ],
                make_sale(customer_id="again", order_id="O2", order_date="2025-01-28"),
                make_sale(customer_id=None, order_id=None, order_date="2025-01-29"),
            ]
        },
        "day(order_date) active_customers new_customers orders",
        [(1, 2, 2, 1), (28, 2, 2, 2), (29, 1, 0, 1)],
    ),
    "audit_order_sample": Example(
        {SALES: [make_sale(order_id=order) for order in [*ORDER_IDS, None]]},
        "order_id stratum_orders weight",
        [(order, 30, 1.2) for order in sorted(ORDER_IDS, key=audit_digest)[:25]],
    ),
}

REVERTED_PRODUCT_CHANGES = [
    *[
        make_row(PRODUCTS, delivered_at=timestamp)
        for timestamp in (DEFAULT_DELIVERED_AT, CLOSE, DEC)
    ],
    *[
        make_row(PRODUCTS, standard_unit_cost=cost, delivered_at=JUST_IN_TIME)
        for cost in "89"
    ],
    make_row(PRODUCTS, standard_unit_cost="5", delivered_at=OCT.replace(hour=20)),
]
MERGE_EXAMPLES = {
    "order_line_upsert": Example(
        {
            SALES: [
                *[make_sale(units="9"), make_sale(units="1", delivered_at=OCT)],
                make_sale(units="0", delivered_at=DEC),
                *[
                    make_sale("tie", unit_price="99"),
                    make_sale("tie", units="3", currency=None),
                ],
                *[make_sale("tie", units="3"), make_sale(None)],
            ]
        },
        "order_line_id units unit_price currency",
        [("L1", 1, 10, "EUR"), ("tie", 3, 10, "EUR")],
    ),
    "customer_upsert": Example(
        {
            CUSTOMERS: [
                *[make_row(CUSTOMERS, region=region) for region in ("west", "hh")],
                make_row(CUSTOMERS, region=None, delivered_at=OCT),
                *[
                    make_row(CUSTOMERS, customer_id="C2", country=c, delivered_at=DEC)
                    for c in "AB"
                ],
            ]
        },
        "customer_id region country conflicted first_delivered_at last_delivered_at",
        [
            ("C1", None, "DE", False, DEFAULT_DELIVERED_AT, OCT),
            ("C2", None, None, True, DEC, DEC),
        ],
    ),
    "product_history": Example(
        {PRODUCTS: REVERTED_PRODUCT_CHANGES},
        "version_no standard_unit_cost month(valid_from) month(valid_to) is_current",
        [(1, 4, 1, 10, False), (2, 5, 10, 12, False), (3, 4, 12, None, True)],
    ),
    "fact_change_feed": Example(
        {
            SALES: [
                make_sale(),
                make_sale("L2"),
                make_sale("L2", delivered_at=OCT),
                make_sale("L3", delivered_at=OCT),
            ],
            RETURNS: [make_return(delivered_at=OCT)],
        },
        "change_type order_line_id net_revenue",
        [("update_before", "L1", 20), ("update_after", "L1", 10), ("insert", "L3", 20)],
    ),
    "margin_at_historic_cost": Example(
        {
            SALES: [
                make_sale(order_date=day)
                for day in ("2025-01-01", "2025-09-30", "2025-10-01")
            ],
            PRODUCTS: REVERTED_PRODUCT_CHANGES,
        },
        "month(month) gross_profit reported_gross_margin",
        [(1, 12, None), (9, 12, None), (10, 10, None)],
    ),
}
EXAMPLES = AUDIT_EXAMPLES | REPORT_EXAMPLES | MERGE_EXAMPLES


@pytest.fixture(scope="module")
def results(spark, side_by_side, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_and_compare(job_name):
        example = EXAMPLES[job_name]
        result_df = JOBS[job_name](
            spark, write_extracts(root / job_name, example.feeds, example.rates)
        )
        actual_df = result_df.filter(example.where).selectExpr(*example.columns.split())
        assert_same_rows(actual_df, example.expected)

    return side_by_side(run_and_compare)


@pytest.mark.parametrize("case", EXAMPLES)
def test_job_output_matches_expected_values(results, case):
    results[case].result()
