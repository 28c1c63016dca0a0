"""Test parsing of individual feed values."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.made_up_feeds import frame
from tillbook.feeds import CUSTOMERS, PRODUCTS, SALES, TARGETS
from tillbook.functions.arithmetic import prorate_to_cents

JANUARY_5 = date(2025, 1, 5)
MARCH = date(2025, 3, 1)

# The malformed values are synthetic test data.
PARSING_CASES = {
    "currency": {" eur": "EUR", "\teur": "\tEUR", "": ""},
    "channel": {
        " Market Place": "marketplace",
        "STORE": "retail store",
        " Online ": "online",
        "Store\u00a0": "store\u00a0",
    },
    "region": {"HH": "Hamburg", "north": "Nord", "SÜD": "Süd", " ost ": " ost "},
    "customer_segment": {" vip": "VIP", "RETURNING": "Returning", "partner": "partner"},
    "product_category": {
        "Home & Living ": "Home",
        "OFFICE": "Office",
        " Garden": " Garden",
    },
    "active_flag": {" Yes": True, "1": True, "0": False, "N": False, "true": None},
    "order_date": {
        **dict.fromkeys(["05.01.2025", "2025-01-05", "2025/01/05"], JANUARY_5),
        **dict.fromkeys(
            ["5.1.2025", "05.01.25", " 2025-01-05", "2025-01-05\n", "31.02.2025"]
        ),
        **dict.fromkeys(
            ["2025-01-05 10:00:00", "+2025-01-05", "0000-01-01", "٢٠٢٥-01-05"]
        ),
        "29.02.2024": date(2024, 2, 29),
    },
    "target_month": {
        **dict.fromkeys(["03/2025", "2025-03"], MARCH),
        **dict.fromkeys(["3/2025", "2025/03", "2025-03-01", "13/2025"]),
    },
    "discount_pct": {
        **dict.fromkeys(["0.10", "10%", "0,10", " 10 %", "%1%0"], Decimal("0.1")),
        **dict.fromkeys(["abc", "", "%", "1,000.5"]),
        "12,5%": Decimal("0.125"),
        "33.33335%": Decimal("0.333334"),
        "10": Decimal(10),
    },
    "units": {
        " 7\t": 7,
        "+007": 7,
        "-1": -1,
        **dict.fromkeys(["2.0", "1e2", "2147483648", "1\0"]),
    },
    "unit_price": {
        "1.005": Decimal("1.01"),
        "0.004": Decimal(0),
        "1.5E2": Decimal(150),
        **dict.fromkeys(["1e-9999", "1e-10000", "0.0e99999999999"], Decimal(0)),
        "1e10000": None,
        **dict.fromkeys(["1,5", "123456789", "99999999.995", "NaN", "1d", "."]),
    },
}
PARSERS = {**SALES.readers, **CUSTOMERS.readers, **PRODUCTS.readers, **TARGETS.readers}

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
day_month_year = st.tuples(st.integers(0, 32), st.integers(0, 13), st.integers(0, 9999))


def read(spark, column, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", PARSERS[column](F.col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", PARSING_CASES)
def test_parsing_is_independent_of_ansi_mode(spark, configure, column, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = PARSING_CASES[column] | {None: None}
    assert read(spark, column, expected) == expected


@few_large_examples
@given(st.lists(st.text("00123459..e+- ,", max_size=6), min_size=60, unique=True))
def test_price_parsing_matches_python_decimal(spark, texts):
    def parse_price(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        in_range = abs(Decimal(text)) < Decimal("99999999.995")
        return (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
        )

    texts = [text for text in texts if not re.search(r"e\+?0*[1-9]\d", text)]
    assert read(spark, "unit_price", texts) == {
        text: parse_price(text) for text in texts
    }


@few_large_examples
@given(st.lists(day_month_year, min_size=40))
def test_date_parsing_matches_python_strptime(spark, date_parts):
    def parse_date(text):
        try:
            return datetime.strptime(text, "%d.%m.%Y").date()
        except ValueError:
            return None

    texts = ["{:02d}.{:02d}.{:04d}".format(*parts) for parts in date_parts]
    assert read(spark, "order_date", texts) == {
        text: parse_date(text) for text in texts
    }


def test_proration_rounds_once_half_away_from_zero(spark):
    cases = {
        (Decimal("0.01"), 1, 2): Decimal("0.01"),
        (Decimal("0.01"), -1, 2): Decimal("-0.01"),
        (Decimal("0.01499999"), 1, 3): Decimal("0.00"),
        (Decimal("123456789012345.67"), 999_999, 1_000_000): Decimal(
            "123456665555556.66"
        ),
    }
    df = frame(spark, "amount decimal(38,10), part bigint, whole bigint", list(cases))
    shares = df.select(prorate_to_cents(*map(F.col, df.columns))).collect()
    assert [share for (share,) in shares] == list(cases.values())
