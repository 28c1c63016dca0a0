"""Lenient reparsing of order lines that were rejected only for their formatting.

The repaired values are suggestions for the data provider to confirm. Silver never uses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.audits.rejects import find_rejected_sales
from tillbook.feeds import DELIVERED_AT, SALES
from tillbook.functions.parsing import to_decimal, to_integer
from tillbook.operators.joins import anti_join
from tillbook.operators.validation import filter_valid
from tillbook.plans.cleaning import LINE_KEY, get_valid_sales_for_lines, typed_columns
from tillbook.plans.fact import with_sale_measures
from tillbook.session import materialize

# Nearly all lines arrive within this delay. Used only to break ties between candidate dates.
TYPICAL_DELAY_DAYS = 31

_DATE_PARTS_PATTERN = (
    r"\A *(\d{1,4})[./-](\d{1,2})[./-](\d{1,4})(?:[ T]\d\d:\d\d(?::\d\d)?)? *\z"
)
# Regex group indices of (year, month, day) for each supported date order.
_FIELD_ORDERS = ((1, 2, 3), (3, 2, 1), (3, 1, 2))
_ZERO_FRACTION_PATTERN = r"\A *(\d+)[.,]00? *\z"
_CURRENCY_AMOUNT_PATTERN = r"\A *(\d+(?:[.,]\d\d?)?) *[€$£]? *\z"


def resolve_ambiguous_date(text: Column, delivered_on: Column) -> Column:
    """Parse a date in any supported field order, accepting a sole valid candidate at any delay.

    With several candidates, pick the only one on or before the delivery date, or else the only one
    in the month before it. Return null if the date is still ambiguous.
    """

    def parse_candidate(field_order: tuple[int, int, int]) -> Column:
        year, month, day = (
            to_integer(F.regexp_extract(text, _DATE_PARTS_PATTERN, n))
            for n in field_order
        )
        full_year = F.when(year < 100, year + 2000).otherwise(year)
        return F.format_string("%d-%d-%d", full_year, month, day).try_cast("date")

    def single_or_null(dates: Column) -> Column:
        return F.when(F.size(dates) == 1, dates[0])

    candidates = F.array_distinct(
        F.array_compact(F.array(*map(parse_candidate, _FIELD_ORDERS)))
    )
    past_dates = F.filter(candidates, lambda day: day <= delivered_on)
    recent_dates = F.filter(
        past_dates, lambda day: F.datediff(delivered_on, day) <= TYPICAL_DELAY_DAYS
    )
    return F.coalesce(
        single_or_null(candidates),
        single_or_null(past_dates),
        single_or_null(recent_dates),
    )


def find_repairable_sales(raw_sales: DataFrame) -> DataFrame:
    """Find lines missing from silver that become valid once their formatting is repaired.

    Dates may be padded, short, month-first or include a time; units may end in ``.0``; prices may
    have a decimal comma or a currency symbol. Missing or impossible values are never imputed.
    """
    price = F.regexp_extract("unit_price", _CURRENCY_AMOUNT_PATTERN, 1)
    fallbacks = {
        "order_date": resolve_ambiguous_date(
            F.col("order_date"), F.to_date(DELIVERED_AT)
        ),
        "units": to_integer(F.regexp_extract("units", _ZERO_FRACTION_PATTERN, 1)),
        "unit_price": to_decimal(F.translate(price, ",", ".")),
    }
    parsed_columns = typed_columns(SALES)
    repaired_columns = {
        name: F.coalesce(parsed_columns[name], value)
        for name, value in fallbacks.items()
    }
    repair_flags = {
        f"{name}_mended": parsed_columns[name].isNull() for name in fallbacks
    }
    reparsed = materialize(find_rejected_sales(raw_sales)).withColumns(
        parsed_columns | repaired_columns | repair_flags
    )
    repaired = materialize(
        filter_valid(reparsed, SALES.rules)
        .groupBy(*SALES.columns)
        .agg(*[F.bool_or(name).alias(name) for name in repair_flags])
    )
    missing_from_silver = anti_join(
        repaired, get_valid_sales_for_lines(raw_sales, repaired), LINE_KEY
    )
    return with_sale_measures(missing_from_silver).select(
        *SALES.columns, "sales_net_revenue", *repair_flags
    )
