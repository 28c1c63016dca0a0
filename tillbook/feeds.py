"""Definitions of the five retail feeds: columns, column parsers and validation rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column

from tillbook.functions.labels import (
    to_code,
    translate,
    translate_or_keep,
    translate_or_normalize,
)
from tillbook.functions.parsing import (
    to_date,
    to_decimal,
    to_fraction,
    to_integer,
    to_month,
)
from tillbook.operators.validation import ValidationRule

# Lineage columns record a row's arrival time and source. They are excluded from row comparisons.
DELIVERED_AT = "delivered_at"
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
LINEAGE_COLUMNS = (DELIVERED_AT, INGESTED_AT, SOURCE_FILE)
# Partition column used by merges and streams. It is derived from the other columns.
LAYOUT_COLUMN = "_layout"

# Mappings from source labels (lowercased and trimmed) to canonical values.
CHANNELS = {"market place": "marketplace", "store": "retail store"}
SEGMENTS = {"new": "New", "returning": "Returning", "vip": "VIP"}
REGIONS = {
    "hh": "Hamburg",
    "hamburg": "Hamburg",
    "berlin": "Berlin",
    "nord": "Nord",
    "north": "Nord",
    "sued": "Süd",
    "süd": "Süd",
    "west": "West",
}
CATEGORIES = {
    "electronics": "Electronics",
    "home": "Home",
    "home & living": "Home",
    "lifestyle": "Lifestyle",
    "office": "Office",
}
FLAGS = {"1": True, "y": True, "yes": True, "0": False, "n": False, "no": False}


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema, parsing and validation settings for a source feed.

    Attributes:
        name: Name of the feed's directory and of its bronze and silver tables.
        columns: String columns expected in each delivery.
        readers: Parsers by column name. Columns without a parser pass through unchanged.
        numbers: Numeric columns whose parse failures fail a strict load instead of becoming null.
        rules: Validation rules applied to standardised rows.
        key: Business key column. Uniqueness is not guaranteed.
        renamed: Mapping from raw column names to their names after parsing.
    """

    name: str
    columns: tuple[str, ...]
    readers: Mapping[str, Callable[[Column], Column]]
    numbers: tuple[str, ...] = ()
    rules: tuple[ValidationRule, ...] = ()
    key: str | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def raw_schema(self) -> str:
        string_fields = ", ".join(f"{name} string" for name in self.columns)
        return f"{string_fields}, {DELIVERED_AT} timestamp_ntz"

    @property
    def silver_columns(self) -> tuple[str, ...]:
        unchanged_columns = (name for name in self.columns if name not in self.renamed)
        return (*unchanged_columns, *self.renamed.values())

    @property
    def bronze_table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver.{self.name}"

    def column_for(self, header: str) -> str:
        """Resolve a header such as ``OrderLineID`` to its column, or return it as is if unknown."""

        def normalize_name(name: str) -> str:
            return "".join(filter(str.isalnum, name.lower()))

        for name in self.columns:
            if normalize_name(header) in (
                normalize_name(name),
                normalize_name(self.renamed.get(name, name)),
            ):
                return name
        return header


SALES = Feed(
    name="sales",
    columns=(
        "order_line_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "channel",
        "units",
        "unit_price",
        "discount_pct",
        "currency",
    ),
    readers={
        "order_date": to_date,
        "channel": partial(translate_or_normalize, dictionary=CHANNELS),
        "units": to_integer,
        "unit_price": to_decimal,
        "discount_pct": to_fraction,
        "currency": to_code,
    },
    numbers=("units", "unit_price", "discount_pct"),
    rules=(
        ValidationRule("date_missing", "order_date", "IS NULL"),
        ValidationRule("units_missing", "units", "IS NULL"),
        ValidationRule("units_not_positive", "units", "<= 0"),
        ValidationRule("price_missing", "unit_price", "IS NULL"),
        ValidationRule("price_not_positive", "unit_price", "<= 0"),
        ValidationRule("discount_missing", "discount_pct", "IS NULL"),
        ValidationRule("discount_negative", "discount_pct", "< 0"),
        ValidationRule("discount_above_one", "discount_pct", "> 1"),
    ),
    key="order_line_id",
)

CUSTOMERS = Feed(
    name="customers",
    columns=(
        "customer_id",
        "customer_segment",
        "region",
        "signup_date",
        "country",
        "email",
        "loyalty_card",
    ),
    readers={
        "customer_segment": partial(translate_or_keep, dictionary=SEGMENTS),
        "region": partial(translate_or_keep, dictionary=REGIONS),
        "signup_date": to_date,
        "country": to_code,
    },
    key="customer_id",
)

PRODUCTS = Feed(
    name="products",
    columns=(
        "product_id",
        "product_name",
        "product_category",
        "active_flag",
        "standard_unit_cost",
        "list_price",
    ),
    readers={
        "product_category": partial(translate_or_keep, dictionary=CATEGORIES),
        "active_flag": partial(translate, dictionary=FLAGS),
        "standard_unit_cost": to_decimal,
        "list_price": to_decimal,
    },
    numbers=("standard_unit_cost", "list_price"),
    key="product_id",
)

RETURNS = Feed(
    name="returns",
    columns=(
        "order_line_id",
        "return_date",
        "return_qty",
        "refund_amount",
        "return_reason",
    ),
    readers={
        "return_date": to_date,
        "return_qty": to_integer,
        "refund_amount": to_decimal,
    },
    numbers=("return_qty", "refund_amount"),
    rules=(
        ValidationRule("qty_missing", "return_qty", "IS NULL"),
        ValidationRule("qty_not_positive", "return_qty", "<= 0"),
        ValidationRule("date_missing", "return_date", "IS NULL"),
        ValidationRule("refund_missing", "refund_amount", "IS NULL"),
    ),
)

TARGETS = Feed(
    name="monthly_targets",
    columns=("target_month", "channel", "revenue_target", "gross_margin_target_pct"),
    readers={
        "target_month": to_month,
        "revenue_target": partial(to_decimal, precision=12, scale=2),
        "gross_margin_target_pct": partial(to_decimal, precision=10, scale=4),
    },
    numbers=("revenue_target", "gross_margin_target_pct"),
    renamed={"target_month": "month"},
)

FEEDS = (SALES, CUSTOMERS, PRODUCTS, RETURNS, TARGETS)
