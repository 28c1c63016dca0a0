"""Test data builders for feeds. All rows, addresses and malformed values are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.feeds import (
    CUSTOMERS,
    DELIVERED_AT,
    FEEDS,
    PRODUCTS,
    RETURNS,
    SALES,
    TARGETS,
    Feed,
)

Rows = Sequence[dict]
Files = Mapping[tuple[str, str], Sequence[str]]

DEFAULT_DELIVERED_AT = datetime(2025, 1, 6, 2, 10)
DEFAULT_VALUES = {
    SALES: ("L1", "O1", "C1", "P1", "2025-01-05", "online", "2", "10.00", "0", "EUR"),
    CUSTOMERS: ("C1", "new", "west", "2024-05-01", "DE", None, None),
    PRODUCTS: ("P1", "Lamp", "home", "y", "4.00", "10.00"),
    RETURNS: ("L1", "2025-01-20", "1", "10.00", None),
    TARGETS: ("2025-01", "online", "100", "0.4"),
}
RATES = Feed("exchange_rates", ("rate_date", "currency", "eur_per_unit"), readers={})
EDGE_CASE_RATES = [
    *[
        ("10.12.2024", " chf", rate, DEFAULT_DELIVERED_AT)
        for rate in ("1.05", "1.05", "1.0499995", "0.9")
    ],
    *[
        ("2025/09/20", "CHF", rate, DEFAULT_DELIVERED_AT)
        for rate in ("1.123457", "0", "-1", "1,5", None)
    ],
    ("2025-09-20", "CHF", "9", DEFAULT_DELIVERED_AT - timedelta(1)),
    *[
        (day, "CHF", "7", DEFAULT_DELIVERED_AT)
        for day in (None, "5.1.2025", "31.02.2025")
    ],
    *[
        ("2024-01-01", currency, "2", DEFAULT_DELIVERED_AT)
        for currency in ("EUR", "USD", None)
    ],
]


def make_row(feed: Feed, **changes) -> dict:
    """Return the feed's valid default raw row with ``changes`` applied as overrides."""
    return (
        dict(zip(feed.columns, DEFAULT_VALUES[feed]))
        | {DELIVERED_AT: DEFAULT_DELIVERED_AT}
        | changes
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_raw_df(spark: SparkSession, feed: Feed, rows: Rows) -> DataFrame:
    return frame(spark, feed.raw_schema, [tuple(row.values()) for row in rows])


def write_rows(path: Path, feed: Feed, rows: Rows) -> None:
    column_names = dict.fromkeys(
        [*feed.columns, *(name for row in rows for name in row)]
    )
    string_fields = [
        (name, pa.string()) for name in column_names if name != DELIVERED_AT
    ]
    schema = pa.schema([*string_fields, (DELIVERED_AT, pa.timestamp("us"))])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extracts(
    output_dir: Path, feeds: Mapping[Feed, Rows], rates: Sequence[tuple] = ()
) -> str:
    """Write all five extracts and the exchange rates. Omitted feeds are written with no rows."""
    rate_rows = [dict(zip((*RATES.columns, DELIVERED_AT), rate)) for rate in rates]
    write_rows(output_dir / "exchange_rates.parquet", RATES, rate_rows)
    for feed in FEEDS:
        write_rows(output_dir / f"{feed.name}_raw.parquet", feed, feeds.get(feed, []))
    return str(output_dir)


def write_feed_lines(output_dir: Path, files: Files) -> None:
    schema = pa.schema(
        {
            "feed": "string",
            "file_name": "string",
            "line_no": "int64",
            "line_text": "string",
        }
    )
    records = [
        dict(zip(schema.names, (feed, file_name, line_no, line_text)))
        for (feed, file_name), lines in files.items()
        for line_no, line_text in enumerate(lines, start=1)
    ]
    pq.write_table(
        pa.Table.from_pylist(records[::-1], schema), output_dir / "feed_lines.parquet"
    )


def generate_malformed_feed_lines() -> Files:
    """Return CSV lines by feed and file, covering every structural defect ingestion must handle."""
    header = ",".join(SALES.columns)
    line = ",".join(DEFAULT_VALUES[SALES])
    return {
        ("sales", "plain.csv"): [
            header,
            line,
            "",
            line,
            header,
            "L2,O2",
            f"{line},surplus",
            ",,,",
        ],
        ("sales", "March (2) 100%+[a].csv"): [
            " \t",
            '\ufeff"units","order_line_id","export_batch","unit_price","order_date",discount_pct',
            '"3"," L3 ","7","5.5",05.01.2025,"0,1"',
            '"","say \\"hi\\", twice",,1',
        ],
        ("sales", "_only header.csv"): [header],
        ("sales", ".blank"): ["", "  "],
        ("products", "products.csv.gz"): [
            "\ufeffproduct_id,standard_unit_cost,,X",
            "P1,4,x,y",
        ],
        ("monthly_targets", "a/b.csv"): [
            ",".join(TARGETS.columns),
            "01/2025,Online,100,0.4",
        ],
        ("stock", "plain.csv"): ["product_id,on_hand", "P1,4"],
    }


EDGE_CASE_IDS = (None, "", " ", "0", "p1", " P1", "007", "7", "🛒", "\uffff")
EDGE_CASE_NUMBERS = (
    *(None, "", " ", "n/a", "9" * 12),
    *("0", "-1", "+2", "\t3 ", "2.0", "1e1", "1,5", "0.004", "4.50 €"),
)
EDGE_CASE_DATES = (
    *(None, "", "31.02.2025", "5.1.2025", " 2025-01-05", "09/14/2025", "01.10.25"),
    *("01.01.1970", "0001-01-01", "9999/11/30"),
)
CHANNELS = (
    "Online",
    " online ",
    "ONLINE",
    "Market Place",
    "store",
    "onlin",
    "phone",
    "",
    None,
)
DISCOUNTS = (
    "0",
    "0.00",
    "10%",
    "0,1",
    " 12,5 %",
    "0.3",
    "0.45",
    "1",
    "33.3333%",
    "10",
    "-5%",
)
FIRST_DAY = date(2024, 11, 25)


class _FeedGenerator:
    """Generates rows with some malformed values, using low-cardinality IDs and dates to force key collisions."""

    def __init__(self, seed: int):
        self._random = Random(seed)

    def pick(self, *values):
        return self._random.choice(values)

    def mostly(self, value: object, edge_cases: Sequence[str | None]) -> str | None:
        return self.pick(*edge_cases) if self._random.random() < 0.06 else str(value)

    def id(self, prefix: str, cardinality: int) -> str | None:
        """Return a random ID, skewed so that about a third of the results share one hot key."""
        number = self.pick(
            1, self._random.randrange(cardinality), self._random.randrange(cardinality)
        )
        return self.mostly(f"{prefix}{number}", EDGE_CASE_IDS)

    def number(self, *values: object) -> str | None:
        return self.mostly(self.pick(*values), EDGE_CASE_NUMBERS)

    def rows(self, feed: Feed, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            day = FIRST_DAY + timedelta(self.pick(*range(45), *range(270, 400)))
            date_format = self.pick("%d.%m.%Y", "%Y-%m-%d", "%Y/%m/%d")
            values = getattr(self, feed.name)(
                self.mostly(day.strftime(date_format), EDGE_CASE_DATES)
            )
            for _ in range(self.pick(1, 1, 1, 1, 2, 3)):
                delivery_date = day + timedelta(self.pick(-3, 1, 1, 1, 1, 6, 40, 320))
                delivered_at = datetime.combine(delivery_date, time(self.pick(0, 14)))
                rows.append(
                    dict(zip(feed.columns, values)) | {DELIVERED_AT: delivered_at}
                )
        return rows

    def sales(self, day: str | None) -> tuple:
        ids = (self.id("L", 300), self.id("O", 60), self.id("C", 50), self.id("P", 45))
        amounts = (self.number(1, 1, 2, 3, 7), self.number("9.99", 10, "12.505", 120))
        currency = self.pick("EUR", "EUR", " eur", "chf", None)
        return (
            *ids,
            day,
            self.pick(*CHANNELS),
            *amounts,
            self.number(*DISCOUNTS),
            currency,
        )

    def returns(self, day: str | None) -> tuple:
        reason = self.pick(
            None, "", "Too small", " too  small.", 'said "no",\nthen left 😠'
        )
        return (
            self.id("L", 330),
            day,
            self.number(1, 1, 2, 5),
            self.number(5, "9.99", -4),
            reason,
        )

    def products(self, _: str | None) -> tuple:
        name = self.pick("Desk lamp", "USB cable", 'cable 12"', "", None)
        category = self.pick(
            "home", "Home & Living", "OFFICE", "Garden", " Garden", "ofice", None
        )
        flag = self.pick("Y", "yes ", "1", "no", "true", None)
        return (
            self.id("P", 50),
            name,
            category,
            flag,
            self.number(4, "6.5"),
            self.number(10, 12),
        )

    def customers(self, day: str | None) -> tuple:
        segment = self.pick("new", "VIP ", "vipp", None)
        region = self.pick("HH", "SÜD", "Su\u0308d", "ost")
        country = self.pick("de", None)
        email = self.mostly(
            f"Person{self.pick(*range(60))}@example.com ", EDGE_CASE_IDS
        )
        return self.id("C", 70), segment, region, day, country, email, self.id("K", 300)

    def monthly_targets(self, _: str | None) -> tuple:
        month = self.pick(
            "12/2024", "2025-09", "09/2025", "2025-10", "2025-11", "3/2025", None
        )
        return (
            month,
            self.pick(*CHANNELS),
            self.number(300, 5000),
            self.number("0.4", "40%"),
        )


def generate_edge_case_feeds(seed: int = 1) -> dict[Feed, list[dict]]:
    """Generate small feeds with nulls, duplicate rows, duplicate keys, key skew and maximum values."""
    generator = _FeedGenerator(seed)
    counts = {SALES: 700, RETURNS: 250, PRODUCTS: 70, CUSTOMERS: 90, TARGETS: 40}
    feeds = {feed: generator.rows(feed, count) for feed, count in counts.items()}
    max_values = {"order_line_id": "max", "product_id": "max", "units": "2147483647"}
    feeds[SALES].append(
        make_row(SALES, **max_values, unit_price="99999999.99", discount_pct="0.0001%")
    )
    feeds[PRODUCTS] += [
        make_row(PRODUCTS, product_id="max", standard_unit_cost="-99999999.99"),
        make_row(PRODUCTS, product_id="P2", list_price="1"),
        make_row(PRODUCTS, product_id="P2", list_price="2"),
    ]
    return feeds
