"""Transformations from raw feed data to silver rows. Nothing here reads or writes a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import LINEAGE_COLUMNS, RETURNS, SALES, TARGETS, Feed
from tillbook.functions.arithmetic import coalesce_zero
from tillbook.functions.names import quoted
from tillbook.operators.duplicates import (
    deduplicate,
    deduplicate_by_key,
    drop_conflicts,
    split_duplicate_candidates,
)
from tillbook.operators.joins import (
    filter_by_parent,
    filter_by_parent_keep_orphans,
    union_by_name,
)
from tillbook.operators.routing import (
    RoutedRows,
    is_large,
    sparse_semi_join,
    split_by_keys,
)
from tillbook.operators.validation import filter_valid
from tillbook.session import materialize

LINE_KEY = ("order_line_id",)
RETURN_QTY_CONDITION = "return_qty <= units_sold"


class UnreadableNumbers(ValueError):
    """Raised when a strict load finds an unparseable value in a numeric column."""


@cache
def typed_columns(feed: Feed) -> dict[str, Column]:
    """Return each column's parsing expression. Cached, as each takes hundreds of JVM calls."""
    return {name: parser(F.col(name)) for name, parser in feed.readers.items()}


def standardize_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    """Standardize labels and parse values in every row of a feed. Other columns pass through."""
    return raw.withColumns(typed_columns(feed))


def valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed rows that pass the feed's validation rules, including duplicates."""
    return filter_valid(standardize_feed(raw, feed), feed.rules)


def deduplicate_valid_rows(
    raw: DataFrame, feed: Feed, ignore_cols: Sequence[str] = LINEAGE_COLUMNS
) -> RoutedRows:
    """Validate and deduplicate sales or returns."""
    return deduplicate_by_key(
        raw, partial(valid_rows, feed=feed), LINE_KEY, ignore_cols
    )


def clean_sales(
    raw: DataFrame, ignore_cols: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Return the distinct valid order lines. Differing rows that share a line id are all kept."""
    return deduplicate_valid_rows(raw, SALES, ignore_cols).rows


def clean_master_data(
    raw: DataFrame, feed: Feed, ignore_cols: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Deduplicate customer or product records and drop ids with conflicting records.

    Records with a unique id have no duplicates or conflicts, so large feeds skip shuffling them.
    """
    if not is_large(raw):
        return drop_conflicts(standardize_feed(raw, feed), [feed.key], ignore_cols)
    duplicate_candidates, unique_rows = (
        standardize_feed(df, feed) for df in split_duplicate_candidates(raw, [feed.key])
    )
    return union_by_name(
        [unique_rows, drop_conflicts(duplicate_candidates, [feed.key], ignore_cols)]
    )


def get_valid_sales_for_lines(raw_sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the valid sales for the line ids in ``lines``, without parsing the other rows."""
    return valid_rows(sparse_semi_join(raw_sales, lines, LINE_KEY), SALES)


def max_units_sold_per_line(sales: DataFrame) -> DataFrame:
    """Return the maximum ``units`` across each order line's sales rows as ``units_sold``."""
    return sales.groupBy(*LINE_KEY).agg(F.max("units").alias("units_sold"))


def filter_returns_within_units_sold(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Keep the returns whose line sold at least as many units. Each is checked independently.

    ``sales`` is aggregated by line, so it should be filtered to the returned lines beforehand.
    """
    return filter_by_parent(
        returns, max_units_sold_per_line(sales), LINE_KEY, RETURN_QTY_CONDITION
    )


def clean_returns(
    raw: DataFrame, sales: DataFrame, ignore_cols: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Keep the distinct valid returns that match a valid ``sales`` row with at least as many units.

    For a large feed, only line ids and quantities are shuffled to find the few lines whose largest
    return exceeds the units sold. The returns on those lines are then checked individually.
    """
    returns = deduplicate_valid_rows(raw, RETURNS, ignore_cols).rows
    if not is_large(raw):
        return filter_returns_within_units_sold(returns, sales)
    return_quantities = standardize_feed(raw, RETURNS).select(*LINE_KEY, "return_qty")
    over_returned_lines = materialize(
        union_by_name([return_quantities, sales.select(*LINE_KEY, "units")])
        .groupBy(*LINE_KEY)
        .agg(
            F.max("return_qty").alias("return_qty"),
            coalesce_zero(F.max("units")).alias("units_sold"),
        )
        .filter(f"NOT ({RETURN_QTY_CONDITION})")
        .drop("return_qty")
    )
    returns_to_check, valid_returns = split_by_keys(
        returns.filter("order_line_id IS NOT NULL"), over_returned_lines, LINE_KEY
    )
    return union_by_name(
        [
            valid_returns,
            filter_by_parent_keep_orphans(
                returns_to_check, over_returned_lines, LINE_KEY, RETURN_QTY_CONDITION
            ),
        ]
    )


def prepare_returns_for_fact(raw: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Clean the returns but keep those without a valid sale, as they never join to a fact row.

    Every valid sale has at least one unit, so only the few multi-unit returns are looked up.
    """
    multi_unit_returns = standardize_feed(raw, RETURNS).filter("return_qty > 1")
    units_sold = max_units_sold_per_line(
        get_valid_sales_for_lines(raw_sales, multi_unit_returns)
    )
    return filter_by_parent_keep_orphans(
        deduplicate(valid_rows(raw, RETURNS), LINEAGE_COLUMNS),
        units_sold,
        LINE_KEY,
        RETURN_QTY_CONDITION,
    )


def clean_targets(raw: DataFrame) -> DataFrame:
    """Parse the targets without dropping rows or standardizing channel names."""
    # Rename any extra source column called "month" so it cannot collide with the parsed month.
    renames = {"month": "sent_month", **TARGETS.renamed}
    typed_df = standardize_feed(raw, TARGETS).withColumnsRenamed(renames)
    return typed_df.select(
        *[quoted(name) for name in typed_df.columns if name != "month"], "month"
    )


def find_unparseable_numbers(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each raw value in a numeric column that parses to null, with its row count."""
    unparseable_cols = [
        F.when(feed.readers[name](F.col(name)).isNull(), F.col(name)).alias(name)
        for name in feed.numbers
    ]
    values_by_column = F.create_map(
        *[arg for name in feed.numbers for arg in (F.lit(name), name)]
    )
    return (
        raw.select(*unparseable_cols)
        .select(F.explode(values_by_column).alias("column_name", "raw_value"))
        .filter("raw_value IS NOT NULL")
        .groupBy(F.lit(feed.name).alias("feed"), "column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def require_parseable_numbers(raw: DataFrame, feed: Feed) -> None:
    """Raise :class:`UnreadableNumbers`, with examples, if a numeric value fails to parse."""
    if not feed.numbers:
        return
    examples = (
        find_unparseable_numbers(raw, feed)
        .orderBy(F.desc("row_count"), "raw_value")
        .take(5)
    )
    if examples:
        details = ", ".join(
            f"{row.column_name}={row.raw_value!r} ({row.row_count}x)"
            for row in examples
        )
        raise UnreadableNumbers(
            f"The {feed.name} feed has unreadable numbers: {details}"
        )
