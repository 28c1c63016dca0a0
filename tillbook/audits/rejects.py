"""Audits of rows excluded from silver as invalid, conflicting or duplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import DELIVERED_AT, RETURNS, SALES, Feed
from tillbook.operators.joins import lookup, semi_join
from tillbook.operators.validation import (
    ValidationRule,
    violates_any_rule,
    filter_rejected,
)
from tillbook.plans.cleaning import LINE_KEY, standardize_feed, valid_rows

# The returns feed's own rules, plus those that depend on the matching sale.
RETURN_RULES = (
    ValidationRule("unknown_line", "sale_valid", "IS NULL"),
    ValidationRule("sale_rejected", "sale_valid", "= false"),
    *(rule for rule in RETURNS.rules if rule.column == "return_qty"),
    ValidationRule("qty_above_sold", "units_sold", "< return_qty"),
    *(rule for rule in RETURNS.rules if rule.column != "return_qty"),
)


def _parse_keeping_raw(raw_df: DataFrame, feed: Feed) -> DataFrame:
    return standardize_feed(raw_df.withColumn("_sent", F.struct("*")), feed)


def find_rejected_sales(raw_sales: DataFrame) -> DataFrame:
    """Return invalid order lines with their raw values and all failed rules."""
    rejected = filter_rejected(_parse_keeping_raw(raw_sales, SALES), SALES.rules)
    return rejected.select("_sent.*", "failed_rules")


def find_rejected_returns(raw_returns: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Return invalid returns with their raw values and all failed rules."""
    is_valid = ~violates_any_rule(SALES.rules)
    sales_by_line = (
        standardize_feed(semi_join(raw_sales, raw_returns, LINE_KEY), SALES)
        .groupBy(*LINE_KEY)
        .agg(
            F.bool_or(is_valid).alias("sale_valid"),
            F.max(F.when(is_valid, F.col("units"))).alias("units_sold"),
        )
    )
    returns_with_sales = lookup(
        _parse_keeping_raw(raw_returns, RETURNS), sales_by_line, LINE_KEY
    )
    return filter_rejected(returns_with_sales, RETURN_RULES).select(
        "_sent.*", "failed_rules"
    )


def find_conflicting_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Find master data ids with conflicting records and list the columns that differ."""

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return (F.min(name) != F.max(name)) | is_partly_null

    records = standardize_feed(raw_df, feed).filter(F.col(feed.key).isNotNull())
    attributes = sorted(set(feed.columns) - {feed.key})
    differing_columns = F.concat_ws(
        ",", *[F.when(has_conflict(name), name) for name in attributes]
    )
    return (
        records.groupBy(*feed.columns)
        .count()
        .groupBy(F.lit(feed.name).alias("feed"), F.col(feed.key).alias("master_id"))
        .agg(
            F.count("*").alias("versions"),
            F.sum("count").alias("raw_rows"),
            differing_columns.alias("differing_columns"),
        )
        .filter("versions > 1")
    )


def find_duplicate_sales(raw_sales: DataFrame) -> DataFrame:
    """Find duplicated valid order lines, with copy and raw variant counts and delivery times.

    Ids are never normalized, so duplicates have the same id hash. Counting these hashes filters
    out most rows before any parsing or grouping by all columns.
    """
    id_columns = [name for name in SALES.columns if name not in SALES.readers]
    hashed = raw_sales.withColumn("_ids", F.xxhash64(*id_columns))
    candidates = lookup(
        hashed, hashed.groupBy("_ids").count().filter("count > 1"), ["_ids"], "inner"
    )
    raw_variants = candidates.groupBy(*SALES.columns).agg(
        F.count("*").alias("copies"),
        F.min(DELIVERED_AT).alias("first_delivered_at"),
        F.max(DELIVERED_AT).alias("last_delivered_at"),
    )
    return (
        valid_rows(raw_variants, SALES)
        .groupBy(*SALES.columns)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("spellings"),
            F.min("first_delivered_at").alias("first_delivered_at"),
            F.max("last_delivered_at").alias("last_delivered_at"),
        )
        .filter("copies > 1")
    )
