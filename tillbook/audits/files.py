"""Audit CSV files for malformed content that ingestion would silently pad, truncate or skip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import FEEDS
from tillbook.functions.csv_text import count_fields, parse_header, is_blank, strip_bom
from tillbook.operators.joins import lookup
from tillbook.session import materialize

FILE_KEY = ("feed", "file_name")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return the first non-blank line of each file as ``header_no`` and ``header``."""
    return (
        lines_df.filter(~is_blank(F.col("line_text")))
        .groupBy(*FILE_KEY)
        .agg(
            F.min("line_no").alias("header_no"),
            strip_bom(F.min_by("line_text", "line_no")).alias("header"),
        )
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's malformed lines and compare its header with the feed's expected columns.

    ``lines_df`` has ``feed``, ``file_name``, ``line_no`` and ``line_text``. The headers are
    materialized first so that Spark has accurate size statistics and broadcasts them in the join.
    """
    lines_df = lines_df.filter(F.col("feed").isin([feed.name for feed in FEEDS]))
    headers_df = materialize(
        extract_file_headers(lines_df).withColumn(
            "header_fields", count_fields(F.col("header"))
        )
    )
    line_text = F.col("line_text")
    is_data = ~is_blank(line_text) & (F.col("line_no") > F.col("header_no"))
    field_count_diff = F.when(is_data, count_fields(line_text) - F.col("header_fields"))
    is_repeated_header = is_data & (strip_bom(line_text) == F.col("header"))
    counts_df = (
        lookup(lines_df, headers_df, FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_blank(line_text)).alias("blank_lines"),
            F.count_if(field_count_diff < 0).alias("short_lines"),
            F.count_if(field_count_diff > 0).alias("long_lines"),
            F.count_if(is_repeated_header).alias("repeated_headers"),
        )
    )

    def format_difference(names: Column, excluded_names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(names, excluded_names)), ",")

    expected_columns = F.coalesce(
        *[
            F.when(F.col("feed") == feed.name, F.lit(list(feed.columns)))
            for feed in FEEDS
        ]
    )
    header_columns = F.array_remove(parse_header(F.coalesce("header", F.lit(""))), "")
    return lookup(counts_df, headers_df, FILE_KEY).select(
        *counts_df.columns,
        format_difference(expected_columns, header_columns).alias("missing_columns"),
        format_difference(header_columns, expected_columns).alias("extra_columns"),
    )
