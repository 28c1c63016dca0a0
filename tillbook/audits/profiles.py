"""Data profiling for the raw feeds: column values, value formats and delivery delays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.feeds import CUSTOMERS, DELIVERED_AT, RETURNS, SALES, TARGETS, Feed
from tillbook.functions.arithmetic import coalesce_zero, ratio, sum_if
from tillbook.functions.parsing import (
    MONTH_FORMATS,
    date_notation,
    fraction_notation,
    to_date,
)
from tillbook.functions.periods import truncate_to_month
from tillbook.operators.joins import union_by_name

FORMAT_DETECTORS = {
    SALES: {"order_date": date_notation, "discount_pct": fraction_notation},
    CUSTOMERS: {"signup_date": date_notation},
    RETURNS: {"return_date": date_notation},
    TARGETS: {"target_month": partial(date_notation, formats=MONTH_FORMATS)},
}
EVENT_DATE_COLUMNS = {SALES: "order_date", RETURNS: "return_date"}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each ``raw_value`` per string column, in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def profile_columns(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each string column: null, blank, padded and distinct counts, max length and mode."""

    def count_feed_values(feed: Feed) -> DataFrame:
        # Add a zero-count row per column so that an empty feed's columns still appear in the profile.
        column_names = F.explode(F.lit(list(feed.columns))).alias("column_name")
        placeholders = (
            raw_feeds[feed].sparkSession.range(1, numPartitions=1).select(column_names)
        )
        counts = [
            value_counts(raw_feeds[feed], feed.columns),
            placeholders.withColumn("row_count", F.lit(0)),
        ]
        return union_by_name(counts).withColumn("feed", F.lit(feed.name))

    value = F.col("raw_value")
    is_blank = F.trim(value) == ""
    sort_key = F.struct((-F.col("row_count")).alias("negated_count"), value)
    most_frequent = F.min(F.when(value.isNotNull(), sort_key))
    return (
        union_by_name(map(count_feed_values, raw_feeds))
        .groupBy("feed", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_if(value.isNull(), "row_count").alias("null_count"),
            sum_if(is_blank, "row_count").alias("blank_count"),
            sum_if(~is_blank & (F.trim(value) != value), "row_count").alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["raw_value"].alias("top_value"),
            coalesce_zero(-most_frequent["negated_count"]).alias("top_count"),
        )
    )


def profile_formats(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count date, month and discount values by format and delivery month."""

    def detect_feed_formats(feed: Feed) -> DataFrame:
        def detect_column_format(name: str) -> Column:
            raw_value = F.col(name)
            return (
                F.when(raw_value.isNull(), "missing")
                .when(feed.readers[name](raw_value).isNull(), "unreadable")
                .otherwise(FORMAT_DETECTORS[feed][name](raw_value))
                .alias(name)
            )

        month = truncate_to_month(DELIVERED_AT).alias("delivery_month")
        detected_formats = raw_feeds[feed].select(
            month, *map(detect_column_format, FORMAT_DETECTORS[feed])
        )
        return detected_formats.unpivot(
            "delivery_month", None, "column_name", "notation"
        )

    column_month_window = Window.partitionBy("column_name", "delivery_month")
    return (
        union_by_name(map(detect_feed_formats, raw_feeds))
        .groupBy("column_name", "delivery_month", "notation")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share", ratio("row_count", F.sum("row_count").over(column_month_window))
        )
    )


def profile_delivery_delays(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Summarize the delay in days between event and delivery, by feed and delivery month.

    Percentiles are exact. They are computed from a histogram of row counts per delay, whose size
    is bounded by the date range.
    """
    delays = union_by_name(
        df.select(
            F.lit(feed.name).alias("feed"),
            truncate_to_month(DELIVERED_AT).alias("delivery_month"),
            F.datediff(
                F.to_date(DELIVERED_AT), to_date(F.col(EVENT_DATE_COLUMNS[feed]))
            ).alias("delay"),
        )
        for feed, df in raw_feeds.items()
    )
    month_window = Window.partitionBy("feed", "delivery_month")
    histogram = (
        delays.groupBy("feed", "delivery_month", "delay")
        .agg(F.count("delay").alias("rows"))
        .filter("rows > 0")
        .withColumn("rows_so_far", F.sum("rows").over(month_window.orderBy("delay")))
        .withColumn("all_rows", F.sum("rows").over(month_window))
    )

    def delay_percentile(percent: int) -> Column:
        reaches_percentile = F.col("rows_so_far") * 100 >= F.col("all_rows") * percent
        return F.min(F.when(reaches_percentile, F.col("delay")))

    return histogram.groupBy("feed", "delivery_month").agg(
        F.sum("rows").alias("row_count"),
        sum_if(F.col("delay") > 1, "rows").alias("late_rows"),
        delay_percentile(50).alias("median_delay_days"),
        delay_percentile(99).alias("p99_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )
