"""Detect missing, partial and duplicate deliveries, which row-level validation cannot catch."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.feeds import DELIVERED_AT, Feed
from tillbook.operators.joins import union_by_name

SLOTS_PER_DAY = 4
BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 4
# Well below 2, so a doubled or halved delivery is detected even when a trend partly offsets it.
VOLUME_RATIO_THRESHOLD = 1.5
Z_SCORE_THRESHOLD = 4

_HOURS_PER_SLOT = 24 // SLOTS_PER_DAY


def check_delivery_volumes(
    raw_feeds: Mapping[Feed, DataFrame], as_of: date | None = None
) -> DataFrame:
    """Compare each feed's row count per delivery slot and per full day with its baseline.

    A slot is a quarter of a day, identified by ``from_hour``, which is null for daily totals. A
    feed's calendar runs from its first day to the latest delivery of any feed, or up to ``as_of``
    if that is later, so a feed that has stopped continues to be reported as ``missing``.

    The baseline, ``usual_rows``, is the median for the same slot and weekday in the preceding weeks,
    frozen at the feed's last delivery. ``status`` is ``missing``, ``low`` or ``high`` if count and
    baseline differ by a ratio above ``VOLUME_RATIO_THRESHOLD`` and the difference is statistically
    significant; ``unknown`` while there is too little history; and ``normal`` otherwise.
    """
    slot_counts = _build_slot_calendar(raw_feeds, as_of)
    daily_counts = (
        slot_counts.groupBy("feed", "delivery_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.bool_and("stopped").alias("stopped"),
            F.count("*").alias("slots"),
        )
        .filter(F.col("slots") == SLOTS_PER_DAY)
    )
    weekday_window = Window.partitionBy(
        "feed", "from_hour", F.dayofweek("delivery_date")
    )
    weekday_window = weekday_window.orderBy("delivery_date")
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    has_baseline = (
        F.count("*").over(baseline_window) >= MIN_BASELINE_WEEKS
    ) & ~F.bool_or("stopped").over(baseline_window)
    return (
        union_by_name([slot_counts, daily_counts])
        .withColumn(
            "recent",
            F.when(has_baseline, F.percentile("row_count", 0.5).over(baseline_window)),
        )
        .withColumn(
            "usual_rows", F.last("recent", ignorenulls=True).over(weekday_window)
        )
        .select("feed", "delivery_date", "from_hour", "row_count", "usual_rows")
        .withColumn("status", _classify_volume(F.col("row_count"), F.col("usual_rows")))
    )


def _build_slot_calendar(
    raw_feeds: Mapping[Feed, DataFrame], as_of: date | None
) -> DataFrame:
    """Count rows for every feed and slot, flagging slots after the last delivery as ``stopped``."""
    epoch_day = F.unix_date(F.to_date(DELIVERED_AT))
    slot = epoch_day * SLOTS_PER_DAY + F.floor(F.hour(DELIVERED_AT) / _HOURS_PER_SLOT)
    arrivals = union_by_name(
        df.select(F.lit(feed.name).alias("feed"), slot.alias("slot"))
        for feed, df in raw_feeds.items()
    )

    # The windows run over one row per feed and slot, so their size is bounded by the date range.
    feed_window = Window.partitionBy("feed").orderBy("slot")
    calendar_end = F.greatest(
        F.max("slot").over(Window.partitionBy()),
        F.unix_date(F.lit(as_of)) * SLOTS_PER_DAY - 1,
    )
    day_start_slot = F.col("slot") - F.pmod("slot", SLOTS_PER_DAY)
    span_start = F.coalesce(F.lag("slot").over(feed_window) + 1, day_start_slot)
    span_end = F.when(
        F.lead("slot").over(feed_window).isNull(), calendar_end
    ).otherwise(F.col("slot"))
    return (
        arrivals.groupBy("feed", "slot")
        .count()
        .withColumn("span", F.sequence(span_start, span_end))
        .withColumn("each", F.explode("span"))
        .selectExpr(
            "feed",
            f"date_from_unix_date(int(floor(each / {SLOTS_PER_DAY}))) AS delivery_date",
            f"int(pmod(each, {SLOTS_PER_DAY}) * {_HOURS_PER_SLOT}) AS from_hour",
            "if(each = slot, count, 0) AS row_count",
            "each > slot AS stopped",
        )
    )


def _classify_volume(row_count: Column, baseline: Column) -> Column:
    larger = F.greatest(row_count, baseline)
    smaller = F.least(row_count, baseline)
    # For a count of independent events (Poisson), the standard deviation is about its square root.
    is_significant = larger - smaller > Z_SCORE_THRESHOLD * F.sqrt(larger)
    return (
        F.when(baseline.isNull(), "unknown")
        .when((larger <= VOLUME_RATIO_THRESHOLD * smaller) | ~is_significant, "normal")
        .when(row_count == 0, "missing")
        .when(row_count < baseline, "low")
        .otherwise("high")
    )
