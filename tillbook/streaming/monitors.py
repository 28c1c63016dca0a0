"""Streams that monitor incoming sales for high reject rates and revenue target attainment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.feeds import DELIVERED_AT, SALES
from tillbook.functions.arithmetic import coalesce_zero, ratio, sum_columns
from tillbook.incremental.upserts import find_new_rows
from tillbook.operators.joins import lookup, anti_join, union_by_name
from tillbook.operators.ordered import with_running_totals
from tillbook.operators.validation import violates_any_rule, with_pushdown_barrier
from tillbook.plans.cleaning import standardize_feed, valid_rows
from tillbook.plans.fact import with_sale_measures
from tillbook.plans.gold import BY_ORDER_MONTH
from tillbook.plans.performance import MONTH_AND_CHANNEL
from tillbook.session import materialize
from tillbook.sources.warehouse import STATE_LAYER, Warehouse
from tillbook.streaming.runner import read_feed_stream, start

REJECT_RATES_TABLE = "monitor.reject_rates"
MIN_ROWS_FOR_ALERT = 20
ALERT_ABOVE_PERCENT = 20

TARGETS_REACHED_TABLE = "monitor.targets_reached"
COUNTED_SALES_TABLE = f"{STATE_LAYER}.counted_sales"
REVENUE_TOTALS_TABLE = f"{STATE_LAYER}.revenue_totals"
THRESHOLD_PERCENTS = (50, 75, 100)


def count_daily_rejects(raw_sales: DataFrame) -> DataFrame:
    """Count total and rejected rows per channel and delivery day."""
    standardized = with_pushdown_barrier(
        standardize_feed(raw_sales, SALES), [rule.column for rule in SALES.rules]
    )
    return (
        standardized.groupBy(F.window(DELIVERED_AT, "1 day"), "channel")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(violates_any_rule(SALES.rules)).alias("rejected_rows"),
        )
        .selectExpr("window.start AS day", "channel", "row_count", "rejected_rows")
    )


def compute_reject_rates(daily_counts: DataFrame) -> DataFrame:
    """Compute each channel's reject rate over seven-day sliding windows that start every midnight.

    The sliding window replicates each input row seven times, so it is applied to the pre-aggregated
    daily counts.
    """
    has_min_rows = F.col("row_count") >= MIN_ROWS_FOR_ALERT
    exceeds_threshold = (
        F.col("rejected_rows") * 100 > F.col("row_count") * ALERT_ABOVE_PERCENT
    )
    return (
        daily_counts.groupBy(F.window("day", "7 days", "1 day"), "channel")
        .agg(*sum_columns("row_count", "rejected_rows"))
        .select(
            F.to_date("window.start").alias("window_start"),
            "channel",
            "row_count",
            "rejected_rows",
            ratio("rejected_rows", "row_count").alias("reject_rate"),
            (has_min_rows & exceeds_threshold).alias("alert"),
        )
    )


def monitor_reject_rates(
    warehouse: Warehouse, sales_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps ``monitor.reject_rates`` up to date.

    The streaming state holds two counts per day and channel, so neither the state nor the table
    grows with input volume.
    """

    def process_batch(daily_counts: DataFrame, _: int) -> None:
        warehouse.replace(REJECT_RATES_TABLE, compute_reject_rates(daily_counts))

    stream = count_daily_rejects(read_feed_stream(warehouse.spark, sales_folder, SALES))
    return start(
        stream, warehouse, REJECT_RATES_TABLE, process_batch, interval, "complete"
    )


def find_thresholds_reached(
    delivery_revenue: DataFrame, prior_totals: DataFrame, revenue_plan: DataFrame
) -> DataFrame:
    """Find the first delivery at which each month and channel reaches each target threshold.

    The running total of ``delivery_revenue`` is computed across tasks and added to ``prior_totals``
    for the same month and channel.
    """
    measures = {"gained": F.col("sales_net_revenue")}
    running_totals = with_running_totals(
        delivery_revenue, MONTH_AND_CHANNEL, [DELIVERED_AT], measures
    )
    plan_with_totals = lookup(
        revenue_plan,
        prior_totals.toDF(*MONTH_AND_CHANNEL, "earlier"),
        MONTH_AND_CHANNEL,
    )
    cumulative_revenue = F.col("gained").cast("decimal(37,10)") + coalesce_zero(
        "earlier"
    ).cast("decimal(37,10)")
    return (
        lookup(running_totals, plan_with_totals, MONTH_AND_CHANNEL, "inner")
        .withColumn("total", cumulative_revenue)
        .withColumn("threshold_pct", F.explode(F.lit(list(THRESHOLD_PERCENTS))))
        .filter("total >= revenue_target * threshold_pct * 0.01")
        .groupBy(*MONTH_AND_CHANNEL, "threshold_pct", "revenue_target")
        .agg(
            F.min(DELIVERED_AT).alias("reached_at"),
            F.min_by("total", DELIVERED_AT).alias("revenue_reached"),
        )
    )


def monitor_targets_reached(
    warehouse: Warehouse,
    sales_folder: str,
    revenue_plan: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``monitor.targets_reached`` when revenue reaches a monthly target threshold.

    Deliveries must arrive complete and in order. Each batch reads all available files, so no
    delivery is split across batches. A duplicate row is counted only in its earliest delivery. Rows
    are marked as counted in the final step, so a batch replayed after an interruption still treats
    them as new.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sales = materialize(
            find_new_rows(
                warehouse, COUNTED_SALES_TABLE, batch_df, BY_ORDER_MONTH, [DELIVERED_AT]
            )
        )
        if warehouse.label(REVENUE_TOTALS_TABLE) != (
            batch_label := f"batch {batch_id}"
        ):
            by_delivery = with_sale_measures(new_sales).groupBy(
                *MONTH_AND_CHANNEL, DELIVERED_AT
            )
            delivery_revenue = materialize(
                by_delivery.agg(*sum_columns("sales_net_revenue"))
            )
            prior_totals = warehouse.read_or_empty(
                REVENUE_TOTALS_TABLE, delivery_revenue.drop(DELIVERED_AT)
            )

            reached_thresholds = find_thresholds_reached(
                delivery_revenue, prior_totals, revenue_plan
            )
            recorded_thresholds = warehouse.read_or_empty(
                TARGETS_REACHED_TABLE, reached_thresholds
            )
            new_thresholds = anti_join(
                reached_thresholds,
                recorded_thresholds,
                [*MONTH_AND_CHANNEL, "threshold_pct"],
            )
            warehouse.append(TARGETS_REACHED_TABLE, new_thresholds)
            by_month = union_by_name([prior_totals, delivery_revenue]).groupBy(
                *MONTH_AND_CHANNEL
            )
            updated_totals = by_month.agg(*sum_columns("sales_net_revenue"))
            warehouse.replace(REVENUE_TOTALS_TABLE, updated_totals, label=batch_label)
        warehouse.append(COUNTED_SALES_TABLE, new_sales, BY_ORDER_MONTH)

    stream = valid_rows(
        read_feed_stream(warehouse.spark, sales_folder, SALES, max_files=None), SALES
    )
    return start(stream, warehouse, TARGETS_REACHED_TABLE, process_batch, interval)
