"""Year-to-date revenue target attainment and daily pacing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.feeds import DELIVERED_AT
from tillbook.functions.arithmetic import coalesce_zero, ratio, sum_columns
from tillbook.functions.labels import normalize_label
from tillbook.operators.joins import lookup
from tillbook.plans.cleaning import clean_targets
from tillbook.plans.performance import MONTH_AND_CHANNEL


def build_revenue_plan(raw_targets_df: DataFrame) -> DataFrame:
    """Return the latest positive revenue target per month and channel; ties go to the largest."""
    latest_target = F.max(F.struct(DELIVERED_AT, "revenue_target"))
    return (
        clean_targets(raw_targets_df)
        .filter("month IS NOT NULL AND channel IS NOT NULL AND revenue_target > 0")
        .groupBy("month", normalize_label(F.col("channel")).alias("channel"))
        .agg(latest_target["revenue_target"].alias("revenue_target"))
    )


def with_revenue(
    plan_df: DataFrame, fact_df: DataFrame, join_keys: tuple[str, str]
) -> DataFrame:
    """Add actual net revenue to each plan row, defaulting to 0 where there are no sales."""
    actuals_df = fact_df.groupBy(*join_keys).agg(*sum_columns("net_revenue"))
    return lookup(plan_df, actuals_df, join_keys).withColumn(
        "net_revenue", coalesce_zero("net_revenue")
    )


def year_to_date_attainment(fact_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Compute year-to-date revenue, target and attainment per channel, over planned months only."""
    ytd_window = Window.partitionBy("channel", F.year("month")).orderBy("month")
    ytd_target = F.sum("revenue_target").over(ytd_window)
    return (
        with_revenue(plan_df, fact_df, MONTH_AND_CHANNEL)
        .withColumn("ytd_revenue_target", ytd_target.cast("decimal(38,2)"))
        .withColumn("ytd_net_revenue", F.sum("net_revenue").over(ytd_window))
        .withColumn("ytd_attainment", ratio("ytd_net_revenue", "ytd_revenue_target"))
    )


def daily_revenue_pacing(fact_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Compare month-to-date revenue to the prorated target for each day of a planned month."""
    daily_plan_df = plan_df.withColumn(
        "order_date", F.explode(F.sequence("month", F.last_day("month")))
    )
    mtd_window = Window.partitionBy(*MONTH_AND_CHANNEL).orderBy("order_date")
    prorated_target = ratio(
        F.col("revenue_target") * F.day("order_date"), F.day(F.last_day("month"))
    )
    return (
        with_revenue(daily_plan_df, fact_df, ("order_date", "channel"))
        .select(
            F.col("order_date").alias("report_date"),
            "channel",
            "revenue_target",
            "net_revenue",
            F.sum("net_revenue").over(mtd_window).alias("month_to_date"),
            prorated_target.alias("target_to_date"),
        )
        .withColumn("pace", ratio("month_to_date", "target_to_date"))
    )
