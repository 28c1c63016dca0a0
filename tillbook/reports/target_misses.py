"""Variance analysis for missed monthly revenue targets.

Targets are set only by month and channel, so they are allocated to each dimension's slices by
baseline share of channel revenue. A slice's ``shortfall`` is its allocated target minus its actual
revenue, and the shortfalls within a dimension sum to the ``gap``. Its ``excess_shortfall`` is the
shortfall beyond its proportional share of the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import ratio, sum_columns
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import top_k
from tillbook.plans.performance import MONTH_AND_CHANNEL
from tillbook.reports.attainment import with_revenue
from tillbook.reports.breakdowns import discount_band, with_customer
from tillbook.session import materialize

DIMENSIONS = ("product_category", "region", "customer_segment", "discount_band")
SLICE_KEYS = ("dimension", "slice")


def explain_target_misses(
    fact: DataFrame, customers: DataFrame, plan: DataFrame, max_slices: int = 3
) -> DataFrame:
    """Return the slices that best explain the gap for each month and channel below target.

    The slices come from one dimension, so they are disjoint and ``share_of_gap`` is additive.
    A channel with no baseline revenue gets a single row with the dimension ``all``.
    """
    cube = (
        with_customer(fact, customers)
        .withColumn("discount_band", discount_band())
        .groupBy(*MONTH_AND_CHANNEL, *DIMENSIONS)
        .agg(*sum_columns("net_revenue"))
    )
    cube = materialize(
        lookup(cube, plan.select(*MONTH_AND_CHANNEL), MONTH_AND_CHANNEL, "inner")
    )
    actuals = (
        cube.unpivot([*MONTH_AND_CHANNEL, "net_revenue"], list(DIMENSIONS), *SLICE_KEYS)
        .groupBy(*MONTH_AND_CHANNEL, *SLICE_KEYS)
        .agg(F.sum("net_revenue").alias("slice_revenue"))
    )
    missed_targets = (
        with_revenue(plan, cube, MONTH_AND_CHANNEL)
        .withColumn(
            "gap", F.expr("revenue_target - net_revenue").cast("decimal(38,10)")
        )
        .filter("gap > 0")
    )
    return _select_best_dimension(
        _get_slice_shortfalls(missed_targets, actuals), max_slices
    )


def _get_baseline_shares(actuals: DataFrame) -> DataFrame:
    """Compute each slice's share of its channel's revenue across all months with a target."""
    dimension_total = F.sum("earned").over(Window.partitionBy("channel", "dimension"))
    return (
        actuals.groupBy("channel", *SLICE_KEYS)
        .agg(F.greatest(F.sum("slice_revenue"), F.lit(0)).alias("earned"))
        .select(
            "channel",
            *SLICE_KEYS,
            ratio("earned", dimension_total).alias("usual_share"),
        )
        .filter("usual_share IS NOT NULL")
    )


def _get_slice_shortfalls(missed_targets: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute each slice's shortfall against its allocated target, even if it had no sales."""
    expected = lookup(missed_targets, _get_baseline_shares(actuals), ["channel"])
    return lookup(
        expected, actuals, [*MONTH_AND_CHANNEL, *SLICE_KEYS], nulls_match=True
    ).selectExpr(
        *missed_targets.columns,
        "coalesce(dimension, 'all') AS dimension",
        "slice",
        "coalesce(usual_share, 1) * revenue_target AS expected_revenue",
        "nvl2(dimension, coalesce(slice_revenue, 0), net_revenue) AS actual_revenue",
        "expected_revenue - actual_revenue AS shortfall",
        "shortfall - gap * coalesce(usual_share, 1) AS excess_shortfall",
        "shortfall / gap AS share_of_gap",
    )


def _select_best_dimension(slices: DataFrame, max_slices: int) -> DataFrame:
    """Select each dimension's worst slices until they cover the gap, then keep the best dimension.

    The best dimension is the one whose selected slices have the largest total excess shortfall.
    Shortfall beyond the gap does not count, since that revenue only shifted to other slices.
    """

    def round_to_cents(amount: Column) -> Column:
        # Prevent floating-point error from breaking ties, e.g. in a month without sales.
        return amount.cast("decimal(28,2)")

    gap = F.col("gap")
    shortfall = F.col("shortfall")
    excess = round_to_cents(F.col("excess_shortfall"))
    dimension_window = Window.partitionBy(*MONTH_AND_CHANNEL, "dimension")
    worst_slices = top_k(
        slices.filter((excess >= 0) & (shortfall > 0)),
        by=[*MONTH_AND_CHANNEL, "dimension"],
        order=[excess.desc(), shortfall.desc(), "slice"],
        k=max_slices,
        rank="slice_rank",
    )
    preceding_shortfall = (
        F.sum(shortfall).over(dimension_window.orderBy("slice_rank")) - shortfall
    )
    overshoot = round_to_cents(
        F.greatest(F.sum(shortfall).over(dimension_window) - gap, F.lit(0))
    )
    rank_window = Window.partitionBy(*MONTH_AND_CHANNEL).orderBy(
        F.desc("explained"), "dimension"
    )
    return (
        worst_slices.withColumn("needed", preceding_shortfall < gap)
        .filter("needed")
        .withColumn("explained", F.sum(excess).over(dimension_window) - overshoot)
        .withColumn("choice", F.rank().over(rank_window))
        .filter("choice = 1")
        .select(*worst_slices.columns)
    )
