"""Revenue forecasting and discount response models."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import coalesce_zero, sum_if
from tillbook.functions.periods import month_index
from tillbook.operators.joins import lookup
from tillbook.plans.performance import MONTH_AND_CHANNEL
from tillbook.session import materialize

# Regularizes the trend for short histories. Equivalent to one month with zero year-on-year growth.
_PRIOR_VARIANCE = 2 * 6**2


def forecast_revenue(
    fact: DataFrame,
    history_from: date,
    forecast_from: date,
    months: int = 3,
    min_months: int = 24,
) -> DataFrame:
    """Return forecast and actual monthly revenue for channels with ``min_months`` of history.

    The baseline is the channel's trailing 12-month average. The forecast scales it by seasonality
    and annual growth pooled across all channels, which are far less noisy than per-channel
    estimates. Both dates must be the first day of a month.
    """
    monthly = materialize(
        fact.filter(F.col("channel").isNotNull() & (F.col("month") >= history_from))
        .groupBy(*MONTH_AND_CHANNEL)
        .agg(F.sum("sales_net_revenue").alias("actual_revenue"))
    )
    months_back = month_index(F.lit(forecast_from)) - month_index("month")
    history = monthly.withColumn("months_back", months_back).filter("months_back > 0")
    pooled = (
        history.groupBy("months_back")
        .agg(F.sum("actual_revenue").cast("double"))
        .collect()
    )
    factors = _fit_seasonal_growth_factors(dict(pooled), months)

    trailing_revenue = sum_if(F.col("months_back") <= 12, "actual_revenue").cast(
        "double"
    )
    forecast = (
        history.groupBy("channel")
        .agg(
            F.count("*").alias("months"),
            (trailing_revenue / 12).alias("baseline_revenue"),
        )
        .filter(F.col("months") >= min_months)
        .select(
            "channel",
            "baseline_revenue",
            F.posexplode(F.lit(factors)).alias("step", "factor"),
        )
        .withColumn("month", F.add_months(F.lit(forecast_from), "step"))
    )
    return lookup(forecast, monthly, MONTH_AND_CHANNEL).select(
        *MONTH_AND_CHANNEL,
        coalesce_zero("actual_revenue").alias("actual_revenue"),
        "baseline_revenue",
        (F.col("baseline_revenue") * F.col("factor")).alias("forecast_revenue"),
    )


def _fit_seasonal_growth_factors(
    revenue_by_months_back: dict[int, float], months: int
) -> list[float]:
    """Return each forecast month's multiplier on the trailing 12-month average.

    Fits log monthly revenue by least squares, with one intercept per calendar month and a shared
    slope. A calendar month with no sales history gets a factor of 1.
    """
    points_by_season = defaultdict(list)
    for lag, revenue in revenue_by_months_back.items():
        if revenue > 0:
            points_by_season[-lag % 12].append((-lag, math.log(revenue)))
    means = {
        season: tuple(map(fmean, zip(*points)))
        for season, points in points_by_season.items()
    }
    deviations = [
        (time - means[season][0], log_revenue - means[season][1])
        for season, points in points_by_season.items()
        for time, log_revenue in points
    ]
    slope = sum(t * y for t, y in deviations) / (
        sum(t * t for t, _ in deviations) + _PRIOR_VARIANCE
    )
    baseline = fmean(revenue_by_months_back.get(lag, 0.0) for lag in range(1, 13))

    def get_factor(step: int) -> float:
        mean_time, mean_log_revenue = means[step % 12]
        return math.exp(mean_log_revenue + slope * (step - mean_time)) / baseline

    return [
        get_factor(step) if baseline and step % 12 in means else 1.0
        for step in range(months)
    ]


def fit_discount_effects(fact: DataFrame, min_lines: int = 30) -> DataFrame:
    """Regress log units on discount by least squares, per category and channel."""
    log_units = F.log("units")
    discount = F.col("discount_pct").cast("double")
    units_vary = F.min("units") < F.max("units")
    slope = F.when(units_vary, F.regr_slope(log_units, discount)).otherwise(0.0)
    return (
        fact.groupBy("product_category", "channel")
        .agg(
            F.count("*").alias("lines"),
            slope.alias("slope"),
            (F.avg(log_units) - slope * F.avg(discount)).alias("intercept"),
            F.when(units_vary, F.regr_r2(log_units, discount)).alias("r_squared"),
            (F.min("discount_pct") < F.max("discount_pct")).alias("discounts_vary"),
        )
        .filter((F.col("lines") >= min_lines) & F.col("discounts_vary"))
        .drop("discounts_vary")
    )
