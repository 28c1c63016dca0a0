"""Monthly metrics converted to euros. The standard report sums amounts without conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.feeds import DELIVERED_AT
from tillbook.functions.arithmetic import prorate_to_cents
from tillbook.functions.labels import to_code
from tillbook.functions.parsing import to_date, to_decimal
from tillbook.operators.joins import lookup
from tillbook.plans.performance import (
    MONTH_AND_CHANNEL,
    summarize,
    with_ratios,
    with_targets,
)
from tillbook.session import materialize

HOME_CURRENCY = "EUR"
_RATE_SCALE = 1_000_000


def build_daily_rates(raw_rates_df: DataFrame) -> DataFrame:
    """Return each currency's ``rate`` for every ``day`` from its first quote to its last.

    Multiple quotes for a day are deduplicated by latest delivery, then highest rate. Missing days
    are forward-filled, so the table size is bounded by the date range, regardless of sales volume.
    """
    parsed_df = raw_rates_df.select(
        to_code(F.col("currency")).alias("currency"),
        to_date(F.col("rate_date")).alias("quoted"),
        to_decimal(F.col("eur_per_unit"), 10, 6).alias("rate"),
        DELIVERED_AT,
    )
    next_quote_date = F.lead("quoted").over(
        Window.partitionBy("currency").orderBy("quoted")
    )
    return (
        parsed_df.filter("currency IS NOT NULL AND quoted IS NOT NULL AND rate > 0")
        .groupBy("currency", "quoted")
        .agg(F.max(F.struct(DELIVERED_AT, "rate"))["rate"].alias("rate"))
        .withColumn("until", F.date_sub(next_quote_date, 1))
        .withColumn(
            "day", F.explode(F.sequence("quoted", F.coalesce("until", "quoted")))
        )
        .select("currency", "day", "rate", F.isnull("until").alias("is_last"))
    )


def with_exchange_rate(fact_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the latest ``rate`` as of the order date, using two equi-joins."""
    last_quote_dates_df = rates_df.filter("is_last").selectExpr(
        "currency", "day AS last_day"
    )
    with_last_day_df = lookup(fact_df, materialize(last_quote_dates_df), ["currency"])
    rate_date = F.least("order_date", "last_day")
    with_rate_df = lookup(
        with_last_day_df.withColumn("day", rate_date), rates_df, ["currency", "day"]
    )
    rate = F.when(F.col("currency") == HOME_CURRENCY, 1).otherwise(F.col("rate"))
    return with_rate_df.withColumn("rate", rate).drop("day", "last_day", "is_last")


def performance_in_euros(
    fact_df: DataFrame, targets_df: DataFrame, raw_rates_df: DataFrame
) -> DataFrame:
    """Compute metrics by month and channel in euros, rounding each line's revenue to the cent.

    Costs and targets are already in euros. Lines with no rate count only as ``unconverted_lines``.
    """
    has_rate = F.isnotnull("rate")
    scaled_rate = (F.col("rate") * _RATE_SCALE).cast("long")
    revenue_eur = prorate_to_cents(
        F.col("net_revenue"), scaled_rate, F.lit(_RATE_SCALE)
    )
    lines_df = with_exchange_rate(
        fact_df, materialize(build_daily_rates(raw_rates_df))
    ).withColumn("euros", revenue_eur)
    converted_df = lines_df.withColumns(
        {
            "net_revenue": F.col("euros").cast("decimal(38,10)"),
            "gross_profit": F.expr("euros - cogs").cast("decimal(38,8)"),
            **{
                name: F.when(has_rate, F.col(name))
                for name in ("order_id", "net_units")
            },
        }
    )
    unconverted_count = F.count_if(~has_rate).alias("unconverted_lines")
    totals_df = summarize(converted_df, MONTH_AND_CHANNEL, unconverted_count)
    metrics_df = with_targets(with_ratios(totals_df), targets_df)
    return metrics_df.selectExpr("* EXCEPT (unconverted_lines)", "unconverted_lines")
