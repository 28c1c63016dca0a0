"""A stricter returns check than silver's: cumulative returns cannot exceed a line's units sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import RETURNS
from tillbook.operators.allowance import allocate_in_order
from tillbook.operators.joins import lookup
from tillbook.plans.cleaning import LINE_KEY, max_units_sold_per_line

RETURN_SORT_COLUMNS = ("return_date", "return_qty", "refund_amount", "return_reason")


def cap_returns(returns: DataFrame, returned_sales: DataFrame) -> DataFrame:
    """Process each line's returns in date order, accepting those within its remaining units."""
    returns_with_limits = lookup(
        returns, max_units_sold_per_line(returned_sales), LINE_KEY, "inner"
    )
    return allocate_in_order(
        returns_with_limits, LINE_KEY, RETURN_SORT_COLUMNS, "return_qty", "units_sold"
    ).select(
        *RETURNS.columns,
        F.col("position").alias("return_no"),
        F.col("granted").alias("accepted"),
        F.col("remaining").cast("int").alias("units_left"),
    )
