"""Precision-preserving arithmetic that returns null instead of failing on division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(F.when(condition, _to_column(value))))


def exact_difference(total: Column | str, deduction: Column | str) -> Column:
    """Subtract one monetary amount from another, keeping ten decimal places.

    Subtracting maximum-precision decimals of different scales would silently keep only six.
    """
    decimal_type = "decimal(38,10)"
    return (
        _to_column(total).cast(decimal_type) - _to_column(deduction).cast(decimal_type)
    ).cast(decimal_type)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since high-precision decimal division would keep only six places."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def prorate_to_cents(amount: Column, part: Column, total: Column) -> Column:
    """Compute ``amount * part / total`` to the cent, rounding half away from zero.

    ``amount`` must have at most eight decimal places, ``part`` must be an integer and ``total`` a
    positive integer. Uses scaled integers because decimal arithmetic would round twice.
    """
    scaled_amount = amount.cast("decimal(30,8)") * F.expr("10000BD") * F.expr("10000BD")
    numerator = scaled_amount.cast("decimal(38,0)") * part
    scaled_cent = total.cast("decimal(20,0)") * 1_000_000
    shifted = F.abs(numerator) + total.cast("decimal(20,0)") * 500_000
    magnitude = (shifted - shifted % scaled_cent) / (scaled_cent * 100)
    return F.when(numerator < 0, -magnitude).otherwise(magnitude).cast("decimal(28,2)")
