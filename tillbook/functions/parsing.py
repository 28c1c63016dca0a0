"""Parse feed strings into dates and numbers. Unparseable values become null.

Each value is checked against a regex before casting. Spark's parsers signal failure by throwing
exceptions, which is slow, and accept input that the feeds do not allow, such as signed years and
non-Latin digits. The results are the same with ANSI mode on and off.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and month formats used by the feeds.
DATE_FORMATS = ("dd.MM.yyyy", "yyyy-MM-dd", "yyyy/MM/dd")
MONTH_FORMATS = ("MM/yyyy", "yyyy-MM")

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\s*+\z"
# Spark cannot parse longer exponents. Such values either overflow or are effectively zero.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)[eE]-|(?:0++\.?0*+|\.0++)[eE]\+?)\d++\s*+\z"
)


def _matches_format(text: Column, date_format: str) -> Column:
    partial_pattern = re.escape(date_format).replace("yyyy", r"(?!0000)\d\d\d\d")
    pattern = (
        r"\A" + partial_pattern.replace("MM", r"\d\d").replace("dd", r"\d\d") + r"\z"
    )
    # Checking for the separator first is much cheaper than evaluating every format's regex.
    separator = date_format.strip("yMd")[:1]
    return text.contains(separator) & text.rlike(pattern)


def _dispatch_by_format(
    text: Column, formats: Sequence[str], build_expr: Callable[[str], Column]
) -> Column:
    return F.coalesce(
        *[F.when(_matches_format(text, fmt), build_expr(fmt)) for fmt in formats]
    )


def to_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid date that exactly matches one of ``formats``, with no surrounding whitespace.

    A format consists of ``yyyy``, ``MM``, optionally ``dd``, and separators.
    """

    def to_iso_string(date_format: str) -> Column:
        fields = [field for field in ("yyyy", "MM", "dd") if field in date_format]
        if date_format == "-".join(fields):
            return text
        parts = [
            text.substr(date_format.index(field) + 1, len(field)) for field in fields
        ]
        return F.concat_ws("-", *parts)

    return _dispatch_by_format(text, formats, to_iso_string).try_cast("date")


def to_month(text: Column) -> Column:
    """Parse a month such as ``03/2025`` or ``2025-03`` and return its first day."""
    return to_date(text, MONTH_FORMATS)


def date_notation(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that the text matches, whether or not it is a valid date."""
    return _dispatch_by_format(text, formats, F.lit)


def to_integer(text: Column) -> Column:
    """Parse an integer with optional sign and surrounding whitespace. ``2.0`` becomes null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("int")


def to_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Parse a decimal, rounding half-up to ``scale``.

    The sign, decimal point, exponent and surrounding whitespace are optional.
    """
    numeric_text = F.when(text.rlike(_DECIMAL_PATTERN), text).when(
        text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0"
    )
    return numeric_text.try_cast(f"decimal({precision},{scale})")


def to_fraction(text: Column) -> Column:
    """Parse a value such as ``0.15``, ``0,15`` or ``15%`` into a decimal fraction."""
    numeric_text = F.replace(text, F.lit(","), F.lit("."))
    from_percent = to_decimal(F.replace(numeric_text, F.lit("%")), 10, 4) * Decimal(
        "0.01"
    )
    fraction = F.when(text.contains("%"), from_percent).otherwise(
        to_decimal(numeric_text, 10, 4)
    )
    return fraction.cast("decimal(14,8)")


def fraction_notation(text: Column) -> Column:
    """Classify a fraction's format as ``percent``, ``comma_fraction`` or ``fraction``."""
    return (
        F.when(text.contains("%"), "percent")
        .when(text.contains(","), "comma_fraction")
        .otherwise("fraction")
    )
