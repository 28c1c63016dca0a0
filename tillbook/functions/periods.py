"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLLUP_KEY = ("period_level", "period_start", "all_channels", "channel")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a timestamp literal without time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_month(value: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(value), "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)


def rollup_groups(month: Column, channel: Column) -> Column:
    """Return the eight rollup groups for a month and channel as an array of ``ROLLUP_KEY`` structs.

    The groups are month, quarter, year and all time, each per channel and across all channels.
    """
    period_starts = {
        level: F.trunc(month, level) for level in ("month", "quarter", "year")
    }
    period_starts["all"] = F.lit(None).cast("date")
    channel_scopes = {False: channel, True: F.lit(None).cast("string")}
    return F.array(
        *[
            F.struct(
                F.lit(level).alias("period_level"),
                start.alias("period_start"),
                F.lit(all_channels).alias("all_channels"),
                scope.alias("channel"),
            )
            for level, start in period_starts.items()
            for all_channels, scope in channel_scopes.items()
        ]
    )
