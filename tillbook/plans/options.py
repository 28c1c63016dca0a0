"""User-configurable options for building the pipeline layers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from tillbook.feeds import LINEAGE_COLUMNS, Feed


@dataclass(frozen=True)
class Options:
    """Pipeline configuration. Each layer reads only the options that apply to it.

    Attributes:
        loose_headers: Allow a header such as ``OrderLineID`` to match the column ``order_line_id``.
            Otherwise headers must match exactly.
        any_headers: Load a feed even if no header matches its schema. Otherwise the load fails
            early, since it would produce all-null rows and empty the downstream tables.
        strict: Fail on an unparseable number or a zero divisor, before the table is overwritten,
            instead of writing null.
        ignore_unlisted: Treat rows as duplicates even if they differ in columns outside the feed's
            schema, such as a batch number. Those columns are passed through either way.
        by_month: Partition the fact table by month. This costs an extra shuffle and lets downstream
            jobs read and overwrite individual months.
    """

    loose_headers: bool = False
    any_headers: bool = False
    strict: bool = False
    ignore_unlisted: bool = False
    by_month: bool = False

    def ignored(self, feed: Feed, columns: Sequence[str]) -> tuple[str, ...]:
        """Return the columns to exclude when comparing rows of a feed with these ``columns``."""
        extra_columns = [
            name for name in columns if name not in (*feed.columns, *LINEAGE_COLUMNS)
        ]
        return (
            (*LINEAGE_COLUMNS, *dict.fromkeys(extra_columns))
            if self.ignore_unlisted
            else LINEAGE_COLUMNS
        )


DEFAULT_OPTIONS = Options()
