"""Inspect raw CSV lines with an unknown number of fields.

Fields are comma-delimited and may be double-quoted, with embedded quotes escaped as ``\\"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return (
        F.regexp_count(F.regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), F.lit(","))
        + 1
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into an ordered array of unquoted column names."""
    prefixed_line = F.concat(F.lit(","), strip_bom(line))
    fields = F.regexp_extract_all(
        prefixed_line, F.lit(f",({_QUOTED_FIELD_PATTERN}|[^,]*+)"), 1
    )
    return F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A"|"\z|\\(?=")', "")
    )
