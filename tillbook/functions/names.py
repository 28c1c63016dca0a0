"""Quoting for externally supplied identifiers and paths, such as CSV headers."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
