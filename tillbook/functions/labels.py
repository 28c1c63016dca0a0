"""Normalize labels and map them to canonical values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a label for comparison."""
    return F.lower(F.trim(text))


def to_code(text: Column) -> Column:
    """Trim and uppercase a currency or country code."""
    return F.upper(F.trim(text))


def normalize_id(text: Column) -> Column:
    """Trim and uppercase an ID and strip leading zeros. Return null if the result is empty."""
    return F.nullif(F.ltrim(to_code(text), F.lit("0")), F.lit(""))


def translate(text: Column, dictionary: Mapping[str, object]) -> Column:
    """Look up the normalized label in ``dictionary``, returning null if it is unmapped."""
    lookup_map = F.create_map(
        *[F.lit(part) for entry in dictionary.items() for part in entry]
    )
    return F.try_element_at(lookup_map, normalize_label(text))


def translate_or_keep(text: Column, dictionary: Mapping[str, str]) -> Column:
    """Like :func:`translate`, but return unmapped labels unchanged."""
    return F.coalesce(translate(text, dictionary), text)


def translate_or_normalize(text: Column, dictionary: Mapping[str, str]) -> Column:
    """Like :func:`translate`, but return unmapped labels in normalized form."""
    return F.coalesce(translate(text, dictionary), normalize_label(text))
