"""Validate rows against named rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.names import quoted


class ValidationRule(NamedTuple):
    """A rule that fails when the SQL predicate ``broken_if`` on ``column`` is true (not null)."""

    name: str
    column: str
    broken_if: str

    @property
    def sql(self) -> str:
        return f"({self.column} {self.broken_if}) IS TRUE"


def violates_any_rule(rules: Sequence[ValidationRule]) -> Column:
    """Return a non-null boolean column that is true if the row violates at least one rule."""
    return F.expr(" OR ".join(rule.sql for rule in rules) or "false")


def failed_rule_names(rules: Sequence[ValidationRule]) -> Column:
    """Return the comma-separated names of the rules that the row violates, in the order given."""
    return F.concat_ws(",", *[F.when(F.expr(rule.sql), rule.name) for rule in rules])


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` without changing the data.

    Spark pushes a filter below its input projection and inlines the projection's expressions, so
    a parsed column would be parsed again for every rule. Passing the values through a single-row
    generator keeps the filter above the projection, within the same codegen stage.
    """
    aliases = {name: f"_held_{name}" for name in columns}
    generator = f"inline(array(struct({', '.join(aliases)}))) AS ({', '.join(aliases.values())})"
    return df.selectExpr("*", generator).selectExpr(
        *[f"{quoted(aliases.get(name, name))} AS {quoted(name)}" for name in df.columns]
    )


def filter_valid(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the rows that pass every rule."""
    if not rules:
        return df
    return with_pushdown_barrier(df, [rule.column for rule in rules]).filter(
        ~violates_any_rule(rules)
    )


def filter_rejected(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the rows that :func:`filter_valid` drops, with the reasons in ``failed_rules``."""
    barrier_df = with_pushdown_barrier(df, [rule.column for rule in rules])
    return barrier_df.filter(violates_any_rule(rules)).withColumn(
        "failed_rules", failed_rule_names(rules)
    )
