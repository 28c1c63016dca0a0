"""Sales fact table with product and customer dimensions, for tools that expect a star schema.

Surrogate keys are stable across loads. Every sale maps to a dimension member, even if its id is
null, missing from the master data or conflicting there, so dimension joins never drop revenue.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import CUSTOMERS, LINEAGE_COLUMNS, PRODUCTS, RETURNS, SALES, Feed
from tillbook.functions.arithmetic import coalesce_zero, sum_columns
from tillbook.incremental.fact_updates import build_fact_from_raw
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.ordered import with_running_totals
from tillbook.operators.routing import skewed_lookup
from tillbook.plans.cleaning import clean_master_data
from tillbook.plans.fact import MEASURES, line_measures, sample_lines
from tillbook.session import materialize, run_concurrently
from tillbook.sources.warehouse import Warehouse

STAR_FACT_TABLE = "star.fact_sales"
STAR_FEEDS = (SALES, CUSTOMERS, PRODUCTS, RETURNS)
# Surrogate key of the unknown member, which null ids map to.
UNKNOWN_MEMBER_KEY = 0


class Dimension(NamedTuple):
    """A dimension built from a master data feed. ``label`` names its main descriptive column."""

    name: str
    feed: Feed
    label: str

    @property
    def table(self) -> str:
        return f"star.dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"


CUSTOMER_DIMENSION = Dimension("customer", CUSTOMERS, "customer_segment")
DIMENSIONS = (Dimension("product", PRODUCTS, "product_category"), CUSTOMER_DIMENSION)


def load_star(warehouse: Warehouse, raw: Mapping[Feed, DataFrame]) -> None:
    """Update both dimensions from all raw rows and overwrite the fact table.

    Dimensions load first and members are never deleted, so referential integrity holds even after
    an interrupted run. Measures are computed last because they would double the row size.
    """
    fact = materialize(
        build_fact_from_raw(raw[SALES], raw[PRODUCTS], raw[RETURNS]).drop(*MEASURES)
    )
    sample = sample_lines(fact)
    load_tasks = [
        partial(_load_dimension, warehouse, dim, raw[dim.feed], fact)
        for dim in DIMENSIONS
    ]
    run_concurrently(warehouse.spark, *load_tasks)
    for dimension in DIMENSIONS:
        key_map_df = warehouse.read(dimension.table).select(
            dimension.feed.key, dimension.key
        )
        fact = skewed_lookup(
            fact, key_map_df, dimension.feed.key, sample, nulls_match=True
        )
    warehouse.replace(STAR_FACT_TABLE, line_measures(fact))


def members(warehouse: Warehouse) -> DataFrame:
    """Return the current members of both dimensions."""
    return union_by_name(
        warehouse.read(dim.table).selectExpr(
            f"'{dim.name}' AS dimension",
            f"{dim.feed.key} AS member_id",
            f"{dim.key} AS member_key",
            "status",
            f"{dim.label} AS label",
        )
        for dim in DIMENSIONS
    )


def build_member_report(
    warehouse: Warehouse, previous_members_df: DataFrame
) -> DataFrame:
    """Return the current members with their previous key and status and their sales totals."""
    stack_args = ", ".join(f"'{dim.name}', {dim.key}" for dim in DIMENSIONS)
    sales_df = (
        warehouse.read(STAR_FACT_TABLE)
        .selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member_key)",
            "net_revenue",
        )
        .groupBy("dimension", "member_key")
        .agg(F.count("*").alias("lines"), *sum_columns("net_revenue"))
    )
    join_keys = ["dimension", "member_id"]
    baseline_df = previous_members_df.selectExpr(
        *join_keys, "member_key AS first_key", "status AS first_status"
    )
    comparison_df = lookup(members(warehouse), baseline_df, join_keys, nulls_match=True)
    zero_filled_totals = {
        name: coalesce_zero(name) for name in ("lines", "net_revenue")
    }
    return lookup(comparison_df, sales_df, ["dimension", "member_key"]).withColumns(
        zero_filled_totals
    )


def _load_dimension(
    warehouse: Warehouse, dimension: Dimension, raw: DataFrame, fact: DataFrame
) -> None:
    feed = dimension.feed
    natural_key = dimension.feed.key
    surrogate_key = dimension.key
    unknown_df = warehouse.spark.sql(
        f"SELECT string(NULL) AS {natural_key}, {UNKNOWN_MEMBER_KEY}L AS {surrogate_key}"
    )
    existing_df = (
        warehouse.read_or_empty(dimension.table, unknown_df)
        .select(natural_key, surrogate_key)
        .union(unknown_df)
    )
    ids_df = materialize(
        union_by_name(
            [
                existing_df,
                fact.select(natural_key),
                raw.selectExpr(natural_key, "true AS sent"),
            ]
        )
        .groupBy(natural_key)
        .agg(F.max(surrogate_key).alias(surrogate_key), F.bool_or("sent").alias("sent"))
    )
    numbered_df = with_running_totals(
        ids_df.filter(F.isnull(surrogate_key)), [], [natural_key], {"nth": F.lit(1)}
    )
    new_df = numbered_df.withColumn(
        surrogate_key, F.col("nth") + existing_df.agg(F.max(surrogate_key)).first()[0]
    )

    master_df = clean_master_data(raw.drop(*LINEAGE_COLUMNS), feed).selectExpr(
        *feed.columns, "true AS known"
    )
    status = (
        F.when(F.isnull(natural_key), "no_id")
        .when(F.col("known"), "known")
        .when(F.col("sent"), "conflict")
        .otherwise("inferred")
    )
    enriched_df = lookup(
        union_by_name([ids_df.filter(F.isnotnull(surrogate_key)), new_df]),
        master_df,
        [natural_key],
    )
    warehouse.replace(
        dimension.table,
        enriched_df.select(surrogate_key, *feed.columns, status.alias("status")),
    )
