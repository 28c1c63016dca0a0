"""Test the properties of executed query plans that determine whether jobs scale to large data."""

import re

import pytest
from pyspark.sql import functions as F

from tillbook.feeds import CUSTOMERS, INGESTED_AT, PRODUCTS, RETURNS, SALES, SOURCE_FILE
from tillbook.operators import itemsets
from tillbook.operators.itemsets import Baskets
from tillbook.operators.ordered import top_k
from tillbook.plans.cleaning import clean_sales, standardize_feed
from tillbook.plans.fact import build_fact
from tillbook.plans.steps import monthly_totals
from tillbook.plans.tables import RetailTables
from tillbook.reports.breakdowns import with_customer
from tillbook.session import materialize

# Lower the size thresholds so Spark plans a few thousand rows as it would terabytes.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def executed_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def generate_typed_rows(spark, feed, *exprs):
    columns = [f"string({expr}) AS {name}" for expr, name in zip(exprs, feed.columns)]
    return materialize(
        standardize_feed(
            spark.range(60_000, numPartitions=8).selectExpr(*columns), feed
        )
    )


def test_both_fact_joins_split_skewed_partitions(spark, configure, executed_plan):
    skewed_line_id = "if(id % 3 = 0, NULL, id)"
    skewed_product_id = "if(id % 3 = 1, 0, id)"
    sales_df = generate_typed_rows(
        spark,
        SALES,
        skewed_line_id,
        "id",
        1,
        skewed_product_id,
        "'2025-01-05'",
        1,
        1,
        1,
        0,
        1,
    )
    products_df = generate_typed_rows(spark, PRODUCTS, "id", 1, 1, 1, 1, 1)
    returns_df = generate_typed_rows(spark, RETURNS, "id", "'2025-01-05'", 1, 1, 1)
    configure(LARGE_INPUT_CONF)
    plan = executed_plan(build_fact(sales_df, products_df, returns_df))
    assert len(re.findall(r"Join\(skew=true\)", plan)) == 2


def test_customer_join_handles_null_key_skew(spark, configure, executed_plan):
    skewed_customer_id = "if(id % 3 = 0, NULL, id)"
    sales_df = generate_typed_rows(
        spark, SALES, "id", "id", skewed_customer_id, 1, "'2025-01-05'", 1, 1, 1, 0, 1
    )
    customers_df = generate_typed_rows(spark, CUSTOMERS, "id", 1, 1, 1, 1, 1, 1)
    configure(LARGE_INPUT_CONF)
    assert "Join(skew=true)" in executed_plan(with_customer(sales_df, customers_df))


def test_frequent_pairs_use_skew_join_and_do_not_materialize_rare_pairs(
    spark, configure, executed_plan, monkeypatch
):
    item_expr = (
        "if(id % 3 = 0, -1, if(id < 9, id % 3, pmod(hash(id), 9000) + 3)) AS item"
    )
    basket_items_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id div 3) AS basket", item_expr
    )
    configure(LARGE_INPUT_CONF)
    baskets = Baskets(basket_items_df, "basket", "item")
    captured_dfs = []
    monkeypatch.setattr(
        itemsets, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    baskets.frequent_pairs(3)
    assert "Join(skew=true)" in executed_plan(captured_dfs[-1])
    assert min(pair.met for pair in captured_dfs[-1].collect()) == 3


def test_sales_from_files_are_deduplicated_without_sorting(
    spark, small_sample, executed_plan
):
    lineage_columns = {
        INGESTED_AT: F.current_timestamp(),
        SOURCE_FILE: F.col("currency"),
    }
    bronze_df = materialize(
        RetailTables(spark, small_sample).raw(SALES).withColumns(lineage_columns)
    )
    assert "Sort" not in executed_plan(clean_sales(bronze_df))


def test_monthly_totals_avoid_python_udfs_and_forced_broadcasts(
    spark, small_sample, configure, executed_plan
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(monthly_totals(spark, small_sample))
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


def test_clean_sales_parses_once_and_deduplicates_before_single_shuffle(
    spark, small_sample, executed_plan
):
    plan = executed_plan(clean_sales(RetailTables(spark, small_sample).raw(SALES)))
    _, before_shuffle = plan.split("Exchange")
    assert "HashAggregate" in before_shuffle
    assert plan.count("RLIKE(units") == 1


def test_returns_validation_prunes_unused_sales_columns(
    spark, small_sample, executed_plan
):
    plan = executed_plan(RetailTables(spark, small_sample).returns)
    (read_schema,) = re.findall(r"sales_raw.*ReadSchema: struct<(.*)>", plan)
    assert (
        read_schema.replace(":string", "")
        == "order_line_id,order_date,units,unit_price,discount_pct"
    )


def test_top_k_applies_group_limit_before_shuffle(spark, executed_plan):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2)
    _, before_shuffle = executed_plan(top_k(df, ["key"], ["id"], 3, "place")).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle
