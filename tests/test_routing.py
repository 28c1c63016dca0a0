"""Tests that large-table joins match the small-table results without shuffling most rows."""

import pytest

from tests.comparison import assert_same_rows
from tests.shuffles import NO_BROADCAST_CONF, max_shuffle_rows, made_up_rows
from tillbook.feeds import PRODUCTS, RETURNS, SALES
from tillbook.incremental.fact_updates import build_fact_from_raw
from tillbook.operators import joins, routing
from tillbook.session import materialize

DATE_LITERAL = "'2025-01-05'"


@pytest.fixture(scope="module")
def keyed(spark):
    left_df = spark.range(900).selectExpr(
        "nullif(if(id % 2 = 0, id % 6, id), 4) AS key", "id"
    )
    lookup_df = spark.range(200).selectExpr("nullif(id % 150, 9) AS key", "id AS value")
    return materialize(left_df), materialize(lookup_df)


@pytest.mark.parametrize(
    ("words", "key_type"), [(1024, "long"), (1, "long"), (1024, "int")]
)
def test_sparse_joins_match_standard_joins(
    keyed, configure, monkeypatch, words, key_type
):
    left_df = keyed[0]
    lookup_df = keyed[1].selectExpr(f"CAST(key AS {key_type})", "value")
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(routing, "WORDS_PER_BLOCK", words)
    monkeypatch.setattr(routing, "MAX_BLOCKS", 3)
    join_args = left_df, lookup_df, ["key"]
    assert_same_rows(routing.sparse_lookup(*join_args), joins.lookup(*join_args))
    assert_same_rows(routing.sparse_semi_join(*join_args), joins.semi_join(*join_args))


@pytest.mark.parametrize("nulls_match", [False, True])
def test_skewed_lookup_matches_keys_beyond_broadcast_limit(
    keyed, configure, monkeypatch, nulls_match
):
    left_df, lookup_df = keyed
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(routing, "BROADCAST_ROW_LIMIT", 5)
    joined_df = routing.skewed_lookup(left_df, lookup_df, "key", left_df, nulls_match)
    assert_same_rows(
        joined_df, joins.lookup(left_df, lookup_df, ["key"], nulls_match=nulls_match)
    )
    assert 0 < max_shuffle_rows(joined_df) <= 600


def test_fact_shuffles_only_duplicate_and_returned_lines(spark, configure):
    line_id_expr = "nullif(id % 2950, 7)"
    raw_dfs = (
        made_up_rows(
            spark,
            SALES,
            3000,
            line_id_expr,
            1,
            1,
            "id % 50",
            DATE_LITERAL,
            1,
            2,
            "1 + id DIV 2990",
            0,
            1,
        ),
        made_up_rows(spark, PRODUCTS, 40, "id", 1, 1, 1, "id", 1),
        made_up_rows(spark, RETURNS, 100, "id * 9", DATE_LITERAL, "1 + id % 3", 1, 1),
    )
    expected = build_fact_from_raw(*raw_dfs).collect()
    configure(NO_BROADCAST_CONF)
    fact_df = build_fact_from_raw(*raw_dfs)
    assert_same_rows(fact_df, expected)
    assert 0 < max_shuffle_rows(fact_df) < 300
