"""Test that each job with a SQL definition matches that definition's schema and rows."""

import pytest

from tests.comparison import assert_matches_sql
from tillbook.registry import JOBS
from tillbook.sql_definitions import load_sql_definitions

DEFINITIONS = load_sql_definitions()
CASES = [(sample, name) for sample in ("odd", "small", "empty") for name in DEFINITIONS]


@pytest.fixture(scope="module")
def comparisons(spark, side_by_side, odd_sample, small_sample, empty_sample):
    data_dirs = {"odd": odd_sample, "small": small_sample, "empty": empty_sample}

    def compare(case):
        sample, name = case
        assert_matches_sql(
            JOBS[name](spark, data_dirs[sample]), DEFINITIONS[name], data_dirs[sample]
        )

    return side_by_side(compare)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - DEFINITIONS.keys()))
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_sample, name):
    assert JOBS[name](spark, empty_sample).collect() == []
