"""Check each query's output against its reference SQL, where available."""

from functools import partial

import pytest

from roadpace.plans.catalog import all_queries, get_reference_sql
from roadpace.session import run_concurrently
from tests.compare import assert_matches_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
WITHOUT_SQL = {
    name: query for name, query in all_queries().items() if not get_reference_sql(query)
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check(data_dir):
        assert_matches_sql(
            WITH_SQL[name](spark, data_dir), get_reference_sql(WITH_SQL[name]), data_dir
        )

    data_dirs = sample_dir, awkward_dir, empty_dir
    run_concurrently(spark, *(partial(check, data_dir) for data_dir in data_dirs))


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert WITHOUT_SQL[name](spark, empty_dir).collect() == []
