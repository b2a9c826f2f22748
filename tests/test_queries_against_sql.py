"""Test that each query with reference SQL returns the same rows as DuckDB."""

import pytest

from plaudit.queries.catalog import all_queries
from tests.duck import assert_matches_sql, get_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
