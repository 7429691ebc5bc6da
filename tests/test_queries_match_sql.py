"""Test that every query with reference SQL returns exactly the same rows as that SQL."""

import sys

import pytest

from claimloom.queries import find_queries
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in find_queries().items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, statement = QUERIES_WITH_SQL[name]
    expected = run_sql(statement, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
