"""Check every query that has a SQL equivalent against DuckDB on the sample tables."""

import importlib

import pytest

from flowsurge.cli import get_named_queries
from tests.comparing import assert_matches_sql

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in get_named_queries().items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
