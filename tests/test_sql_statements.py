"""Tests that queries return the same rows and column names as their reference SQL in DuckDB."""

import duckdb
import pytest

from shelfrank.plans import all_queries, sql
from shelfrank.sources.tables import SCHEMAS
from tests.compare import assert_same_rows

SQL_QUERIES = [
    query for name, query in all_queries().items() if name in sql.SELECT_STATEMENTS
]


@pytest.fixture(scope="module")
def database(shop_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{shop_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize("query", SQL_QUERIES)
def test_query_matches_reference_sql(query, rows, database):
    expected = database.sql(sql.build_statement(query.__name__))
    assert_same_rows(rows, expected.fetchall())
    assert all(list(row.asDict()) == expected.columns for row in rows[:1])
