"""Test that corpus queries with a SQL equivalent return the same results as DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from lauter.llm import corpus_queries, statements
from tests.support.frames import assert_rows_equal, collect_tuples


@pytest.mark.parametrize("name", [name for name in vars(statements) if name.isupper()])
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create("documents")
        expected = connection.sql(getattr(statements, name)).to_arrow_table()

    result = getattr(corpus_queries, name.lower())(spark, corpus)

    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_tuples(expected))
