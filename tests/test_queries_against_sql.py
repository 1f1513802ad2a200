"""Compare each query that has a reference statement in its package's ``sql`` directory against DuckDB's result."""

from __future__ import annotations

from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import lauter
from tests.support.awkward import SCHEMAS
from tests.support.frames import assert_rows_equal, collect_tuples

SQL_FILES = sorted(Path(lauter.__file__).parent.glob("*/sql/*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, archive, statement):
    query = getattr(
        import_module(f"lauter.{statement.parent.parent.name}.queries"), statement.stem
    )
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.from_arrow(pq.read_table(f"{archive}/{table}.parquet")).create(table)
        expected = conn.sql(statement.read_text()).to_arrow_table()

    result_df = query(spark, archive)

    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_tuples(expected))
