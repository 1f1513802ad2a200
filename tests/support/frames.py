"""Test helpers for creating, collecting and comparing Spark DataFrames."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return SparkSession.active().createDataFrame(table, struct)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def stored(archive_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{archive_dir}/{table_name}.parquet").to_pylist()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to nine significant digits."""
    actual_counts = Counter(
        map(
            _normalize_row,
            collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_normalize_row, expected))
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


class ReadCounter:
    """Count the rows read from tracked DataFrames, including recomputations."""

    def __init__(self) -> None:
        self._total = SparkSession.active().sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._total.value

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self._total

        def count_row() -> bool:
            accumulator.add(1)
            return True

        return df.where(udf(count_row, "boolean").asNondeterministic()())


@contextlib.contextmanager
def settings(values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the active Spark session's configuration."""
    conf = SparkSession.active().conf
    original_values = {key: conf.get(key) for key in values}
    for key, value in values.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            conf.set(key, value)


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        _normalize_float(value) if isinstance(value, float) else value for value in row
    )


def _normalize_float(value: float) -> float | str:
    return "NaN" if math.isnan(value) else float(f"{value * (1 + 1e-13):.9g}")
