"""A predicate pushdown barrier that prevents repeated evaluation of an expensive expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_pushdown_barrier(rows: DataFrame, column_name: str, expr: Column) -> DataFrame:
    """Add a column through a single-row generator to block predicate pushdown.

    Spark pushes a filter below a plain ``withColumn`` by inlining the column's expression, so filtering on a parsed
    column would parse it twice. Filters are never pushed below a generator they depend on.
    """
    return rows.withColumn(column_name, explode_outer(array(expr)))
