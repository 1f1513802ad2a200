"""Configuration-driven group-by aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col

from lauter.functions.columns import Names, as_name_list

# Aggregate functions supported in a metric definition.
AGGREGATES = ("count", "sum", "avg", "min", "max")


def aggregate(
    rows: DataFrame,
    keys: Names | None = None,
    metrics: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Group a batch or stream by ``keys`` and compute ``(alias, column, function)`` metrics in one pass.

    Null keys form their own group, and every aggregate ignores null values. If ``keys`` or ``metrics`` is empty, the
    input is returned unchanged, so a job can disable the step through configuration.
    """
    agg_exprs = [_build_aggregate(*metric) for metric in metrics or ()]
    if not keys or not agg_exprs:
        return rows
    return rows.groupBy(*as_name_list(keys)).agg(*agg_exprs)


def _build_aggregate(alias: str, column: str, func_name: str) -> Column:
    if func_name.lower() not in AGGREGATES:
        raise ValueError(
            f"metric {alias!r} names the aggregate {func_name!r}; choose one of {', '.join(AGGREGATES)}"
        )
    return call_function(func_name.lower(), col(column)).alias(alias)
