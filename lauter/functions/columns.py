"""Helpers for normalizing column arguments and quoting SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_name_list(names: Names) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
