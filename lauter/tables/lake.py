"""Access the tables stored under a data lake root folder."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lauter.functions.columns import to_sql_literal
from lauter.storage import full_uri, is_folder, create_scratch_folder, unique_name
from lauter.tables.keyed import KeyedTable
from lauter.tables.table import Table


class Lake:
    """A collection of tables shared by a set of jobs and exposed in SQL as ``<namespace>.<table>``.

    Table names resolve to the lake's namespace unless qualified with another, as in ``gold.breweries``.

    Opening a lake creates its namespace if it does not exist. All other state needed to resume a job is stored under
    ``root``, so a new application only has to open the same root. Reopen the lake to pick up writes from other
    applications.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = "breweries"
    ) -> None:
        self.spark = spark
        self.root = unquote(full_uri(spark, root))
        self.namespace = _validate_name(namespace)
        self._tables: dict[str, Table] = {}
        self._create_namespace(namespace)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch space. Its files exist for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark), unique_name("lauter_scratch"))

    def table(self, name: str) -> Table:
        qualified_name = self._qualified(name)
        if qualified_name not in self._tables:
            folder = qualified_name.removeprefix(f"{self.namespace}.")
            if "." in folder:
                self._create_namespace(folder.partition(".")[0])
            self._tables[qualified_name] = Table(
                self.spark, qualified_name, f"{self.root}/{folder}"
            )
        return self._tables[qualified_name]

    def keyed_table(self, name: str) -> KeyedTable:
        return KeyedTable(self._qualified(name), self.table(f"{name}_changes"))

    def holds(self, name: str) -> bool:
        """Return whether ``name`` refers to a table in this lake rather than another catalog table."""
        folder = f"{self.root}/{name.removeprefix(f'{self.namespace}.')}"
        return (
            "." not in name
            or is_folder(self.spark, folder)
            or is_folder(self.spark, f"{folder}_changes")
        )

    def read(self, name: str) -> DataFrame:
        """Read a regular or keyed table by name."""
        return (
            self.table(name) if self.table(name).exists else self.keyed_table(name)
        ).read()

    def _qualified(self, name: str) -> str:
        namespace, _, table_name = name.rpartition(".")
        return f"{_validate_name(namespace or self.namespace)}.{_validate_name(table_name)}"

    def _create_namespace(self, namespace: str) -> None:
        # Dropping a namespace deletes its location, so point it at an empty folder instead of the lake root.
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {to_sql_literal(f'{self.root}/_{namespace}')}"
        )


def _validate_name(name: str) -> str:
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name; use lower-case letters, digits and underscores"
        )
    return name
