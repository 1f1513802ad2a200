"""Discovery of archive queries, which are the public functions of each package's ``queries`` module."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module, resources
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Every query under its package and name, such as ``quality.column_profile``."""
    packages = sorted(
        entry.name
        for entry in resources.files("lauter").iterdir()
        if (entry / "queries.py").is_file()
    )
    modules = {
        package: import_module(f"lauter.{package}.queries") for package in packages
    }
    return {
        f"{package}.{name}": function
        for package, module in modules.items()
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
