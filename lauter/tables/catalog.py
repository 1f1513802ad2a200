"""Manage catalog entries. Tables are external, so dropping an entry never deletes data files."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from lauter.functions.columns import quoted, to_sql_literal
from lauter.storage import make_folder
from lauter.tables.layout import Layout

_STREAM_SOURCE_FOLDERS = "lauter.followed_folders"


def check_owner(spark: SparkSession, table_name: str, root: str) -> str | None:
    """Return the table comment, or None if the table is not registered. Raise if it is not stored in ``root``."""
    if not spark.catalog.tableExists(table_name):
        return None
    comment = spark.catalog.getTable(table_name).description or ""
    if not comment.startswith(f"Stored in {root} "):
        raise ValueError(
            f"the catalog has a table {table_name} that is not stored in {root}"
        )
    return comment


def register_table(
    spark: SparkSession,
    table_name: str,
    root: str,
    folder: str,
    layout: Layout,
    bucket_count: int,
) -> None:
    """Register an external table at ``root/folder``, or refresh it if its definition is unchanged."""
    columns = [
        f"{quoted(column.name)} {column.dataType.simpleString()}"
        for column in layout.schema
    ]
    columns += [f"{quoted(key)} string" for key in layout.partition_keys]
    clauses = [
        f"({', '.join(columns)}) USING parquet",
        f"LOCATION {to_sql_literal(f'{root}/{folder}')}",
    ]
    if layout.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quoted, layout.partition_keys))})"
        )
    if layout.bucket_by:
        clauses.append(
            f"CLUSTERED BY ({', '.join(map(quoted, layout.bucket_by))}) INTO {bucket_count} BUCKETS"
        )
    clauses.append(
        f"TBLPROPERTIES ('{_STREAM_SOURCE_FOLDERS}' = {to_sql_literal(generation_glob(root, folder))})"
    )
    statement = f"CREATE TABLE {table_name} {' '.join(clauses)}"
    comment = (
        f"Stored in {root} ({hashlib.sha256(statement.encode()).hexdigest()[:12]})"
    )
    existing_comment = check_owner(spark, table_name, root)
    if existing_comment == comment:
        # Another application may have appended files since this session listed them.
        spark.catalog.refreshTable(table_name)
        return
    make_folder(spark, f"{root}/{folder}")
    if existing_comment:
        spark.sql(f"DROP TABLE {table_name}")
    spark.sql(f"{statement} COMMENT {to_sql_literal(comment)}")


def get_generation(folder: str) -> str:
    """Return the name of the folder the data was originally written to, which compaction keeps as a suffix.

    If it were a prefix, a prefix-based cleanup of the old folder would also delete the new one.
    """
    return folder.rpartition(".")[2]


def generation_glob(root: str, folder: str) -> str:
    """Return a glob that matches all data folders of the same generation as ``folder``."""
    return f"{escape_glob(root)}/*{get_generation(folder)}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def followed_folders(spark: SparkSession, table_name: str) -> str | None:
    """Return the :func:`generation_glob` stored in the table properties, or None if it is not a lake table."""
    return dict(
        spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": table_name}
        ).collect()
    ).get(_STREAM_SOURCE_FOLDERS)


def register_partitions(
    spark: SparkSession, table_name: str, moved_partitions: Mapping[str, str]
) -> None:
    """Register all partitions in the table folder and update the locations of ``moved_partitions``."""
    spark.catalog.recoverPartitions(table_name)
    if moved_partitions:
        locations = {
            _partition_clause(path): location
            for path, location in moved_partitions.items()
        }
        add_clauses = [
            f"{partition} LOCATION {to_sql_literal(location)}"
            for partition, location in locations.items()
        ]
        spark.sql(f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(locations)}")
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(add_clauses)}")


def list_partitions(spark: SparkSession, table_name: str) -> list[str]:
    """Return the partition paths registered in the catalog for the table."""
    return [path for (path,) in spark.sql(f"SHOW PARTITIONS {table_name}").collect()]


def parse_partition_values(path: str) -> dict[str, str]:
    """The keys and values in a path such as ``year_key=2026/month_key=01``."""
    return dict(part.split("=", 1) for part in path.split("/"))


def _partition_clause(path: str) -> str:
    values = [
        f"{quoted(key)} = {to_sql_literal(value)}"
        for key, value in parse_partition_values(path).items()
    ]
    return f"PARTITION ({', '.join(values)})"
