"""Helpers for writing stream input and injecting failures in tests."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from lauter.sources.streams import read_stream
from lauter.storage import create_scratch_folder
from lauter.tables.table import Table
from tests.support.frames import create_df


class StreamInputDir:
    """A streaming source directory that tests append to one batch at a time."""

    def __init__(self, schema: str) -> None:
        self.schema = schema
        self.path = create_scratch_folder(SparkSession.active())

    def deliver(self, *rows: tuple) -> DataFrame:
        if rows:
            create_df(self.schema, rows).coalesce(1).write.mode("append").parquet(
                self.path
            )
        return read_stream(SparkSession.active(), self.path, schema=self.schema)


def write_landing_file(root: Path, day: str, filename: str, *lines: dict | str) -> Path:
    year, month, day = day.split("-")
    path = root / f"year={year}" / f"month={month}" / f"day={day}" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        )
    )
    return path


@contextmanager
def crash_after_writing(table_name: str) -> Iterator[None]:
    """Inject and expect a failure right after an append to the table, before a stream can commit its checkpoint."""
    original_append = Table.append

    def append_and_crash(table: Table, df: DataFrame) -> None:
        original_append(table, df)
        if table.name.endswith(f".{table_name}"):
            raise RuntimeError("staged crash")

    with mock.patch.object(Table, "append", append_and_crash), pytest.raises(
        Exception, match="staged crash"
    ):
        yield
