"""Test that task count depends on input size and cluster parallelism rather than file count."""

from __future__ import annotations

import pytest

from lauter import Layout
from lauter.session import file_task_count
from lauter.sources import json_files
from lauter.streaming.sinks import run_available_now
from tests.support.frames import assert_rows_equal, collect_tuples

LINES = [(str(i),) for i in range(640)]


@pytest.fixture
def root(tmp_path):
    for (line,) in LINES:
        (tmp_path / line).mkdir()
        (tmp_path / line / "part-0").write_text(line)
    return str(tmp_path)


def test_streaming_read_packs_small_files_into_few_tasks(lake, root):
    batches = []

    def capture_batch(batch_df, _):
        batches.append(
            (
                batch_df.rdd.getNumPartitions(),
                collect_tuples(batch_df.select("payload")),
            )
        )

    table = lake.table("lines").create(Layout.load(lake.spark, "payload string"))
    run_available_now(
        json_files.stream_lines(lake.spark, root), table, "lines", capture_batch
    )

    ((task_count, lines),) = batches
    assert task_count <= file_task_count(lake.spark)
    assert_rows_equal(lines, LINES)
    assert lake.spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_batch_read_packs_small_files_into_few_tasks(spark, root):
    lines_df = json_files.read_lines(spark, root)
    assert lines_df.rdd.getNumPartitions() <= file_task_count(spark)
    assert_rows_equal(lines_df.select("payload"), LINES)
