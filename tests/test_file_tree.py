from __future__ import annotations

from unittest import mock

from pyspark.sql.types import IntegerType, StructField, StructType

from lauter.sources.json_files import read_json_arrays
from tests.support.frames import assert_rows_equal, collect_tuples

ID_SCHEMA = StructType([StructField("id", IntegerType())])


def test_distributed_file_listing_matches_spark_reader(spark, tmp_path):
    root = tmp_path / "é 100%"
    visible_files = [
        "top.json",
        "a/b/c d+e%20é.json",
        "year=2026/month=%2F/day=é/1.json",
        "file=a%2Fb/part-0",
        "_a=b/1.gz",
    ]
    for index, name in enumerate(
        [*visible_files, "_hidden/1.json", "a/.1.json", "a/_1.json", "1.json._COPYING_"]
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(f'[{{"id": {index}}}]')
    (root / "empty.json").touch()

    records_df = read_json_arrays(spark, str(root), ID_SCHEMA)

    assert not [file for file in records_df.inputFiles() if tmp_path.name in file]
    assert_rows_equal(records_df.select("id"), zip(range(len(visible_files))))
    with mock.patch("lauter.storage._TASK_SCHEMES", ()):
        assert_rows_equal(
            records_df, collect_tuples(read_json_arrays(spark, str(root), ID_SCHEMA))
        )


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert read_json_arrays(spark, str(tmp_path), ID_SCHEMA).isEmpty()
