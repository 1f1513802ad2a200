from __future__ import annotations

import pytest

from lauter.cli import main
from lauter.storage import unique_name
from tests.support.frames import assert_rows_equal
from tests.support.streams import write_landing_file


def test_load_and_maintenance_commands_end_to_end(spark, tmp_path, capsys):
    namespace = unique_name("cli")
    lake_args = ["--lake", str(tmp_path / "lake"), "--namespace", namespace]
    bronze_args = ["--bronze", str(tmp_path / "bronze")]
    (tmp_path / "page-1").write_text(
        '[{"id": "a", "state": "Alder"}, {"id": "b", "state": "Alder"}]'
    )
    (tmp_path / "page-2").write_text("[]")

    main(
        [
            "daily",
            *lake_args,
            *bronze_args,
            "--url",
            tmp_path.as_uri() + "/page-{page}",
            "--last-page",
            "2",
        ]
    )
    assert_rows_equal(spark.table(f"{namespace}.gold"), [("Alder", 2)])

    # Synthetic data: a record with an invalid prefix, written to bronze outside the pipeline.
    write_landing_file(
        tmp_path / "bronze",
        "2999-01-01",
        "extra.json",
        'data: {"id": "a", "state": "Birch"}',
    )
    main(["silver", *lake_args, *bronze_args, "--guarded"])
    main(["replay-quarantine", *lake_args])
    main(["compact", *lake_args, "silver"])
    main(["expire", *lake_args, "2999-01-01"])
    main(["gold", *lake_args])
    assert_rows_equal(spark.table(f"{namespace}.gold"), [("Alder", 1), ("Birch", 1)])

    capsys.readouterr()
    main(["unused", *lake_args, "silver"])
    unused_paths = tuple(capsys.readouterr().out.split())
    active_files = [
        file.replace(":///", ":/")
        for file in spark.table(f"{namespace}.silver").inputFiles()
    ]
    assert unused_paths
    assert not any(file.startswith(unused_paths) for file in active_files)


def test_failed_feed_fails_command_after_other_feeds_load(spark, tmp_path):
    namespace = unique_name("cli")
    args = [
        "--lake",
        str(tmp_path / "lake"),
        "--namespace",
        namespace,
        "--bronze",
        str(tmp_path / "bronze"),
    ]
    (tmp_path / "feed-1").write_text('[{"id": "a"}]')
    with pytest.raises(SystemExit, match=r"feeds \[2\]"):
        main(
            [
                "daily",
                *args,
                "--url",
                tmp_path.as_uri() + "/feed-{feed_id}",
                "--last-page=1",
                "--feeds",
                "1",
                "2",
            ]
        )
    assert_rows_equal(spark.table(f"{namespace}.gold"), [(None, 1)])


def test_silver_loads_backlog_in_batches(spark, tmp_path):
    namespace = unique_name("cli")
    args = [
        "--lake",
        str(tmp_path / "lake"),
        "--namespace",
        namespace,
        "--bronze",
        str(tmp_path / "bronze"),
    ]
    for day in ("2026-01-01", "2026-01-02"):
        write_landing_file(
            tmp_path / "bronze", day, "pull.json", {"id": "always"}, {"id": day}
        )
    main(["silver", *args, "--batch-bytes", "1"])
    silver_df = spark.table(f"{namespace}.silver")
    assert_rows_equal(
        silver_df.select("id"), [("always",), ("2026-01-01",), ("2026-01-02",)]
    )
    assert silver_df.select("ingestion_time").distinct().count() == 2


def test_queries_lists_each_query_with_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    descriptions = dict(zip(lines[::2], lines[1::2], strict=True))
    assert "most frequent value" in descriptions["quality.column_profile"]
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_writes_full_result(spark, tmp_path, awkward_archive):
    main(
        [
            "query",
            "quality.column_profile",
            awkward_archive,
            "--output",
            str(tmp_path / "profile"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 16


def test_job_accepts_arguments(spark, tmp_path, awkward_archive):
    namespace = unique_name("cli")
    job_args = ["--set", "records_path", f"{awkward_archive}/bronze_records.parquet"]
    main(
        [
            "job",
            "contact_channels",
            "--lake",
            str(tmp_path),
            "--namespace",
            namespace,
            *job_args,
        ]
    )
    assert not spark.table(f"{namespace}.contact_channels").isEmpty()


def test_urls_are_shown_untruncated(spark, tmp_path, capsys):
    (tmp_path / "sample.json").write_text(
        f'[{{"name": "Oak", "website_url": " HTTP://{"A" * 80}.example "}}]'
    )
    main(["check-urls", str(tmp_path / "sample.json")])
    assert f"|http://{'a' * 80}.example|" in capsys.readouterr().out
