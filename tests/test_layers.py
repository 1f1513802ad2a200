from __future__ import annotations

import json
import os
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest

from lauter.layers import bronze, feed_folders
from lauter.layers.bronze import read_bronze_stream, land_feed, read_bronze
from lauter.layers.configured import LOAD_METRICS_TABLE, load_configured_table
from lauter.layers.daily import run_backlog, run_daily_load
from lauter.layers.gold import GOLD_TABLE, refresh_gold
from lauter.layers.quarantine import quarantine_stream, replay_quarantine
from lauter.layers.silver import (
    QUARANTINE_TABLE,
    SILVER_TABLE,
    ReloadCounts,
    load_silver,
    load_silver_with_validation,
    count_outcomes_by_partition,
    reload_silver,
    get_or_create_silver,
)
from lauter.layers.withdrawal import withdraw_files
from lauter.operators.lineage import add_audit_columns
from lauter.plans.job import StepFailed
from lauter.sources.paged import RecordedService
from lauter.sources.streams import read_stream
from lauter.streaming.sinks import append_stream
from lauter.tables.upkeep import compact
from tests.support.awkward import write_archive
from tests.support.frames import assert_rows_equal, create_df
from tests.support.streams import crash_after_writing, write_landing_file

pytestmark = pytest.mark.usefixtures("spark")


def feed(*runs):
    """Build a recorded service and runs DataFrame from (run ID, feed ID, UTC hour on 9 February, *page bodies)."""
    run_rows = [
        (run_id, feed_id, datetime(2026, 2, 9, hour, tzinfo=UTC))
        for run_id, feed_id, hour, *_ in runs
    ]
    responses = [
        (0, run_id, page, 200, body)
        for run_id, _, _, *bodies in runs
        for page, body in enumerate(bodies, 1)
    ]
    service = RecordedService(
        create_df(
            "response_id long, run_id long, page int, http_status int, body string",
            responses,
        )
    )
    return service, create_df(
        "run_id long, feed_id long, started_at timestamp", run_rows
    )


def test_rerun_overwrites_only_its_feed_and_day_partition_for_all_readers(
    spark, tmp_path
):
    def land_and_verify(*runs):
        land_feed(*feed(*runs), str(tmp_path))
        files = tmp_path.glob("year=2026/month=02/day=*/feed_id=*/part-*")
        rows_on_disk = [
            (file.parts[-3][-2:], int(file.parts[-2][-1]), line)
            for file in files
            for line in file.read_text().split()
        ]
        assert_rows_equal(
            read_bronze(spark, str(tmp_path)).select("day", "feed_id", "payload"),
            rows_on_disk,
        )
        return rows_on_disk

    unchanged_rows = [("08", 1, '{"id":"eve"}'), ("09", 2, "{}")]
    initial_runs = [
        (1, 1, 2, '[{"id":"eve"}]'),
        (2, 1, 4, '[{"id":"old"}]'),
        (3, 2, 4, "[{}]"),
    ]
    assert_rows_equal(
        land_and_verify(*initial_runs), [*unchanged_rows, ("09", 1, '{"id":"old"}')]
    )
    rerun = (4, 1, 9, '[{"id": "new",\n "n": 1.50}]')
    failed_run = (5, 2, 9, '[{"id":"lost"}]', "[")
    assert_rows_equal(
        land_and_verify(rerun, failed_run, *initial_runs),
        [*unchanged_rows, ("09", 1, '{"id":"new","n":1.50}')],
    )
    json_df = spark.read.json(str(tmp_path)).drop("year", "month")
    assert_rows_equal(
        json_df, [("eve", None, 8, 1), (None, None, 9, 2), ("new", 1.5, 9, 1)]
    )
    assert_rows_equal(land_and_verify((6, 1, 12, "[]")), unchanged_rows)
    assert_rows_equal(
        land_and_verify((7, 1, 11, '[{"id":"overtaken"}]'), (8, 2, 5)),
        unchanged_rows[:1],
    )

    replaced_ids = [
        json.loads(file.read_text()).get("id", "")
        for file in (tmp_path / "_replaced").rglob("part-*")
    ]
    assert sorted(replaced_ids) == ["", "new", "old"]


@pytest.mark.parametrize("failing_step", ["_move_into_place", "own_commit_folder"])
def test_interrupted_landing_can_be_retried(spark, tmp_path, failing_step):
    run = (1, 1, 4, '[{"id":"a"}]')
    with mock.patch.object(bronze, failing_step, side_effect=OSError), pytest.raises(
        OSError
    ):
        land_feed(*feed(run), str(tmp_path))
    assert read_bronze(spark, str(tmp_path)).isEmpty() == (
        failing_step == "_move_into_place"
    )
    land_feed(*feed(run), str(tmp_path))
    assert_rows_equal(
        read_bronze(spark, str(tmp_path)).select("payload"), [('{"id":"a"}',)]
    )


def test_driver_moves_day_partitions_and_tasks_swap_feed_partitions_idempotently(
    spark, tmp_path
):
    def exchange_twice(*args):
        for _ in range(2):
            feed_folders.exchange_folders(*args)

    original_move = bronze.Folder.move_if_present
    with mock.patch.object(
        bronze.Folder, "move_if_present", autospec=True, side_effect=original_move
    ) as mock_move:
        land_feed(
            *feed(*[(feed_id, feed_id, 4, '[{"id":"old"}]') for feed_id in range(20)]),
            str(tmp_path),
        )
        with mock.patch.object(bronze, "exchange_folders", exchange_twice):
            reruns = [
                (100 + feed_id, feed_id, 9, '[{"id":"a"}]', '[{"id":"b"}]')
                for feed_id in range(2, 22)
            ]
            land_feed(*feed((101, 1, 9, "[]"), *reruns), str(tmp_path))

    assert mock_move.call_count == 1
    files = [
        (file.parent.name, file.read_text()) for file in tmp_path.glob("year=*/*/*/*/*")
    ]
    rerun_files = [
        (f"feed_id={feed_id}", '{"id":"a"}\n{"id":"b"}\n') for feed_id in range(2, 22)
    ]
    assert_rows_equal(files, [("feed_id=0", '{"id":"old"}\n'), *rerun_files])
    assert [file.read_text() for file in tmp_path.glob("_replaced/**/part-*")] == [
        '{"id":"old"}\n'
    ] * 19


def test_landing_supports_storage_accessible_only_through_spark(spark, tmp_path):
    with mock.patch("lauter.storage._TASK_SCHEMES", ()):
        land_feed(*feed((1, 1, 4, '[{"id":"old"}]'), (2, 2, 4, "[{}]")), str(tmp_path))
        land_feed(*feed((3, 1, 9, '[{"id":"new"}]')), str(tmp_path))
    assert_rows_equal(
        read_bronze(spark, str(tmp_path)).select("feed_id", "payload"),
        [(1, '{"id":"new"}'), (2, "{}")],
    )


def test_silver_load_during_landing_loses_no_records(lake, tmp_path):
    original_move = bronze._move_into_place

    def move_between_silver_loads(*args):
        load_silver(lake, str(tmp_path))
        original_move(*args)
        load_silver(lake, str(tmp_path))

    with mock.patch.object(bronze, "_move_into_place", move_between_silver_loads):
        land_feed(*feed((1, 1, 4, '[{"id":"a"}]')), str(tmp_path))
    load_silver(lake, str(tmp_path))
    assert_rows_equal(lake.read(SILVER_TABLE).select("id"), [("a",)])


def test_silver_consumers_resume_from_checkpoint_after_compaction(lake):
    silver = get_or_create_silver(lake)
    copy_table = lake.table("copy")

    def append_to_silver(*ids):
        df = create_df("id string", zip(ids)).selectExpr(
            "id", "id AS row_hash", "'A' AS state", "'f' AS source_file"
        )
        silver.append(add_audit_columns(df))

    def run_consumers():
        refresh_gold(lake)
        append_stream(
            read_stream(lake.spark, table=silver.name).select("id"), copy_table
        )

    append_to_silver(*"abcdef")
    run_consumers()
    processed_files = silver.read().inputFiles()
    gold_epoch = lake.keyed_table(GOLD_TABLE).changes.epoch
    append_to_silver(*"ghijkl")
    assert compact(silver) == [""]
    append_to_silver("m")
    # Deliberately corrupt the processed and compacted files so that any consumer rereading them fails.
    for file in {
        *processed_files,
        *(name for name in silver.read().inputFiles() if "/compacted-" in name),
    }:
        Path(file.removeprefix("file:")).write_text("broken")
    run_consumers()

    assert_rows_equal(copy_table.read().select("id"), zip("abcdefghijklm"))
    assert_rows_equal(lake.read(GOLD_TABLE), [("A", 13)])
    assert lake.keyed_table(GOLD_TABLE).changes.epoch == gold_epoch


def test_withdraw_files_drops_empty_states_and_is_idempotent(lake, tmp_path):
    fields = ("record_id", "id", "state", "source_file")
    records = [
        (1, "a", "A", "bad/1"),
        (2, "b", "B", "bad/1"),
        (3, "a", "A", "good/3"),
        (4, "a", "A", "good/4"),
    ]
    path = write_archive(
        tmp_path, {"bronze_records": [dict(zip(fields, row)) for row in records]}
    )
    path += "/bronze_records.parquet"
    run_backlog(lake, path)
    generations = set()
    for _ in range(2):
        withdraw_files(lake, lake.spark.read.parquet(path), ["bad/"])
        generations.add(lake.table(SILVER_TABLE).generation)
    run_backlog(lake, path)
    assert_rows_equal(
        lake.read(SILVER_TABLE).select("id", "source_file"), [("a", "good/3")]
    )
    assert_rows_equal(lake.read(GOLD_TABLE), [("A", 1)])
    assert len(generations) == 1


def test_new_table_loads_from_config_and_replay_does_not_double_count(lake, tmp_path):
    schema = "cask string, filled_at timestamp, litres double"
    table_config = {
        "source": "casks",
        "schema": schema,
        "target": "casks",
        "keys": ["cask"],
        "file_format": "json",
    }
    storage_config = {
        "event_time": "filled_at",
        "partition_column": "filled_on",
        "progress": f"{tmp_path}/progress",
    }
    (tmp_path / "casks.json").write_text(json.dumps(table_config | storage_config))
    casks = [
        {"cask": cask, "filled_at": "2026-01-01T23:30:00Z", "litres": 40.5}
        for cask in ("", "", None)
    ]
    write_landing_file(
        tmp_path / "casks", "2026-01-01", "1.json", *casks, {"cask": "undated"}
    )

    with crash_after_writing(LOAD_METRICS_TABLE):
        load_configured_table(lake, f"{tmp_path}/casks.json", str(tmp_path))
    for _ in range(2):
        load_configured_table(lake, f"{tmp_path}/casks.json", str(tmp_path))

    assert_rows_equal(
        lake.read("casks").select("cask", "litres"), [("", 40.5), ("undated", None)]
    )
    metrics_df = lake.read(LOAD_METRICS_TABLE).drop("ingestion_time", "load_id")
    assert_rows_equal(
        metrics_df, [("2026-01-01", 3, 1, "casks"), (None, 1, 0, "casks")]
    )
    assert list((tmp_path / "progress").glob("*/commits/0"))


def test_daily_load_adds_changed_and_new_breweries_and_is_idempotent(lake, tmp_path):
    day_one = (
        1,
        1,
        2,
        '[{"id":"same","state":"A"},{"id":"moves","state":"A"},{"id":null}]',
    )
    day_two = (
        2,
        1,
        4,
        '[{"state":"A","id":"same","phone":null},{"id":"moves","state":""},{"id":"new","state":"A"}]',
    )
    run_daily_load(lake, *feed(day_one), str(tmp_path))
    assert_rows_equal(lake.read(GOLD_TABLE), [("A", 2)])
    for _ in range(2):
        run_daily_load(lake, *feed(day_two), str(tmp_path))
        assert_rows_equal(
            lake.spark.table(f"{lake.namespace}.gold"), [("A", 3), ("", 1)]
        )


def test_silver_keeps_earliest_record_per_hash_and_breaks_ties_by_lowest_state(
    lake, tmp_path
):
    def build_page_body(*id_field_pairs):
        return json.dumps([{"id": key, field: "A"} for key, field in id_field_pairs])

    day_one = (
        1,
        1,
        2,
        build_page_body(
            ("a", "state"),
            ("b", "state"),
            ("b", "street"),
            ("c", "street"),
            ("c", "state"),
        ),
    )
    day_two = (2, 1, 4, build_page_body(*[("a", "street")] * 20))
    run_daily_load(lake, *feed(day_two, day_one), str(tmp_path))
    assert_rows_equal(
        lake.read(SILVER_TABLE).select("id", "state"),
        [("a", "A"), ("b", None), ("c", None)],
    )


def test_gold_does_not_start_if_silver_fails(lake, awkward_archive):
    with crash_after_writing(SILVER_TABLE):
        run_backlog(lake, f"{awkward_archive}/bronze_records.parquet")
    with pytest.raises(LookupError):
        lake.read(GOLD_TABLE)


def test_gold_refresh_requires_silver_table(lake):
    with pytest.raises(StepFailed, match="does not exist"):
        refresh_gold(lake)


def test_silver_resumes_without_reprocessing_and_reload_rebuilds_gold(lake, tmp_path):
    first_file = write_landing_file(
        tmp_path,
        "2026-01-01",
        "1.json",
        {"id": "a", "state": "A"},
        {"id": "a", "state": "A"},
    )
    with crash_after_writing(SILVER_TABLE):
        load_silver(lake, str(tmp_path))
    load_silver(lake, str(tmp_path))
    first_file.write_text('{"id": "rewritten", "state": "B"}\n\nnot json\n')
    write_landing_file(tmp_path, "2026-01-02", "2.json", {"id": "b", "state": "B"})
    load_silver(lake, str(tmp_path))
    refresh_gold(lake)
    expected_lineage = [
        ("a", "year=2026/month=01/day=01/1.json"),
        ("b", "year=2026/month=01/day=02/2.json"),
    ]
    assert_rows_equal(
        lake.read(SILVER_TABLE).select("id", "source_file"), expected_lineage
    )
    assert_rows_equal(lake.read(GOLD_TABLE), [("A", 1), ("B", 1)])

    assert reload_silver(lake, str(tmp_path)) == ReloadCounts(raw_rows=3, silver_rows=2)
    refresh_gold(lake)
    assert_rows_equal(lake.read(GOLD_TABLE), [("B", 2)])
    assert lake.table(QUARANTINE_TABLE).exists


@pytest.mark.parametrize("crashing_table", ["quarantine", "silver", "load_outcomes"])
def test_validated_load_writes_no_duplicates_on_retry(lake, tmp_path, crashing_table):
    landed_at = datetime(2026, 1, 5, tzinfo=UTC).timestamp()
    files = [
        write_landing_file(tmp_path, "2026-01-01", "1.json", {"id": "late"}),
        write_landing_file(
            tmp_path,
            "2026-01-02",
            "2.json",
            " ",
            "{",
            "{",
            {"ID": "a"},
            {"id": ""},
            {"id": ""},
        ),
    ]
    for file in files:
        os.utime(file, (landed_at, landed_at))
    with crash_after_writing(crashing_table):
        load_silver_with_validation(lake, read_bronze_stream(lake.spark, str(tmp_path)))
    load_silver_with_validation(lake, read_bronze_stream(lake.spark, str(tmp_path)))
    assert_rows_equal(
        count_outcomes_by_partition(lake).drop("year", "month"),
        [("01", 1, 0, 0, 0, 1, 0), ("02", 6, 1, 2, 1, 0, 2)],
    )
    assert_rows_equal(
        lake.read(QUARANTINE_TABLE).select("payload", "error_reason"),
        [("{", "json_parse_error")] * 2,
    )
    assert_rows_equal(lake.read(SILVER_TABLE).select("id"), [("",)])


def test_replay_moves_repaired_lines_to_silver_and_keeps_the_rest_quarantined(
    lake, tmp_path
):
    # Synthetic data: records with invalid prefixes and one truncated record.
    write_landing_file(
        tmp_path,
        "2026-01-01",
        "1.json",
        'data: {"id":"a"}',
        ',{"name":"no id"}',
        '{"id":"cut',
        {"id": "fine"},
    )
    quarantine = lake.table(QUARANTINE_TABLE)
    silver = get_or_create_silver(lake)
    for _ in range(2):
        quarantine_stream(read_bronze_stream(lake.spark, str(tmp_path)), quarantine)
        replay_quarantine(quarantine, silver)
        assert_rows_equal(
            silver.read().select("id", "source_file"),
            [("a", "year=2026/month=01/day=01/1.json")],
        )
        assert_rows_equal(
            quarantine.read().select("payload"),
            [(',{"name":"no id"}',), ('{"id":"cut',)],
        )
