"""Test that streaming queries produce the same tables when restarted after a stop or crash."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, current_timestamp

from lauter import Lake, Layout
from lauter.operators.aggregation import aggregate
from lauter.operators.dedup import deduplicate
from lauter.sources.archive import assign_run_numbers
from lauter.storage import unique_name
from lauter.streaming.entities import count_current, keep_newest, track_spells
from lauter.streaming.event_time import count_per_day, first_per_day
from lauter.streaming.ingest import ingest_evolving, ingest_frozen, get_field_columns
from lauter.streaming.metrics import record_load_metrics
from lauter.streaming.queries import evolving_schema_ingest
from lauter.streaming.sinks import (
    append_stream,
    insert_new_keys_stream,
    merge_stream,
    upsert_stream,
)
from lauter.tables.table import Table
from tests.support.frames import ReadCounter, assert_rows_equal, create_df
from tests.support.streams import (
    StreamInputDir,
    crash_after_writing,
    write_landing_file,
)

KEY_VALUE_SCHEMA = "key string, value int"
RECORD_SCHEMA = (
    "record_id long, id string, state string, fetched_at timestamp, landed_at timestamp"
)


def day(day_number):
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=day_number - 1)


def test_replayed_batch_is_appended_once(lake):
    input_dir = StreamInputDir(KEY_VALUE_SCHEMA)
    table = lake.table("log")
    with crash_after_writing("log"):
        append_stream(
            input_dir.deliver(("a", 1), ("a", 1)).withColumn("at", current_timestamp()),
            table,
        )
    append_stream(
        input_dir.deliver(("a", 1)).withColumn("at", current_timestamp()), table
    )
    assert_rows_equal(table.read().select("key", "value"), [("a", 1)] * 3)


def test_insert_new_keys_is_idempotent_on_replay(lake):
    input_dir = StreamInputDir(KEY_VALUE_SCHEMA)
    table = lake.table("register")
    with crash_after_writing("register"):
        insert_new_keys_stream(
            input_dir.deliver(("a", 3), ("a", 2)), table, "key", first_by="value"
        )
    insert_new_keys_stream(
        input_dir.deliver(("a", 1), ("b", 4)), table, "key", first_by="value"
    )
    assert_rows_equal(table.read(), [("a", 2), ("b", 4)])


def test_deduplicate_and_merge_support_streaming_input(lake):
    input_dir = StreamInputDir(KEY_VALUE_SCHEMA)
    table = lake.table("register")
    for rows in ([("a", 1), ("a", 1), (None, 1)], [("a", 2), (None, 1), ("b", 1)]):
        merge_stream(
            deduplicate(input_dir.deliver(*rows), ["key", "value"]), table, "key"
        )
    assert_rows_equal(table.read(), [("a", 1), (None, 1), ("b", 1)])


def test_streaming_aggregate_upserts_only_changed_groups_and_counts_replays_once(lake):
    input_dir = StreamInputDir(KEY_VALUE_SCHEMA)
    table = lake.keyed_table("totals")

    def run_stream(*rows):
        upsert_stream(
            aggregate(input_dir.deliver(*rows), "key", [("total", "value", "sum")]),
            table,
            "key",
        )

    run_stream(("a", 1), (None, 2))
    with crash_after_writing("totals_changes"):
        run_stream((None, 5))
    run_stream()
    assert_rows_equal(table.read(), [("a", 1), (None, 7)])
    assert table.changes.read().filter("key = 'a'").count() == 1


def test_loads_share_metrics_table_and_count_replays_once(lake):
    input_dir = StreamInputDir(KEY_VALUE_SCHEMA)
    metrics_table = lake.table("metrics")
    with crash_after_writing("metrics"):
        record_load_metrics(
            input_dir.deliver(("a", 1), ("a", 1), (None, 1)),
            metrics_table,
            "key",
            "first",
        )
    for table_name in ("first", "second"):
        record_load_metrics(input_dir.deliver(), metrics_table, "key", table_name)
    expected = [
        (key, count, name)
        for key, count in [("a", 2), (None, 1)]
        for name in ("first", "second")
    ]
    assert_rows_equal(
        metrics_table.read().select("key", "record_count", "table_name"), expected
    )


def test_older_row_does_not_overwrite_newer_row(lake):
    input_dir = StreamInputDir("key string, as_of int, value string")
    table = lake.keyed_table("newest").create(
        Layout.of(input_dir.deliver()), "key", order_by="as_of"
    )
    with crash_after_writing("newest_changes"):
        keep_newest(
            input_dir.deliver(("a", 5, None), ("b", 1, "first"), (None, 1, "no key")),
            table,
        )
    keep_newest(input_dir.deliver(("a", 4, "late"), ("b", 2, "second")), table)
    assert_rows_equal(table.read(), [("a", 5, None), ("b", 2, "second")])


@pytest.mark.parametrize("crashing_table", ["placements_changes", "counts_changes"])
def test_group_change_is_counted_once_after_crash_at_either_write(lake, crashing_table):
    input_dir = StreamInputDir(RECORD_SCHEMA)
    counts_table = lake.keyed_table("counts")

    def run_stream(*rows):
        count_current(
            input_dir.deliver(*rows),
            "state",
            lake.keyed_table("placements"),
            counts_table,
        )

    run_stream((1, "mover", "Alder", day(2)), (2, "stayer", None, day(2)))
    with crash_after_writing(crashing_table):
        run_stream((3, "mover", None, day(3)), (4, "stayer", "Birch", day(1)))
    run_stream()
    assert_rows_equal(counts_table.read(), [(None, 2)])


def test_late_record_merges_two_sessions(lake):
    input_dir = StreamInputDir("id string, fetched_at timestamp")
    sessions_table = lake.keyed_table("spells")
    past_session_gap = day(26) + timedelta(microseconds=1)
    track_spells(
        input_dir.deliver(("a", day(2)), ("a", day(18)), ("a", past_session_gap)),
        sessions_table,
    )
    assert sessions_table.read().count() == 3
    with crash_after_writing("spells_changes"):
        track_spells(
            input_dir.deliver(("a", day(10)), ("a", day(1)), ("a", day(1))),
            sessions_table,
        )
    track_spells(input_dir.deliver(), sessions_table)
    assert_rows_equal(
        sessions_table.read(),
        [("a", day(1), day(18), 5), ("a", past_session_gap, past_session_gap, 1)],
    )


def test_daily_deduplication_evicts_old_state_and_tolerates_clock_skew(lake):
    input_dir = StreamInputDir(RECORD_SCHEMA)
    table = lake.table("daily")
    with crash_after_writing("daily"):
        first_per_day(
            input_dir.deliver(
                (1, "a", None, day(1), day(1)), (2, "ahead", None, day(25), day(1))
            ),
            "id",
            table,
        )
    first_per_day(input_dir.deliver((3, "a", None, day(1), day(3))), "id", table)
    first_per_day(
        input_dir.deliver(
            (4, "b", None, day(1), day(4)), (5, "a", None, day(20), day(20))
        ),
        "id",
        table,
    )

    expected = [("a", 1, 1), ("ahead", 25, 2), ("b", 1, 4), ("a", 20, 5)]
    assert_rows_equal(
        table.read().drop("load_id"),
        [(key, date(2026, 1, d), record_id) for key, d, record_id in expected],
    )
    state_df = lake.spark.read.format("statestore").load(
        table.progress_folder("first_per_day")
    )
    assert_rows_equal(state_df.select("key.window.start"), [(day(20),), (day(25),)])


def test_records_beyond_allowed_lateness_are_routed_to_late_table(lake):
    input_dir = StreamInputDir(RECORD_SCHEMA)
    counts_table = lake.keyed_table("counts")
    late_table = lake.table("late")
    past_cutoff = day(4) + timedelta(microseconds=1)
    for rows in (
        [(1, "a", None, day(1), day(1))],
        [(2, "a", None, day(1), day(4)), (3, "a", None, day(1), past_cutoff)],
    ):
        count_per_day(input_dir.deliver(*rows), "state", counts_table, late_table)
    assert_rows_equal(counts_table.read(), [(day(1), None, 2)])
    assert_rows_equal(late_table.read().select("record_id"), [(3,)])


def test_single_query_writes_counts_and_late_records_and_distinguishes_duplicates_from_replays(
    lake,
):
    input_dir = StreamInputDir(RECORD_SCHEMA)
    counts_table = lake.keyed_table("counts")
    late_table = lake.table("late")
    late_row = (1, "a", "A", day(1), day(9))
    future_row = (2, "b", "A", day(25), day(9))
    with crash_after_writing("late"):
        count_per_day(
            input_dir.deliver(late_row, late_row, future_row),
            "state",
            counts_table,
            late_table,
        )
    for rows in ([late_row], [(3, "c", "A", day(7), day(9))]):
        count_per_day(input_dir.deliver(*rows), "state", counts_table, late_table)
    assert_rows_equal(counts_table.read(), [(day(7), "A", 1), (day(25), "A", 1)])
    assert_rows_equal(late_table.read().drop("load_id"), [late_row] * 3)
    assert {row.load_id.split("/")[0] for row in late_table.read().collect()} == {
        "count_per_day"
    }


def test_frozen_schema_rescues_new_fields(lake, tmp_path):
    table = lake.table("records")
    for name, record in [
        ("1.json", {"id": "a", "phone": None}),
        ("2.json", {"id": "b", "Phone": 1, "county": None}),
    ]:
        write_landing_file(tmp_path, "2026-01-01", name, record)
        ingest_frozen(str(tmp_path), table)
    assert_rows_equal(
        table.read().select("id", "phone", "_rescued_data"),
        [("a", None, None), ("b", None, '{"Phone":"1"}')],
    )


def test_schema_evolution_adds_columns_without_rewriting_existing_files(lake, tmp_path):
    table = lake.table("records")
    write_landing_file(tmp_path, "2026-01-01", "1.json", {"Phone": "upper"})
    ingest_evolving(str(tmp_path), table)
    initial_files = set(table.read().inputFiles())
    second_file = write_landing_file(
        tmp_path, "2026-01-02", "2.json", {"phone": "lower", "day": "own", "a.b": [1]}
    )
    third_file = write_landing_file(tmp_path, "2026-01-03", "3.json", {"PHONE": "loud"})
    os.utime(third_file, (second_file.stat().st_mtime + 1,) * 2)
    ingest_evolving(str(tmp_path), table, {"maxFilesPerTrigger": "1"})

    fields_df = table.read().select(
        col("day").alias("folder"), *get_field_columns(table, ["Phone", "day", "a.b"])
    )
    assert_rows_equal(
        fields_df,
        [
            ("01", "upper", None, None),
            ("02", None, "own", "[1]"),
            ("03", None, None, None),
        ],
    )
    assert_rows_equal(
        table.read().select("phone_2", "phone_3"),
        [(None, None), ("lower", None), (None, "loud")],
    )
    assert initial_files < set(table.read().inputFiles())


def test_evolving_ingest_assigns_run_numbers_without_scanning_table(
    spark, awkward_archive, monkeypatch
):
    counter, original_read = ReadCounter(), Table.read
    monkeypatch.setattr(
        Table, "read", lambda table: counter.watch(original_read(table))
    )
    numbered_df = evolving_schema_ingest(spark, awkward_archive)
    assert counter.rows == 0
    assert len(numbered_df.collect()) == counter.rows > 0


@pytest.mark.parametrize("listed", [False, True])
@pytest.mark.parametrize("copies", [[0, 0], [0, 2, 1, 0]])
def test_run_numbering_preserves_nulls_and_duplicates_and_counts_empty_runs(
    spark, tmp_path, listed, copies
):
    lake = Lake(spark, f"{tmp_path}/the lake+ä", unique_name("lake"))
    table = lake.table("pairs").create(Layout.load(spark, KEY_VALUE_SCHEMA))
    rows = [("a", 1), ("", 1), (None, None)]

    def append_and_read(count):
        table.append(create_df(KEY_VALUE_SCHEMA, rows * count))
        return table.read()

    numbered_df = assign_run_numbers(
        map(append_and_read, copies), table.file_paths if listed else None
    )
    assert_rows_equal(
        numbered_df,
        [
            (*row, run_no)
            for run_no, count in enumerate(copies, 1)
            for row in rows * count
        ],
    )


@pytest.mark.parametrize("ingest", [ingest_frozen, ingest_evolving])
def test_ingest_creates_column_for_rare_field_among_thousands_of_common_fields(
    lake, tmp_path, ingest
):
    wide_record = {f"k{i}": i for i in range(2_001)}
    write_landing_file(
        tmp_path,
        "2026-01-01",
        "1.json",
        wide_record,
        wide_record,
        {"id": "b", "county": "Fen"},
    )
    ingest(str(tmp_path), lake.table("records"))
    result_df = lake.read("records").select("k2000", "county", "_rescued_data")
    assert_rows_equal(
        result_df, [("2000", None, None), ("2000", None, None), (None, "Fen", None)]
    )
