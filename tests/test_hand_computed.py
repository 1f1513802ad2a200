"""Test report queries on small datasets against hand-computed results."""

from __future__ import annotations

from datetime import UTC, datetime

from lauter.history.queries import state_moves
from lauter.operators.queries import late_data_filter
from lauter.quality.queries import late_allowance_costs
from tests.support.awkward import write_archive
from tests.support.frames import assert_rows_equal


def january_utc(day, hour=0, minute=0):
    return datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def write_single_table_archive(folder, table_name, columns, rows):
    return write_archive(
        folder, {table_name: [dict(zip(columns.split(), row)) for row in rows]}
    )


def test_lateness_is_counted_in_calendar_days(spark, tmp_path):
    records = [
        (1, "almost four days", january_utc(1), january_utc(4, 23, 59)),
        (2, "just over three days", january_utc(1, 23, 59), january_utc(5)),
        (3, None, january_utc(2), january_utc(2, 12)),
        (4, "wrong clock", january_utc(3), january_utc(2)),
    ]
    archive = write_single_table_archive(
        tmp_path, "bronze_records", "record_id id fetched_at landed_at", records
    )
    assert_rows_equal(
        late_data_filter(spark, archive).select("record_id", "days_late"),
        [(1, 3), (3, 0), (4, -1)],
    )


def test_version_is_lost_only_if_all_its_records_exceed_allowed_lateness(
    spark, tmp_path
):
    delays = [
        ("also on time", 0),
        ("also on time", 5),
        ("late", 2),
        ("late", 2),
        ("late", 20),
        (None, 9),
    ]
    records = [(key, january_utc(1), january_utc(1 + days)) for key, days in delays]
    archive = write_single_table_archive(
        tmp_path, "bronze_records", "id fetched_at landed_at", records
    )
    expected = [
        (0, 4, 1),
        (1, 4, 1),
        (2, 2, 0),
        (3, 2, 0),
        (4, 2, 0),
        *((days, 1, 0) for days in range(5, 15)),
    ]
    assert_rows_equal(late_allowance_costs(spark, archive), expected)


def test_state_moves_counts_transitions_and_distinct_breweries(spark, tmp_path):
    states_by_id = {
        "restless": ["A", "B", "A", "B"],
        "mover": ["A", "A", "B", None],
        "settled": ["B"],
    }
    versions = [
        (key, state, january_utc(day), "file", str(day))
        for key in states_by_id
        for day, state in enumerate(states_by_id[key], 1)
    ]
    archive = write_single_table_archive(
        tmp_path,
        "silver_history",
        "id state ingestion_time source_file row_hash",
        versions,
    )
    assert_rows_equal(
        state_moves(spark, archive),
        [("A", "B", 3, 2), ("B", "A", 1, 1), ("B", None, 1, 1)],
    )
