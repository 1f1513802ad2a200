from __future__ import annotations

import json
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2
from pyspark.sql.types import IntegerType, StructField, StructType

from lauter import Lake, Layout
from lauter.storage import unique_name
from lauter.tables import merge
from lauter.tables.merge import (
    append_idempotent,
    insert_unseen,
    merge_insert,
    sync_snapshot,
)
from lauter.tables.table import NotNullViolation, Table
from lauter.tables.upkeep import compact, expire_versions, promote_rescued
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

KEY_VALUE_SCHEMA = "key string, value int"


def layout(columns=KEY_VALUE_SCHEMA, **layout_options):
    return Layout(StructType.fromDDL(columns), **layout_options)


def reopened(lake):
    """Reopen the lake with an empty catalog namespace to simulate a new application."""
    return Lake(lake.spark, lake.root, unique_name("reopened"))


def test_layout_loads_from_schema_json_layout_json_or_ddl(spark, tmp_path):
    schema = StructType.fromDDL("state string, total bigint not null")
    (tmp_path / "bare.json").write_text(schema.json())
    (tmp_path / "wrapped.json").write_text(
        json.dumps({"partition_by": ["state"], "schema": schema.jsonValue()})
    )
    assert Layout.load(spark, f"{tmp_path}/bare.json") == Layout(schema)
    assert Layout.load(spark, f"{tmp_path}/wrapped.json") == Layout(schema, ["state"])
    assert Layout.load(spark, "state string, total bigint not null") == Layout(schema)
    assert Layout.load(spark, " (state string, total bigint not null)\n") == Layout(
        schema
    )
    with pytest.raises(ValueError, match="country"):
        Layout(schema, ["country"])


def test_columns_are_matched_by_name(lake):
    table = lake.table("pairs").create(layout())
    table.append(create_df("extra int, VALUE long, key string", [(9, 1, "a")]))
    table.append(create_df("key string", [("b",)]))
    assert_rows_equal(
        lake.spark.sql(f"SELECT * FROM {lake.namespace}.pairs"), [("a", 1), ("b", None)]
    )


def test_lake_can_be_reopened_from_root_path(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "it's a lake"), unique_name("odd_path"))
    rows = [(None, 1), ("", 2), ("A/b", 3), ("a/b", 4), ("007", 5)]
    lake.table("pairs").create(layout(partition_by=["key"])).append(
        create_df(KEY_VALUE_SCHEMA, rows)
    )
    assert_rows_equal(
        reopened(lake).table("pairs").create(layout("other int")).read(), rows
    )


def test_create_does_not_overwrite_table_not_managed_by_lake(lake):
    create_df(KEY_VALUE_SCHEMA, [("theirs", 1)]).write.saveAsTable(
        f"{lake.namespace}.pairs"
    )
    with pytest.raises(ValueError, match="not stored in"):
        lake.table("pairs").create(layout())
    assert_rows_equal(lake.spark.table(f"{lake.namespace}.pairs"), [("theirs", 1)])


def test_not_null_violation_rejects_entire_write(lake):
    table = lake.table("pairs").replace(
        create_df(KEY_VALUE_SCHEMA, [("", 1)]), layout("key string not null, value int")
    )
    source_df = create_df(KEY_VALUE_SCHEMA, [("b", 2), (None, 3)])
    for write in (table.append, table.replace):
        with pytest.raises(NotNullViolation, match="key"):
            write(source_df)
    assert_rows_equal(reopened(lake).read("pairs"), [("", 1)])


def test_replace_resets_checkpoint_rewrite_preserves_it_and_neither_deletes_files(lake):
    table = lake.table("pairs").replace(
        create_df(KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]), layout()
    )
    files = table.read().inputFiles()
    checkpoint_dir = table.progress_folder("load")
    table.rewrite(table.read().filter("value = 2"))
    assert_rows_equal(table.read(), [("b", 2)])
    assert table.progress_folder("load") == checkpoint_dir
    table.replace(None, layout("other int"))
    assert table.read().columns == ["other"]
    assert table.progress_folder("load") != checkpoint_dir
    assert all(Path(file.removeprefix("file:")).exists() for file in files)


def test_uncommitted_files_from_aborted_write_are_ignored(lake):
    table = lake.table("pairs").create(layout())
    task_output_dir = (
        f"{table.root}/{table.generation}/_temporary/0/task_202601010000_0001_m_000000"
    )
    create_df(KEY_VALUE_SCHEMA, [("a", 1)]).write.parquet(task_output_dir)
    insert_unseen(table, create_df(KEY_VALUE_SCHEMA, [("a", 1)]), "key")
    assert_rows_equal(table.read(), [("a", 1)])


def test_opening_table_preserves_up_to_date_catalog_entry(lake):
    table_name = lake.table("pairs").create(layout()).name
    lake.spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ('team' = 'ingest')")
    Lake(lake.spark, lake.root, lake.namespace).table("pairs")
    assert_rows_equal(
        lake.spark.sql(f"SHOW TBLPROPERTIES {table_name} ('team')"),
        [("team", "ingest")],
    )


def test_reopened_lake_reads_rows_appended_by_another_application(lake):
    assert lake.table("pairs").create(layout()).read().isEmpty()
    reopened(lake).table("pairs").append(create_df(KEY_VALUE_SCHEMA, [("a", 1)]))
    assert_rows_equal(
        Lake(lake.spark, lake.root, lake.namespace).read("pairs"), [("a", 1)]
    )


def test_merge_inserts_duplicate_new_keys_and_never_matches_null_keys(lake):
    table = lake.table("pairs").replace(
        create_df(KEY_VALUE_SCHEMA, [("old", 1), (None, 1)]), layout()
    )
    source_df = create_df(
        "value long, key string",
        [(1, "old"), (2, "old"), (1, "new"), (1, "new"), (1, None)],
    )
    for _ in range(2):
        merge_insert(table, source_df, ["key", "value"])
    assert_rows_equal(
        table.read(), [("old", 1), ("old", 2), *[("new", 1)] * 2, *[(None, 1)] * 3]
    )


def test_merge_prunes_partitions_absent_from_source(lake):
    table = lake.table("pairs").replace(
        create_df(KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), (None, 1)]),
        layout(partition_by=["key"]),
    )
    # Add a corrupt file so that any scan of this partition fails.
    next(Path(table.root.removeprefix("file:")).glob("*/key_key=b")).joinpath(
        "broken.parquet"
    ).write_text("broken")
    insert_unseen(
        table,
        create_df(KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("", 1)]),
        ["key", "value"],
    )
    affected_partitions = table.partitions_of(
        create_df(KEY_VALUE_SCHEMA, [("a", 0), ("", 0)])
    )
    assert_rows_equal(
        table.read_partitions(affected_partitions), [("a", 1), ("a", 2), ("", 1)]
    )


def test_merge_scans_all_partitions_when_key_excludes_partition_columns(lake):
    table = lake.table("pairs").replace(
        create_df(KEY_VALUE_SCHEMA, [("a", 1)]), layout(partition_by=["value"])
    )
    merge_insert(table, create_df(KEY_VALUE_SCHEMA, [("a", 2)]), "key")
    assert_rows_equal(table.read(), [("a", 1)])


def test_merge_into_bucketed_table_shuffles_only_source_and_reads_only_keys(lake):
    table = lake.table("pairs").replace(
        create_df(KEY_VALUE_SCHEMA, [("a", 1)]), layout(bucket_by=["key"])
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), mock.patch.object(
        table, "append"
    ) as mock_append:
        insert_unseen(table, create_df(KEY_VALUE_SCHEMA, [("a", 2), ("b", 3)]), "key")
        plan = get_physical_plan(mock_append.call_args.args[0].repartition(2, "key"))
    assert plan.count("Exchange") == 1
    assert "Bucketed: true" in plan
    assert "ReadSchema: struct<key:string>" in plan


def test_non_unique_target_keys_are_deduplicated_before_shuffle(lake):
    table = lake.table("pairs").replace(
        create_df(KEY_VALUE_SCHEMA, [("a", 1), ("a", 2)]),
        layout(partition_by=["value"]),
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), mock.patch.object(
        table, "append"
    ) as mock_append:
        insert_unseen(table, create_df(KEY_VALUE_SCHEMA, [("a", 3)]), "key")
        *_, pre_shuffle_plan = get_physical_plan(mock_append.call_args.args[0]).split(
            "Exchange"
        )
    assert "HashAggregate" in pre_shuffle_plan
    assert "FileScan" in pre_shuffle_plan


def test_large_target_is_filtered_to_source_keys_before_sorting(lake, monkeypatch):
    monkeypatch.setattr(merge, "_SORT_UP_TO_BYTES", 0)
    table = lake.table("pairs").replace(
        create_df(KEY_VALUE_SCHEMA, [("a", 1), ("c", 1)]), layout(bucket_by=["key"])
    )
    plans, original_append = [], table.append
    monkeypatch.setattr(
        table,
        "append",
        lambda df: (plans.append(get_physical_plan(df)), original_append(df)),
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        insert_unseen(table, create_df(KEY_VALUE_SCHEMA, [("a", 2), ("b", 3)]), "key")
    plan_above_target_scan = plans[0].split("ShuffledHashJoin")[1].split("FileScan")[0]
    assert "Sort" not in plan_above_target_scan
    assert "Exchange" not in plan_above_target_scan
    assert_rows_equal(table.read(), [("a", 1), ("b", 3), ("c", 1)])


def test_partition_listing_returns_none_when_limit_is_exceeded(lake):
    table = lake.table("pairs").create(layout(partition_by=["key"]))
    assert (
        table.partitions_of(
            create_df(KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("c", 1)]), most=2
        )
        is None
    )


def test_replayed_append_adds_only_missing_rows(lake):
    table = lake.table("pairs").create(layout())
    rows = [("a", 1), ("a", 1), (None, 2)]
    for load_id, source_rows in [
        ("first", rows[:1]),
        ("first", rows),
        ("first", rows),
        ("second", rows[:1]),
    ]:
        append_idempotent(table, create_df(KEY_VALUE_SCHEMA, source_rows), load_id)
    assert_rows_equal(
        table.read(), [*[(*row, "first") for row in rows], ("a", 1, "second")]
    )


def test_idempotent_append_skips_table_read_on_first_attempt(lake):
    table = lake.table("pairs").create(layout())
    with mock.patch.object(Table, "read", side_effect=AssertionError):
        for load_id in ("first", "second"):
            append_idempotent(table, create_df(KEY_VALUE_SCHEMA, [("a", 1)]), load_id)
    append_idempotent(
        reopened(lake).table("pairs"), create_df(KEY_VALUE_SCHEMA, [("a", 1)]), "first"
    )
    assert_rows_equal(
        reopened(lake).read("pairs"), [("a", 1, "first"), ("a", 1, "second")]
    )


def test_keyed_table_supports_upsert_delete_time_travel_and_compaction(lake):
    table = lake.keyed_table("pairs").create(layout(), "key")
    table.upsert(create_df(KEY_VALUE_SCHEMA, [("a", 1), (None, 1), ("", 1)]))
    table.upsert(
        create_df(
            f"{KEY_VALUE_SCHEMA}, _deleted boolean", [(None, 2, False), ("a", 0, True)]
        )
    )
    assert_rows_equal(table.read(as_of=1), [("a", 1), (None, 1), ("", 1)])
    table.compact(after_revisions=2)
    assert table.changes.read().count() == 2
    table.upsert(create_df(KEY_VALUE_SCHEMA, [("", None)]))
    assert_rows_equal(
        lake.spark.table(f"{lake.namespace}.pairs"), [(None, 2), ("", None)]
    )
    assert_rows_equal(reopened(lake).read("pairs"), [(None, 2), ("", None)])
    assert "Exchange" not in get_physical_plan(table.read())


def test_table_matches_snapshot_after_sync(lake):
    table = lake.keyed_table("pairs").create(layout(), "key")
    table.upsert(
        create_df(KEY_VALUE_SCHEMA, [("same", None), ("changed", 1), ("gone", 1)])
    )
    snapshot = [("same", None), ("changed", None), ("", 5)]
    expected_actions = [
        ("same", "keep", None),
        ("changed", "update", None),
        ("gone", "delete", 1),
        ("", "insert", 5),
    ]
    assert_rows_equal(
        sync_snapshot(table, create_df(KEY_VALUE_SCHEMA, snapshot), ["value"]),
        expected_actions,
    )
    assert_rows_equal(table.read(), snapshot)
    assert_rows_equal(
        sync_snapshot(table, create_df(KEY_VALUE_SCHEMA, snapshot), ["value"]).select(
            "change_kind"
        ),
        [("keep",)] * 3,
    )


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failed_commit(
    lake,
):
    table = lake.table("pairs").create(layout(partition_by=["key"]))
    rows = [("tidy", 0), ("split", 1), ("split", 1)]
    table.append(create_df(KEY_VALUE_SCHEMA, rows[:2]))
    table.append(create_df(KEY_VALUE_SCHEMA, rows[2:]))
    with mock.patch.object(Table, "_publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        compact(table)
    assert_rows_equal(reopened(lake).read("pairs"), rows)

    assert compact(table) == ["key_key=split"]
    assert compact(table) == []
    assert f"{table.root}/{table.generation}/key_key=split" in table.unused_folders()
    table.append(create_df(KEY_VALUE_SCHEMA, [("split", 2)]))

    table = reopened(lake).table("pairs")
    assert_rows_equal(table.read(), [*rows, ("split", 2)])
    assert_rows_equal(table.files().groupBy("key").count(), [("tidy", 1), ("split", 2)])


def test_date_partitioned_table_lists_file_sizes_without_opening_files(lake):
    columns = "month string, value int"
    table = lake.table("months").replace(
        create_df(columns, [("01", 1)]), layout(columns, partition_by=["month"])
    )
    (file,) = Path(table.root.removeprefix("file:")).glob("*/month_key=01/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    file.write_text("broken")
    assert_rows_equal(table.files(), [("01", "month_key=01", 6)])
    assert compact(table) == []


@pytest.mark.parametrize(
    "keys",
    [[], ["01", "1"], [None, ""], ["01", "a-b", None, "", "A", "is.null", "a/b=%"]],
)
def test_file_partition_values_match_rows_before_and_after_compaction(
    spark, tmp_path, keys
):
    columns = "key string, day date"
    lake = Lake(spark, f"{tmp_path}/the lake", unique_name("lake"))
    table = lake.table("days").create(layout(columns, partition_by=["key", "day"]))
    fragmented_rows, unfragmented_rows = (
        [(key, date(2026, 1, day)) for key in keys] for day in (1, 2)
    )
    for rows in (fragmented_rows + unfragmented_rows, fragmented_rows * 2):
        table.append(create_df(columns, rows).coalesce(1))
    assert_rows_equal(
        table.files().select("key", "day"), fragmented_rows * 2 + unfragmented_rows
    )

    assert len(compact(table)) == len(fragmented_rows)

    assert_rows_equal(
        table.files().select("key", "day"), fragmented_rows + unfragmented_rows
    )
    file_sizes_df = table.read().select("key", "day", "_metadata.file_size").distinct()
    assert_rows_equal(table.files().drop("partition"), collect_tuples(file_sizes_df))
    assert_rows_equal(table.read(), fragmented_rows * 3 + unfragmented_rows)


def test_compaction_writes_one_file_per_task(lake):
    table = lake.table("pairs").create(layout(partition_by=["key"]))
    rows = [(key, 1) for key in "abcdefghijkl"]
    for _ in range(2):
        table.append(create_df(KEY_VALUE_SCHEMA, rows))
    compact(table)
    files = table.read().select("key", "_metadata.file_name").distinct().collect()
    task_ids = [int(name.split("-")[1]) for _, name in files]
    assert sorted(task_ids) == list(range(12))
    assert_rows_equal(table.read(), rows * 2)


def test_compacts_unpartitioned_table(lake):
    table = lake.table("numbers").create(layout("id long"))
    table.append(lake.spark.range(0, 40, 1, 4))
    compact(table)
    assert table.files().count() == 1
    assert_rows_equal(table.read(), zip(range(40)))


def create_fragmented_table(lake, **layout_options):
    table = lake.table("numbers").create(
        layout("id long, noise string", bucket_by=["id"], **layout_options)
    )
    for start_id in range(0, 8_000, 1_000):
        table.append(
            lake.spark.range(start_id, start_id + 1_000).withColumn(
                "noise", sha2(F.hex("id"), 512)
            )
        )
    return table


@pytest.mark.parametrize("buckets", [None, 7])
def test_compaction_writes_one_file_per_bucket_and_is_idempotent(lake, buckets):
    table = create_fragmented_table(lake, buckets=buckets)
    assert compact(table) == [""]
    assert table.files().count() == table.bucket_count == (buckets or 2)
    assert compact(table) == []
    assert_rows_equal(table.read().select("id"), zip(range(8_000)))
    (unused_dir,) = table.unused_folders()
    assert not any(
        file.replace(":///", ":/").startswith(unused_dir)
        for file in table.read().inputFiles()
    )


@pytest.mark.parametrize("buckets", [None, 2])
def test_compaction_respects_target_file_size_and_increases_bucket_count_unless_fixed(
    lake, buckets
):
    table = create_fragmented_table(lake, buckets=buckets)
    assert compact(table, file_bytes=200_000) == [""]
    assert compact(table, file_bytes=200_000) == []
    assert table.files().agg(F.max("bytes")).first()[0] < 220_000
    assert reopened(lake).table("numbers").bucket_count == (buckets or 6)
    insert_unseen(table, lake.spark.range(7_990, 8_010), "id")
    assert_rows_equal(table.read().select("id"), zip(range(8_010)))


def test_rewrite_produces_one_file_per_bucket(lake):
    table = create_fragmented_table(lake)
    table.rewrite(table.read().filter("id > 5"))
    assert table.files().count() == 2


def test_expire_versions_retains_versions_current_at_cutoff_and_is_idempotent(lake):
    versions = [("a", 1), ("a", 2), ("a", 10), ("b", 1)]
    rows = [
        (key, datetime(2025, month, 1, tzinfo=UTC), "file", f"hash {month}")
        for key, month in versions
    ]
    history_df = create_df(
        "id string, ingestion_time timestamp, source_file string, row_hash string", rows
    )
    table = lake.table("history").replace(history_df, Layout.of(history_df))
    for _ in range(2):
        expire_versions(table, date(2025, 10, 1))
        assert_rows_equal(table.read(), rows[1:])


def test_expire_versions_shuffles_only_keys(lake):
    columns = "id string, row_hash string, ingestion_time timestamp, source_file string, name string"
    table = lake.table("history").create(layout(columns, bucket_by=["id", "row_hash"]))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), mock.patch.object(
        table, "rewrite"
    ) as mock_rewrite:
        expire_versions(table, date(2025, 10, 1))
        plan = get_physical_plan(
            mock_rewrite.call_args.args[0].repartition(2, "id", "row_hash")
        )
    plan_above_row_scan, _, key_scan = plan.split("FileScan")
    assert "Exchange" not in plan_above_row_scan
    assert "name" not in key_scan


def test_promote_rescued_preserves_other_fields_and_is_idempotent(lake):
    rescued_values = [
        '{"founded":"1990"}',
        '{"z":1.50,"founded":1875,"a":"x"}',
        '{"founded": "c. 1990"}',
        None,
    ]
    expected = [
        (None, 1990),
        ('{"z":1.50,"a":"x"}', 1875),
        ('{"founded": "c. 1990"}', None),
        (None, None),
    ]
    source_df = create_df("_rescued_data string", zip(rescued_values)).withColumn(
        "name", lit("kept")
    )
    table = lake.table("history").replace(source_df, Layout.of(source_df))
    for _ in range(2):
        promote_rescued(table, StructField("founded", IntegerType()), "[0-9]{4}")
        assert_rows_equal(
            table.read(), [(rescued, "kept", founded) for rescued, founded in expected]
        )
