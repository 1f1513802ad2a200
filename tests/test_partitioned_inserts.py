from __future__ import annotations

import json
from unittest import mock

import pytest

from lauter import Layout
from lauter.layers import configured
from lauter.layers.configured import LOAD_METRICS_TABLE, load_configured_table
from lauter.operators import skew
from lauter.operators.lineage import add_row_hash
from lauter.operators.skew import HOT_KEY_ROWS, ROW_COUNT, TASK, deal_by_counts
from lauter.tables import merge
from lauter.tables import table as tables
from lauter.tables.merge import insert_unseen, count_incoming_rows
from tests.support.frames import (
    ReadCounter,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_tuples,
)

CASK_SCHEMA = "cask string, cellar string"


@pytest.mark.parametrize("keys, shuffles", [(["cask", "cellar"], 1), (["cask"], 2)])
def test_configured_load_minimizes_shuffles_and_hashes_after_last_shuffle(
    lake, tmp_path, keys, shuffles
):
    schema = "cask string, cellar string, litres double"
    casks_df = create_df(
        schema, [("a", "north", 1.5), ("a", "north", 1.5), ("b", "", None)]
    )
    casks_df.write.parquet(str(tmp_path / "casks"))
    config = {
        "source": "casks",
        "schema": schema,
        "target": "casks",
        "keys": keys,
        "partition_column": "cellar",
    }
    (tmp_path / "casks.json").write_text(json.dumps(config | {"progress": "files"}))
    plans, original_write = [], tables._write

    def capture_plan_and_write(name, df):
        plans.append(get_physical_plan(df))
        original_write(name, df)

    with mock.patch.object(tables, "_write", capture_plan_and_write):
        load_configured_table(lake, f"{tmp_path}/casks.json", str(tmp_path))

    last_stage, *earlier_stages = plans[0].split("Scan ")[0].split("Exchange ")
    assert len(earlier_stages) == shuffles
    assert "sha2" in last_stage.split("Sort ")[0]
    assert "row_hash" not in "".join(earlier_stages)
    hashed_df = add_row_hash(casks_df.distinct(), strict=True)
    assert_rows_equal(
        lake.read("casks").select(*hashed_df.columns), collect_tuples(hashed_df)
    )


def test_insert_unseen_deduplicates_when_key_includes_partition_column(lake):
    schema = "cask string, cellar string, fill long"
    existing_rows = [("kept", "north", 9), ("kept", "north", 9), (None, "north", 9)]
    table = lake.table("casks").create(
        Layout.of(create_df(schema, []), partition_by=["cellar"])
    )
    table.append(create_df(schema, existing_rows))
    incoming_rows = [
        ("kept", "north", 1),
        ("kept", "south", 2),
        ("kept", "south", None),
        (None, "north", 3),
    ]
    hot_key_df = lake.spark.range(5, 5 + HOT_KEY_ROWS).selectExpr(
        "'hot'", "'north'", "id"
    )

    insert_unseen(
        table,
        create_df(schema, incoming_rows).union(hot_key_df),
        ["cask", "cellar"],
        first_by="fill",
    )

    assert_rows_equal(
        table.read(),
        [
            *existing_rows,
            ("kept", "south", None),
            (None, "north", 3),
            ("hot", "north", 5),
        ],
    )


@pytest.fixture
def load_casks(lake, tmp_path):
    config = {
        "source": "casks",
        "schema": CASK_SCHEMA,
        "target": "casks",
        "keys": ["cask", "cellar"],
    }
    (tmp_path / "casks.json").write_text(
        json.dumps(config | {"partition_column": "cellar", "progress": "files"})
    )

    def load(rows):
        create_df(CASK_SCHEMA, rows).write.mode("append").parquet(
            str(tmp_path / "casks")
        )
        load_configured_table(lake, f"{tmp_path}/casks.json", str(tmp_path))

    return load


def test_configured_load_scans_batch_only_for_hot_keys_counts_and_write(
    load_casks, monkeypatch
):
    counter = ReadCounter()
    read_source = configured._read_source
    monkeypatch.setattr(
        configured, "_read_source", lambda *args: counter.watch(read_source(*args))
    )
    for load_count in (1, 2):
        load_casks([(f"{load_count}/{i}", "north") for i in range(10)])
        assert counter.rows == 3 * 10 * load_count


def test_configured_load_deduplicates_and_counts_nulls_duplicates_and_empty_batches(
    lake, load_casks
):
    edge_cases = [
        ("a", "north"),
        ("a", "north"),
        ("a", "North"),
        ("", ""),
        (None, "north"),
        ("a", None),
    ]
    for rows in (
        [],
        [(None, "west")],
        edge_cases,
        [*edge_cases, ("b", ""), *[("hot", "south")] * HOT_KEY_ROWS],
    ):
        load_casks(rows)

    expected_rows = [
        ("a", "north"),
        ("a", "North"),
        ("", ""),
        ("b", ""),
        ("hot", "south"),
    ]
    assert_rows_equal(lake.read("casks").select("cask", "cellar"), expected_rows)
    expected_counts = [
        ("west", 1, 1),
        ("north", 6, 2),
        ("North", 2, 0),
        ("", 3, 0),
        (None, 2, 2),
        ("south", HOT_KEY_ROWS, 0),
    ]
    assert_rows_equal(
        lake.read(LOAD_METRICS_TABLE)
        .groupBy("partition_value")
        .sum("record_count", "rejected"),
        expected_counts,
    )


def test_precomputed_hot_key_is_deduplicated_before_shuffle_despite_type_mismatch(lake):
    table = lake.table("casks").create(
        Layout.of(create_df(CASK_SCHEMA, []), partition_by=["cellar"])
    )
    df = lake.spark.range(3 * HOT_KEY_ROWS).selectExpr(
        "IF(id % 3 = 0, 0, id) AS cask", "'north' AS cellar"
    )
    with mock.patch.object(
        merge, "deal_by_counts", wraps=deal_by_counts
    ) as repartition_spy:
        with mock.patch.object(table, "append_arranged"):
            insert_unseen(
                table, df, df.columns, tally=count_incoming_rows(table, df, df.columns)
            )
    assert_rows_equal(
        repartition_spy.call_args.args[0].selectExpr(
            "count_if(cask = '0')", "count(*)"
        ),
        [(1, 2 * HOT_KEY_ROWS + 1)],
    )


def test_large_existing_partition_is_split_across_tasks_despite_few_incoming_rows(lake):
    existing_df = lake.spark.range(10_000).selectExpr(
        "string(id) AS cask", "'north' AS cellar"
    )
    table = lake.table("casks").replace(
        existing_df, Layout.of(existing_df, partition_by=["cellar"])
    )
    new_rows = [
        (f"new {i}", cellar)
        for cellar, count in [("north", 40), ("south", 400)]
        for i in range(count)
    ]
    incoming_df = create_df(
        CASK_SCHEMA, [*new_rows, *[(str(i), "north") for i in range(40)]]
    )

    insert_unseen(
        table,
        incoming_df,
        incoming_df.columns,
        tally=count_incoming_rows(table, incoming_df, incoming_df.columns),
    )

    assert_rows_equal(table.read(), [*collect_tuples(existing_df), *new_rows])
    new_files_df = (
        table.read()
        .filter("cask LIKE 'new%'")
        .select("cellar", "_metadata.file_name")
        .distinct()
    )
    assert_rows_equal(
        new_files_df.groupBy("cellar").count(), [("north", 2), ("south", 1)]
    )


@pytest.mark.parametrize("listed_groups", [1, 100])
def test_large_group_is_repartitioned_evenly_without_splitting_keys(
    spark, monkeypatch, listed_groups
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", listed_groups)
    df = spark.range(10_000).selectExpr(
        "id DIV 2 AS cask", "IF(id < 9000, NULL, id DIV 100) AS cellar"
    )
    repartitioned_df = deal_by_counts(
        df, "cellar", "cask", df.groupBy("cellar").count().toDF("cellar", ROW_COUNT)
    )
    partition_sizes = repartitioned_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 5_500
    assert repartitioned_df.select("cask", TASK).distinct().count() == 5_000
