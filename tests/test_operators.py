from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    md5,
    regexp_replace,
    row_number,
    struct,
)

from lauter.operators.aggregation import aggregate
from lauter.operators.cleaning import (
    add_clean_phone,
    add_clean_url,
    add_event_time,
    add_folder_date,
)
from lauter.operators.components import find_connected_components
from lauter.operators.dedup import deduplicate, earliest_per_key, latest_per_key
from lauter.operators.filters import before_day, require_columns
from lauter.operators.lineage import add_audit_columns, add_row_hash
from lauter.operators.sequence import add_sequence_columns
from lauter.operators.skew import find_hot_keys, join_dimension, join_lookup
from tests.support import model
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_add_clean_phone():
    cases = [
        ("+1 (555) 010-2030", 15550102030),
        ("0044", 44),
        ("000-000", 0),
        ("n/a", None),
        (None, None),
    ]
    cases += [
        (str(2**63 - 1), 2**63 - 1),
        (str(2**63), None),
        ("５５5", 5),
        ("-1.5", 15),
    ]
    assert_rows_equal(add_clean_phone(create_df("phone string", cases)), cases)


def test_add_clean_url():
    cases = [
        (" HTTP://Ale.example/a_b?x=1 ", "http://ale.example/abx1"),
        ("É#", ""),
        ("K", "k"),
        (None, None),
    ]
    assert_rows_equal(add_clean_url(create_df("website_url string", cases)), cases)


def test_add_folder_date_uses_historical_timezone_rules():
    cases = [
        (datetime(2024, 1, 1, 2, 59, 59, tzinfo=UTC), "2023", "12", "31"),
        (datetime(2018, 1, 1, 2, 0, 0, tzinfo=UTC), "2018", "01", "01"),
    ]
    assert_rows_equal(add_folder_date(create_df("at timestamp", cases), "at"), cases)


def test_add_event_time():
    cases = [
        (" 2026-01-02 ", datetime(2026, 1, 2, tzinfo=UTC), date(2026, 1, 2)),
        (
            "2026-01-02T23:00:00.5-03:00",
            datetime(2026, 1, 3, 2, 0, 0, 500_000, UTC),
            date(2026, 1, 3),
        ),
        (
            "1969-12-31 23:59:59.9",
            datetime(1969, 12, 31, 23, 59, 59, 900_000, UTC),
            date(1969, 12, 31),
        ),
        ("2026-02-30", None, None),
    ]
    df = create_df("updated_at string", cases)
    assert_rows_equal(add_event_time(df, "updated_at"), cases)
    assert add_event_time(df) is df


def test_require_columns_rejects_only_nulls():
    df = create_df(
        "text string, number double", [("", math.nan), (None, 1.0), ("a", None)]
    )
    assert_rows_equal(require_columns(df, ["text", "number"]), [("", math.nan)])
    assert require_columns(df, "text").count() == 2
    assert require_columns(df, []) is df


def test_date_filter_is_pushed_down(spark, awkward_archive):
    history_df = spark.read.parquet(f"{awkward_archive}/silver_history.parquet")
    assert "LessThan(ingestion_time" in get_physical_plan(
        history_df.filter(before_day("ingestion_time", date(2025, 7, 1)))
    )


def test_row_hash_ignores_ingestion_metadata_and_detects_shifted_values_only_if_strict():
    df = create_df(
        "a string, b string, c string, source_file string",
        [("x", None, "y", "1"), ("x", "y", None, "2")],
    )
    assert_rows_equal(
        add_row_hash(df).select(col("row_hash") == md5(lit("x||y"))), [(True,), (True,)]
    )
    assert add_row_hash(df, strict=True).select("row_hash").distinct().count() == 2


def test_add_audit_columns_supports_any_file_source(spark, awkward_archive):
    ingestion_time = datetime(2026, 1, 1, 12, tzinfo=UTC)
    audited_df = add_audit_columns(
        spark.read.parquet(f"{awkward_archive}/state_areas.parquet"), ingestion_time
    )
    expected = [(f"file:{awkward_archive}/state_areas.parquet", ingestion_time)]
    assert_rows_equal(
        audited_df.select(
            regexp_replace("source_file", ":/+", ":/"), "ingestion_time"
        ).distinct(),
        expected,
    )


def test_deduplication_keeps_whole_rows():
    df = create_df(
        "key string, at int, value string",
        [(None, 1, "a"), (None, 2, None), (None, 2, None), ("", 5, "c")],
    )
    assert_rows_equal(
        deduplicate(df, ["key", "at"]), [(None, 1, "a"), (None, 2, None), ("", 5, "c")]
    )
    assert_rows_equal(
        latest_per_key(df, "key", "at", [count("*").alias("n")]),
        [(None, 2, None, 3), ("", 5, "c", 1)],
    )
    assert_rows_equal(earliest_per_key(df, "key", "at"), [(None, 1, "a"), ("", 5, "c")])


def test_aggregate():
    df = create_df(
        "key string, value int", [(None, 1), (None, 4), (None, None), ("a", None)]
    )
    metrics = [(name, "value", name) for name in ("COUNT", "Sum", "avg", "min", "max")]
    assert_rows_equal(
        aggregate(df, "key", metrics),
        [(None, 2, 5, 2.5, 1, 4), ("a", 0, None, None, None, None)],
    )
    assert aggregate(df, [], metrics) is df
    assert aggregate(df, "key") is df
    with pytest.raises(ValueError, match="median"):
        aggregate(df, [], [("middle", "value", "median")])


def create_skewed_df():
    rng = random.Random(1)
    keys = [*["hot"] * 8, *[None] * 5, *"abcdefghijk"]
    return create_df(
        "key string, at int, serial int",
        [(rng.choice(keys), rng.randrange(3), n) for n in range(600)],
    )


def test_find_hot_keys():
    df = create_skewed_df()
    assert find_hot_keys(df, "key") is None
    assert_rows_equal(
        df.filter(find_hot_keys(df, "key", 80)).select("key").distinct(),
        [("hot",), (None,)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_joins_match_standard_joins(how):
    df = create_skewed_df()
    lookup_df = create_df("key string, label int", [("hot", 1), ("a", 2), (None, 3)])
    expected = collect_tuples(df.join(lookup_df, "key", how))
    assert_rows_equal(join_lookup(df, lookup_df, "key", how, hot_key_rows=80), expected)
    assert_rows_equal(
        join_lookup(df, lookup_df, "key", how, hot_key_rows=1, sized_by=lookup_df),
        expected,
    )
    assert_rows_equal(join_dimension(df, lookup_df, "key", how), expected)


def test_dimension_over_row_limit_is_not_broadcast():
    df = create_skewed_df()
    dimension_df = create_df("key string", [("a",), ("b",)])
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            join_dimension(df, dimension_df, "key", max_rows=2)
        )
        assert "Broadcast" not in get_physical_plan(
            join_dimension(df, dimension_df, "key", max_rows=1)
        )


def test_sequence_columns_with_sliced_hot_keys_match_standard_window():
    df = create_skewed_df()
    window = Window.partitionBy("key").orderBy("at", "serial")
    value_struct = struct("serial")
    expected_df = df.select(
        "*",
        row_number().over(window),
        lag(value_struct).over(window),
        lead(value_struct).over(window),
    )
    result_df = add_sequence_columns(
        df, "key", ["at", "serial"], ["serial"], hot_key_rows=80
    )
    assert "_slice" in get_physical_plan(result_df)
    assert sorted(map(repr, collect_tuples(result_df))) == sorted(
        map(repr, collect_tuples(expected_df))
    )


def test_finds_connected_components_across_tasks():
    rng = random.Random(2)
    chain = list(range(400))
    shuffled_chain = rng.sample(range(400, 800), 400)
    edges = [
        *zip(chain, chain[1:]),
        *zip(shuffled_chain, shuffled_chain[1:]),
        *((1100, leaf) for leaf in range(800, 1100)),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)] + [
        (1101, 1101),
        (0, 1),
    ]
    nodes = range(-300, 1105)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        components_df = find_connected_components(
            create_df("node long", zip(nodes)),
            create_df("a long, b long", edges),
            links_per_slab=150,
        )
    assert_rows_equal(components_df, model.groups(nodes, edges))
