"""Test physical query plans with automatic broadcast joins disabled to simulate large tables."""

from __future__ import annotations

import pytest

from lauter.history import queries as history
from lauter.layers import queries as layers
from lauter.operators import queries as operators
from lauter.quality import queries as quality
from lauter.sources import queries as sources
from tests.support.frames import get_physical_plan, settings


@pytest.fixture
def plan_of(spark, awkward_archive):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda query: get_physical_plan(query(spark, awkward_archive))


@pytest.mark.parametrize(
    "query",
    [
        operators.row_change_hash,
        operators.required_fields_filter,
        operators.standardize_event_time,
        operators.late_data_filter,
        operators.clean_phone,
        operators.clean_url,
        operators.local_date_parts,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [operators.dedup_by_key, operators.grouped_metrics, history.current_breweries],
)
def test_partial_aggregation_precedes_single_shuffle(plan_of, query):
    _, pre_shuffle_plan = plan_of(query).split("Exchange")
    assert "partial_" in pre_shuffle_plan


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "PushedFilters: [IsNotNull(id), IsNotNull(name)" in plan_of(
        operators.required_fields_filter
    )
    assert "ReadSchema: struct<record_id:bigint,phone:string>" in plan_of(
        operators.clean_phone
    )


def test_all_columns_are_profiled_in_one_scan(plan_of):
    assert plan_of(quality.column_profile).count("FileScan") == 1


def test_preview_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(sources.url_check_preview)


def test_responses_are_scanned_once_and_shuffled_once(plan_of):
    downstream_plan, _, runs_scan = plan_of(sources.paged_source_read).split("FileScan")
    assert downstream_plan.count("Exchange") == 1
    assert "ReadSchema: struct<run_id:bigint>" in runs_scan


def test_bronze_read_avoids_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of(layers.land_daily_feed)
