from __future__ import annotations

import json
import time
from datetime import date
from itertools import pairwise
from unittest import mock
from urllib.error import HTTPError

import pytest
from pyspark.sql.types import StructType

from lauter import Layout
from lauter.sources import rest
from lauter.sources.archive import restore_line_files
from lauter.sources.json_files import read_json_arrays, read_json_lines, read_lines
from lauter.sources.paged import RecordedService, fetch_pages, read_feed
from lauter.sources.records import parse_line_objects, parse_lines, apply_schema
from lauter.sources.schemas import infer_line_schema, infer_schema
from lauter.sources.streams import read_stream
from lauter.streaming.sinks import append_stream
from tests.support.frames import assert_rows_equal, create_df, get_physical_plan
from tests.support.streams import StreamInputDir, write_landing_file

pytestmark = pytest.mark.usefixtures("spark")


def objects(*records):
    return parse_line_objects(
        create_df("payload string", [(json.dumps(record),) for record in records])
    )


def test_read_lines_adds_source_file_and_partition_columns(spark, tmp_path):
    root = tmp_path / "landing 100%"
    write_landing_file(root / "api", "2026-01-02", "a b+c%20é.json", "first\r", "")
    (root / "undated.json").write_text("last")
    file_metadata = ("api/year=2026/month=01/day=02/a b+c%20é.json", "2026", "01", "02")
    expected = [
        ("first\r", *file_metadata),
        ("", *file_metadata),
        ("last", "undated.json", None, None, None),
    ]
    for path in (str(root), f"file://{root}/"):
        assert_rows_equal(read_lines(spark, path).drop("landed_at"), expected)


def test_restored_line_files_round_trip(spark, tmp_path):
    lines = [
        ("\ufeff{}", "", "2026", "", "a/b"),
        ("{}\r", "é/" * 200, "007", " ", "%41+"),
    ]
    archived_df = create_df(
        "payload string, source_file string, year string, month string, day string",
        lines,
    )
    restored_df = read_lines(spark, restore_line_files(archived_df, str(tmp_path)))
    assert_rows_equal(
        restored_df.filter("payload != ''").select(*archived_df.columns), lines
    )


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    write_landing_file(tmp_path, "2026-01-01", "1.json", {"zip": 10}, '{"broken": 1')
    write_landing_file(tmp_path, "2026-01-02", "2.json", {"zip": "10", "late": True})
    records_df = read_json_lines(spark, str(tmp_path)).drop(
        "source_file", "landed_at", "year", "month", "_rescued_data"
    )
    assert records_df.columns == ["day", "late", "zip"]
    assert_rows_equal(records_df, [("01", None, "10"), ("02", "true", "10")])


def test_json_fields_that_collide_with_line_columns_are_preserved(spark, tmp_path):
    write_landing_file(tmp_path, "2026-01-01", "1.json", {"payload": "own", "day": 7})
    assert_rows_equal(
        read_json_lines(spark, str(tmp_path)).select("payload", "day", "day_2"),
        [("own", "01", "7")],
    )


def test_reads_multiline_json_arrays(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        json.dumps([{"id": "a"}, 5, {"id": 7}], indent=2)
    )
    (tmp_path / "cut.json").write_text('[{"id": "lost"},')
    assert_rows_equal(
        read_json_arrays(spark, str(tmp_path)).select("item_no", "id"),
        [(1, "a"), (3, "7")],
    )


def test_fields_that_do_not_match_schema_are_rescued():
    schema = StructType.fromDDL(
        "n int, ok boolean, on date, tags array<string>, name string"
    )
    valid_record = {"n": 1, "ok": True, "on": "2026-01-02", "tags": ["a"], "name": 5}
    invalid_record = {
        "n": 1.5,
        "ok": "true",
        "on": "soon",
        "tags": "a",
        "name": {},
        "N": 2,
        "none": None,
    }
    rescued = '{"N":"2","n":"1.5","name":"{}","ok":"true","on":"soon","tags":"a"}'
    typed_df = apply_schema(
        objects(valid_record, invalid_record), schema, rescue=True, nested_as_text=False
    )
    assert_rows_equal(
        typed_df.withColumn("tags", typed_df.tags[0]),
        [(1, True, date(2026, 1, 2), "a", "5", None), (*[None] * 5, rescued)],
    )


@pytest.mark.parametrize("rescue", [True, False])
def test_flat_json_lines_are_parsed_into_typed_columns(rescue):
    lines_df = create_df(
        "payload string", [('{"name":"a"}',), ('{"name":"b","n":1,"Ok":true}',)]
    )
    typed_df = parse_lines(
        lines_df, StructType.fromDDL("name string, n int, Ok boolean"), rescue
    )
    assert_rows_equal(
        typed_df.select("name", "n", "Ok"), [("a", None, None), ("b", 1, True)]
    )


def test_schema_inference_includes_all_fields_of_wide_and_sparse_records():
    wide_record = {f"k{i}": 1 for i in range(2_100)}
    lines_df = create_df(
        "payload string",
        [
            (json.dumps(record),)
            for record in (wide_record, wide_record, {"county": "Fen"})
        ],
    )
    assert (
        {*infer_schema(parse_line_objects(lines_df)).names}
        == {*infer_line_schema(lines_df).names}
        == {*wide_record, "county"}
    )


def test_lines_are_parsed_once_when_filtering_on_multiple_fields(spark, tmp_path):
    write_landing_file(tmp_path, "2026-01-01", "1.json", {"id": "a"})
    records_df = read_json_lines(
        spark, str(tmp_path), Layout.load(spark, "feed").schema
    )
    plan = get_physical_plan(
        records_df.filter("id IS NOT NULL AND state != ''").select("name")
    )
    assert plan.count('{"values":[') == 1
    assert "Python" not in plan


def test_read_stream_prefers_path_over_table_and_requires_a_source(lake):
    input_dir = StreamInputDir("id string")
    input_dir.deliver(("from the path",))
    append_stream(
        read_stream(lake.spark, input_dir.path, table="no_such_table"),
        lake.table("copy"),
    )
    assert_rows_equal(lake.read("copy").select("id"), [("from the path",)])
    with pytest.raises(ValueError, match="a path or a table"):
        read_stream(lake.spark)


def test_read_feed_reads_only_requested_pages():
    responses = [(page, 1, page, 200, f'[{{"id":{page}}}]') for page in range(8)]
    service = RecordedService(
        create_df(
            "response_id long, run_id long, page int, http_status int, body string",
            responses,
        )
    )
    records_df = read_feed(
        service,
        create_df("run_id long", [(1,)]),
        StructType.fromDDL("id int"),
        range(2, 7, 2),
    )
    assert_rows_equal(records_df.select("id"), [(2,), (4,), (6,)])


def test_read_feed_supports_live_rest_service(tmp_path):
    for name, body in {
        "7-1": '[{"id":"a"}]',
        "7-2": "[]",
        "7-4": '[{"id":"b"}]',
        "8-1": "busy",
    }.items():
        (tmp_path / name).write_text(body)
    service = rest.RestService(
        rest.Endpoint(tmp_path.as_uri() + "/{feed_id}-{page}"), tasks=2
    )
    runs_df = create_df("run_id long, feed_id long", [(1, 7), (2, 8)])
    records_df = read_feed(
        service, runs_df, StructType.fromDDL("id string"), range(1, 6)
    )
    assert_rows_equal(records_df, [(1, 1, 1, "a"), (1, 4, 1, "b")])


def test_requests_are_rate_limited_with_timeout_and_no_retries():
    failures = [HTTPError("", 503, "busy", None, None), TimeoutError()]
    endpoint = rest.Endpoint("https://feed.invalid/?page={page}")
    with mock.patch.object(
        rest, "urlopen", side_effect=failures
    ) as mock_urlopen, mock.patch.object(time, "sleep") as mock_sleep:
        responses = endpoint.fetch({"run_id": 1, "feed_id": 1}, range(1, 3))
    assert responses["http_status"].to_pylist() == [503, None]
    assert mock_urlopen.call_args_list == [
        mock.call(f"https://feed.invalid/?page={page}", timeout=100) for page in (1, 2)
    ]
    assert mock_sleep.call_args_list == [mock.call(0.010)] * 2


def test_requests_within_a_run_are_at_least_10ms_apart():
    endpoint = rest.Endpoint(
        "https://feed.invalid/{page}",
        transport=lambda *_: (200, b"%d" % time.monotonic_ns()),
    )
    responses_df = rest.RestService(endpoint).responses(
        create_df("run_id long, feed_id long", [(1, 1), (2, 1)]), range(1, 61)
    )
    for run_id in (1, 2):
        timestamps_ns = [
            int(row.body)
            for row in responses_df.filter(f"run_id = {run_id}").sort("page").collect()
        ]
        assert len(timestamps_ns) == 60
        assert min(curr - prev for prev, curr in pairwise(timestamps_ns)) >= 10_000_000


def test_runs_sharing_a_connection_share_rate_limit_delays():
    endpoint = rest.Endpoint(
        "https://feed.invalid/{run_id}/{page}",
        transport=lambda url, _: (200, url[-3:].encode()),
    )
    with mock.patch.object(time, "sleep") as mock_sleep:
        responses = endpoint.fetch_in_turn(
            [{"run_id": run_id} for run_id in (7, 8, 9)], range(1, 3)
        )
    assert responses["body"].to_pylist() == ["7/1", "8/1", "9/1", "7/2", "8/2", "9/2"]
    assert mock_sleep.call_args_list == [mock.call(0.010)] * 2


def test_runs_sharing_a_connection_each_fetch_all_pages_at_least_10ms_apart():
    endpoint = rest.Endpoint(
        "https://feed.invalid/{page}",
        transport=lambda *_: (200, b"%d" % time.monotonic_ns()),
    )
    service = rest.RestService(
        endpoint, tasks=1, connections=2, runs_per_connection=200
    )
    runs_df = create_df(
        "run_id long, feed_id long", [(run_id, 1) for run_id in range(401)]
    )
    responses = sorted(service.responses(runs_df, range(1, 13)).collect())
    assert [response[:2] for response in responses] == [
        (run_id, page) for run_id in range(401) for page in range(1, 13)
    ]
    assert (
        min(
            int(curr.body) - int(prev.body)
            for prev, curr in pairwise(responses)
            if curr.page > 1
        )
        >= 10**7
    )


def test_file_url_is_read_without_urlopen(tmp_path):
    (tmp_path / "é 100%").write_text("[]")
    with mock.patch.object(rest, "urlopen", side_effect=AssertionError):
        responses = [
            rest.anonymous_get((tmp_path / name).as_uri(), 1)
            for name in ("é 100%", "absent")
        ]
    assert responses == [(200, b"[]"), (None, None)]


def test_unsupported_url_scheme_is_rejected():
    with pytest.raises(ValueError, match="scheme"):
        rest.Endpoint("hdfs://mirror/{page}.json")


def test_page_with_invalid_utf8_is_treated_as_failed():
    endpoint = rest.Endpoint(
        "https://feed.invalid/{page}", transport=lambda *_: (200, b'[{"id":"\xff"}]')
    )
    pages_df = fetch_pages(
        rest.RestService(endpoint),
        create_df("run_id long, feed_id long", [(1, 1)]),
        range(1, 2),
    )
    assert_rows_equal(pages_df, [(1, 1, None)])
