"""Test queries against a Python reference model where strict JSON parsing or arbitrary row selection rules out SQL."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from operator import itemgetter

import pytest

from lauter.feed import FEED_FIELDS
from lauter.layers import queries as layers
from lauter.matching import queries as matching
from lauter.operators import queries as operators
from lauter.plans import queries as plans
from lauter.quality import queries as quality
from lauter.sources import queries as sources
from lauter.streaming import queries as streaming
from lauter.tables import queries as tables
from tests.support import model
from tests.support.frames import assert_rows_equal, stored, collect_tuples

folder = itemgetter("year", "month", "day")
version_key = itemgetter("id", "row_hash")


def read_line_objects(archive):
    return list(model.iter_line_objects(stored(archive, "bronze_lines")))


def read_line_versions(archive):
    versions = [
        {**line, **model.to_silver_record(record)}
        for line, record in read_line_objects(archive)
    ]
    return [version for version in versions if version["id"] is not None]


def read_response_objects(archive):
    responses = {
        response["response_id"]: response for response in stored(archive, "api_pages")
    }
    return [
        (response_id, position, record)
        for response_id, response in sorted(responses.items())
        for position, record in model.enumerate_page_objects(
            model.parse_page_items(response)
        )
    ]


def assert_deduplicated_by_key(result_df, candidates, keys):
    """Assert that ``result_df`` has exactly one row per key in ``candidates``, each matching one candidate in full."""
    assert_rows_equal(
        result_df.select(*keys), {tuple(row[key] for key in keys) for row in candidates}
    )
    assert set(collect_tuples(result_df)) <= set(
        map(itemgetter(*result_df.columns), candidates)
    )


def test_land_daily_feed(spark, archive):
    expected = [
        (
            *day.isoformat().split("-"),
            feed_id,
            *model.texts(record, "id", "name", "state"),
        )
        for feed_id, day, record in model.iter_landed_records(
            stored(archive, "api_runs"), stored(archive, "api_pages")
        )
    ]
    assert_rows_equal(layers.land_daily_feed(spark, archive), expected)


def test_land_feed_rerun(spark, archive):
    runs = stored(archive, "api_runs")
    expected = [
        (
            call_no,
            *day.isoformat().split("-"),
            feed_id,
            *model.texts(record, "id", "name", "state"),
            len(record),
        )
        for call_no, input_runs in enumerate(
            [[run for run in runs if run["trigger_kind"] == "schedule"], runs], 1
        )
        for feed_id, day, record in model.iter_landed_records(
            input_runs, stored(archive, "api_pages")
        )
    ]
    assert_rows_equal(layers.land_feed_rerun(spark, archive), expected)


def test_declared_ingest_to_gold(spark, archive):
    second_run_start = datetime(2026, 1, 29, tzinfo=UTC)
    records = [
        (1 + (line["landed_at"] >= second_run_start), record)
        for line, record in read_line_objects(archive)
    ]
    records.sort(key=itemgetter(0))
    fields = sorted(
        {"id", "state"}.union(*(record for run_no, record in records if run_no == 1))
    )
    versions = [
        {**model.to_silver_record(record, fields), "run_no": run_no}
        for run_no, record in records
    ]
    first_run_by_key = {
        version_key(version): version["run_no"] for version in reversed(versions)
    }
    candidates = [
        row
        for row in versions
        if row["id"] is not None and row["run_no"] == first_run_by_key[version_key(row)]
    ]

    result_df = plans.declared_ingest_to_gold(spark, archive)

    assert_deduplicated_by_key(
        result_df.drop("state_total"), candidates, ["id", "row_hash"]
    )
    assert all(
        total == row_count
        for (_, total), row_count in Counter(
            collect_tuples(result_df.select("state", "state_total"))
        ).items()
    )


def test_compact_followed_silver(spark, archive):
    history = stored(archive, "silver_history")
    totals = Counter(row["state"] for row in history)
    initial_counts = Counter(
        row["state"]
        for row in history
        if row["ingestion_time"] < datetime(2025, 7, 1, tzinfo=UTC)
    )
    rows = collect_tuples(layers.compact_followed_silver(spark, archive))
    expected = [
        (state, total, total, initial_counts[state], total - initial_counts[state])
        for state, total in totals.items()
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    assert all(files_after < files_before for *_, files_before, files_after in rows)


def test_withdraw_bad_files(spark, archive):
    def is_from_bad_file(row):
        return "year=2026/month=01/day=1" in row["source_file"]

    records = sorted(
        stored(archive, "bronze_records"), key=itemgetter("record_id"), reverse=True
    )
    keyed_rows = [
        ((row["id"], model.row_hash(row)), row)
        for row in records
        if row["id"] is not None
    ]
    rows_before = dict(keyed_rows) | {
        version_key(row): row for row in stored(archive, "silver_history")
    }
    valid_rows = {key: row for key, row in keyed_rows if not is_from_bad_file(row)}
    rows_after = {
        key: valid_rows.get(key) if is_from_bad_file(row) else row
        for key, row in rows_before.items()
    }
    totals = Counter(row["state"] for row in rows_after.values() if row)
    expected = [
        (*key, "removed", None, None, None)
        for key, row in rows_after.items()
        if not row
    ] + [
        (
            *key,
            "reloaded" if is_from_bad_file(rows_before[key]) else "kept",
            row["state"],
            row["source_file"],
            totals[row["state"]],
        )
        for key, row in rows_after.items()
        if row
    ]
    assert_rows_equal(layers.withdraw_bad_files(spark, archive), expected)


def test_configured_tables_load(spark, archive):
    table_configs = {
        "bronze_records": (["id", "fetched_at"], "fetched_at"),
        "events": (["event_id", "ts"], "ts"),
        "orders": (["o_orderkey"], "o_orderpriority"),
    }
    keys_by_partition = defaultdict(list)
    for table, (keys, partition_col) in table_configs.items():
        for row in stored(archive, table):
            value = (
                row[partition_col].date().isoformat()
                if isinstance(row[partition_col], datetime)
                else row[partition_col]
            )
            keys_by_partition[table, value].append(tuple(row[key] for key in keys))
    expected = [
        (
            *partition,
            len(keys),
            sum(None in key for key in keys),
            len({key for key in keys if None not in key}),
        )
        for partition, keys in keys_by_partition.items()
    ]
    assert_rows_equal(layers.configured_tables_load(spark, archive), expected)


def test_merge_confirmed_duplicates(spark, archive):
    listings = {row["listing_id"]: row for row in stored(archive, "brewery_listings")}
    decisions = {}
    for review in sorted(
        stored(archive, "duplicate_reviews"), key=itemgetter("review_id")
    ):
        pair = frozenset({review["listing_a"], review["listing_b"]} & listings.keys())
        if len(pair) == 2 and review["is_duplicate"] is not None:
            decisions[pair] = review["is_duplicate"]
    members_by_master = defaultdict(set)
    for listing_id, master_id, _ in model.groups(
        listings, [pair for pair, is_duplicate in decisions.items() if is_duplicate]
    ):
        members_by_master[master_id].add(listing_id)

    def get_first_non_blank(group, field):
        return next(
            (
                value
                for key in sorted(group)
                if ((value := listings[key][field]) or "").strip(" ")
            ),
            None,
        )

    expected = [
        (
            master_id,
            len(group),
            *(
                get_first_non_blank(group, field)
                for field in ("name", "brewery_type", "state", "phone", "website_url")
            ),
            sum(
                pair <= group
                for pair, is_duplicate in decisions.items()
                if not is_duplicate
            ),
        )
        for master_id, group in members_by_master.items()
    ]
    assert_rows_equal(matching.merge_confirmed_duplicates(spark, archive), expected)


def test_daily_load_end_to_end(spark, archive):
    occurrences_by_key = defaultdict(list)
    for _, day, record in model.iter_landed_records(
        stored(archive, "api_runs"), stored(archive, "api_pages")
    ):
        version = model.to_silver_record(record)
        if version["id"] is not None:
            occurrences_by_key[version_key(version)].append(
                (day, version["state"] is not None, version["state"])
            )
    state_counts = Counter(
        min(occurrences)[2] for occurrences in occurrences_by_key.values()
    )
    assert_rows_equal(
        layers.daily_load_end_to_end(spark, archive), state_counts.items()
    )


def test_bronze_to_silver(spark, archive):
    history = [{**row, "inserted": False} for row in stored(archive, "silver_history")]
    existing_keys = set(map(version_key, history))
    new_rows = [
        {**row, "inserted": True}
        for row in read_line_versions(archive)
        if version_key(row) not in existing_keys
    ]
    assert_deduplicated_by_key(
        layers.bronze_to_silver(spark, archive), history + new_rows, ["id", "row_hash"]
    )


def test_silver_full_reload(spark, archive):
    assert_deduplicated_by_key(
        layers.silver_full_reload(spark, archive),
        read_line_versions(archive),
        ["id", "row_hash"],
    )


def test_silver_restart(spark, archive):
    first_run_by_key = {}
    for version in sorted(read_line_versions(archive), key=itemgetter("landed_at")):
        first_run_by_key.setdefault(
            version_key(version),
            1 if version["landed_at"] < datetime(2026, 2, 2, tzinfo=UTC) else 2,
        )
    assert_rows_equal(
        layers.silver_restart(spark, archive),
        [(*key, run_no) for key, run_no in first_run_by_key.items()],
    )


def test_guarded_silver_load(spark, archive):
    def is_late(line):
        date_str = "-".join(folder(line))
        try:
            day = date.fromisoformat(date_str)
        except ValueError:
            return False
        return day.isoformat() == date_str and (line["landed_at"].date() - day).days > 3

    counts_by_day = defaultdict(Counter)
    for line in stored(archive, "bronze_lines"):
        record = model.parse_json(line["payload"], dict)
        violations = [
            not line["payload"].strip(" "),
            record is None,
            (record or {}).get("id") is None,
            is_late(line),
        ]
        counts_by_day[folder(line)][[*violations, True].index(True)] += 1
    expected = [
        (*day, counts.total(), *(counts[outcome] for outcome in range(5)))
        for day, counts in counts_by_day.items()
    ]
    assert_rows_equal(layers.guarded_silver_load(spark, archive), expected)


def test_quarantine_replay(spark, archive):
    expected = []
    for line in filter(model.is_unparsable, stored(archive, "bronze_lines")):
        record = model.parse_json("".join(line["payload"].partition("{")[1:]), dict)
        outcome = (
            "still_bad"
            if record is None
            else "missing_id" if record.get("id") is None else "recovered"
        )
        fields = model.texts(
            record if outcome == "recovered" else {}, "id", "name", "state"
        )
        expected.append((line["line_id"], outcome, *fields))
    assert_rows_equal(layers.quarantine_replay(spark, archive), expected)


def test_paged_source_read(spark, archive):
    pages_by_run = model.get_latest_page_items(stored(archive, "api_pages"))
    fields = ["id", "name", "brewery_type", "state", "longitude", "latitude"]
    expected = [
        (run["run_id"], page, position, *model.extract_typed_values(item, *fields))
        for run in stored(archive, "api_runs")
        for page, items in pages_by_run[run["run_id"]].items()
        for position, item in model.enumerate_page_objects(items)
    ]
    assert_rows_equal(sources.paged_source_read(spark, archive), expected)


def test_json_lines_scan(spark, archive):
    fields = ["id", "name", "postal_code", "state", "website_url", "county", "taproom"]
    expected = [
        (*folder(line), *model.texts(record, *fields))
        for line, record in read_line_objects(archive)
    ]
    assert_rows_equal(sources.json_lines_scan(spark, archive), expected)


def test_declared_schema_scan(spark, archive):
    fields = [
        name
        for name in FEED_FIELDS
        if name not in ("address_2", "address_3", "state", "street")
    ]
    expected = [
        (*model.extract_typed_values(record, *fields), *folder(line))
        for line, record in read_line_objects(archive)
    ]
    assert_rows_equal(sources.declared_schema_scan(spark, archive), expected)


def test_json_array_scan(spark, archive):
    expected = [
        (response_id, *model.extract_typed_values(record, *FEED_FIELDS))
        for response_id, _, record in read_response_objects(archive)
    ]
    assert_rows_equal(sources.json_array_scan(spark, archive), expected)


def test_url_check_preview(spark, archive):
    expected = []
    for response_id, position, record in read_response_objects(archive)[:20]:
        name, url = model.texts(record, "name", "website_url")
        expected.append(
            (
                response_id,
                position,
                name,
                url,
                url and re.sub("[^a-z0-9./:-]", "", url.lower()),
            )
        )
    assert_rows_equal(sources.url_check_preview(spark, archive), expected)


def test_audit_columns(spark, archive):
    result = collect_tuples(sources.audit_columns(spark, archive))
    expected = [
        (*model.texts(record, "id", "name"), line["source_file"])
        for line, record in read_line_objects(archive)
    ]
    assert_rows_equal([row[:3] for row in result], expected)
    assert all(row[3] is not None and row[3] == result[0][3] for row in result)


def test_rescue_unfit_fields(spark, archive):
    expected = []
    for line, record in read_line_objects(archive):
        for key, value in record.items():
            allowed_types = (
                ("number",)
                if key in ("longitude", "latitude")
                else ("string", "number", "boolean")
            )
            if value is not None and (
                key not in FEED_FIELDS
                or model.get_json_type(value) not in allowed_types
            ):
                reason = "type_mismatch" if key in FEED_FIELDS else "unknown_field"
                expected.append((line["line_id"], key, model.as_text(value), reason))
    assert_rows_equal(sources.rescue_unfit_fields(spark, archive), expected)


def test_frozen_schema_ingest(spark, archive):
    parsed_lines = read_line_objects(archive)
    schema = {
        key
        for line, record in parsed_lines
        if line["landed_at"].date() < date(2026, 1, 29)
        for key in record
    }
    non_null_counts = Counter(
        key for _, record in parsed_lines for key in record if record[key] is not None
    )
    expected = [
        (key, key in schema, non_null_counts[key])
        for key in schema | set(non_null_counts)
    ]
    assert_rows_equal(streaming.frozen_schema_ingest(spark, archive), expected)


def test_evolving_schema_ingest(spark, archive):
    fields = ["id", "county", "founded", "taproom", "rating", "tags"]
    expected = [
        (
            1 if line["landed_at"].date() < date(2026, 1, 29) else 2,
            *model.texts(record, *fields),
        )
        for line, record in read_line_objects(archive)
    ]
    assert_rows_equal(streaming.evolving_schema_ingest(spark, archive), expected)


def test_stream_quarantine(spark, archive):
    expected = [
        (
            line["line_id"],
            line["source_file"],
            line["payload"],
            "json_parse_error",
            True,
        )
        for line in filter(model.is_unparsable, stored(archive, "bronze_lines"))
    ]
    result_df = streaming.stream_quarantine(spark, archive)
    assert_rows_equal(
        result_df.withColumn("ingestion_time", result_df.ingestion_time.isNotNull()),
        expected,
    )


def test_stream_load_metrics(spark, archive):
    counts = Counter(
        "-".join(folder(record)) for record in stored(archive, "bronze_records")
    )
    result_df = streaming.stream_load_metrics(spark, archive)
    expected = [(day, count, "bronze_records", True) for day, count in counts.items()]
    assert_rows_equal(
        result_df.withColumn("ingestion_time", result_df.ingestion_time.isNotNull()),
        expected,
    )


def test_stream_dedup(spark, archive):
    records = [
        {**record, "row_hash": model.row_hash(record)}
        for record in stored(archive, "bronze_records")
    ]
    assert_deduplicated_by_key(
        streaming.stream_dedup(spark, archive), records, ["id", "row_hash"]
    )


def test_stream_dedup_bounded(spark, archive):
    on_time_records = [
        {**record, "fetch_date": record["fetched_at"].date()}
        for record in stored(archive, "bronze_records")
        if record["id"] is not None
        and record["landed_at"] - record["fetched_at"] <= timedelta(hours=72)
    ]
    assert_deduplicated_by_key(
        streaming.stream_dedup_bounded(spark, archive),
        on_time_records,
        ["id", "fetch_date"],
    )


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (operators.dedup_by_key, ["id"]),
        (operators.dedup_by_key_pair, ["id", "updated_at"]),
    ],
)
def test_dedup(spark, archive, query, keys):
    assert_deduplicated_by_key(
        query(spark, archive), stored(archive, "bronze_records"), keys
    )


def test_promote_rescued_field(spark, archive):
    expected = []
    for row in stored(archive, "silver_history"):
        rescued = model.parse_json(row["_rescued_data"], dict) or {}
        is_year = bool(
            re.fullmatch("[0-9]{4}", model.as_text(rescued.get("founded")) or "")
        )
        expected.append(
            (
                *version_key(row),
                int(rescued["founded"]) if is_year else None,
                len(rescued) - is_year,
            )
        )
    assert_rows_equal(tables.promote_rescued_field(spark, archive), expected)


def test_compact_bronze_files(spark, archive):
    records_by_day = defaultdict(list)
    for record in stored(archive, "bronze_records"):
        records_by_day[folder(record)].append(record)
    expected = [
        (
            *day,
            len(rows),
            len({row["record_id"] for row in rows}),
            max(row["fetched_at"] for row in rows),
        )
        for day, rows in records_by_day.items()
    ]
    result = collect_tuples(tables.compact_bronze_files(spark, archive))
    assert_rows_equal([row[:6] for row in result], expected)
    assert all(
        files_before >= files_after == 1 for *_, files_before, files_after in result
    )


def test_layer_counts(spark, archive):
    lines = [
        line for line in stored(archive, "bronze_lines") if line["payload"].strip(" ")
    ]
    ids_by_table = {
        name: [row["id"] for row in stored(archive, name)]
        for name in ("bronze_records", "silver_history")
    }
    ids_by_table["bronze_lines"] = [
        model.texts(model.parse_json(line["payload"], dict) or {}, "id")[0]
        for line in lines
    ]
    expected = [
        (name, len(ids), len(ids) - ids.count(None), len(set(ids) - {None}))
        for name, ids in ids_by_table.items()
    ]
    assert_rows_equal(quality.layer_counts(spark, archive), expected)


def test_hash_collision_audit(spark, archive):
    get_content = itemgetter(*FEED_FIELDS, "_rescued_data")
    variants_by_key = defaultdict(lambda: defaultdict(list))
    for record in stored(archive, "bronze_records"):
        if record["id"] is not None:
            variants_by_key[record["id"], model.row_hash(record)][
                get_content(record)
            ].append(record["record_id"])
    expected = [
        (*key, min(record_ids), len(variants), len(record_ids))
        for key, variants in variants_by_key.items()
        if len(variants) > 1
        for record_ids in variants.values()
    ]
    result = collect_tuples(quality.hash_collision_audit(spark, archive))
    assert_rows_equal([row[:5] for row in result], expected)
    assert len({row[5] for row in result} - {None}) == len(result)


def test_schema_drift_report(spark, archive):
    landing_times = defaultdict(list)
    for line, record in read_line_objects(archive):
        for key, value in record.items():
            landing_times[key, model.get_json_type(value)].append(line["landed_at"])
    expected = [
        (*key, len(times), min(times), max(times), key[0] in FEED_FIELDS)
        for key, times in landing_times.items()
    ]
    assert_rows_equal(quality.schema_drift_report(spark, archive), expected)


def test_fetch_run_report(spark, archive):
    pages_by_run = model.get_latest_page_items(stored(archive, "api_pages"))
    expected = []
    for run in stored(archive, "api_runs"):
        pages = pages_by_run[run["run_id"]]
        valid_pages = [items for items in pages.values() if items is not None]
        records = [
            record
            for items in valid_pages
            for _, record in model.enumerate_page_objects(items)
        ]
        ids = [
            model.as_text(record["id"])
            for record in records
            if record.get("id") is not None
        ]
        page_counts = (
            len(valid_pages),
            len(pages) - len(valid_pages),
            max(pages, default=0) - len(pages),
        )
        expected.append(
            (
                run["run_id"],
                *page_counts,
                len(records),
                len(ids) - len(set(ids)),
                [] in valid_pages,
            )
        )
    assert_rows_equal(quality.fetch_run_report(spark, archive), expected)


def test_feed_day_coverage(spark, archive):
    pages_by_run = model.get_latest_page_items(stored(archive, "api_pages"))
    runs_by_feed_day = defaultdict(list)
    for run in sorted(
        stored(archive, "api_runs"), key=itemgetter("started_at", "run_id")
    ):
        runs_by_feed_day[run["feed_id"], model.get_local_run_date(run)].append(
            run["run_id"]
        )
    expected = []
    for feed_day, run_ids in runs_by_feed_day.items():
        successful_runs = [
            run_id for run_id in run_ids if None not in pages_by_run[run_id].values()
        ]
        expected.append(
            (
                *feed_day,
                len(run_ids),
                len(run_ids) - len(successful_runs),
                successful_runs[-1] if successful_runs else None,
            )
        )
    assert_rows_equal(quality.feed_day_coverage(spark, archive), expected)
