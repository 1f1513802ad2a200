"""Generate a small test archive of edge-case values.

All data is synthetic, including the deliberately corrupted lines and responses.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lauter.feed import FEED_FIELDS
from tests.support.model import row_hash

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TEXT_FIELDS = dict.fromkeys(FEED_FIELDS, pa.string())
SOURCE_FIELDS = {
    "landed_at": TIMESTAMP_TYPE,
    **dict.fromkeys(["source_file", "year", "month", "day"], pa.string()),
}
SCHEMAS = {
    "api_runs": {
        "run_id": pa.int64(),
        "feed_id": pa.int64(),
        "started_at": TIMESTAMP_TYPE,
        "trigger_kind": pa.string(),
    },
    "api_pages": {
        "response_id": pa.int64(),
        "run_id": pa.int64(),
        "page": pa.int32(),
        "fetched_at": TIMESTAMP_TYPE,
        "http_status": pa.int32(),
        "body": pa.string(),
    },
    "bronze_lines": {"line_id": pa.int64(), "payload": pa.string(), **SOURCE_FIELDS},
    "bronze_records": {
        "record_id": pa.int64(),
        **TEXT_FIELDS,
        "_rescued_data": pa.string(),
        "updated_at": pa.string(),
        "fetched_at": TIMESTAMP_TYPE,
        **SOURCE_FIELDS,
    },
    "silver_history": {
        **TEXT_FIELDS,
        "_rescued_data": pa.string(),
        "ingestion_time": TIMESTAMP_TYPE,
        "source_file": pa.string(),
        "row_hash": pa.string(),
    },
    "brewery_listings": {
        "listing_id": pa.int64(),
        **TEXT_FIELDS,
        "longitude": pa.float64(),
        "latitude": pa.float64(),
    },
    "duplicate_reviews": {
        **dict.fromkeys(["review_id", "listing_a", "listing_b"], pa.int64()),
        "is_duplicate": pa.bool_(),
    },
    "state_areas": {
        **dict.fromkeys(["state_code", "state_name", "country"], pa.string()),
        **dict.fromkeys(
            ["min_longitude", "max_longitude", "min_latitude", "max_latitude"],
            pa.float64(),
        ),
    },
    "events": {"event_id": pa.int64(), "ts": pa.timestamp("us")},
    "orders": {"o_orderkey": pa.int64(), "o_orderpriority": pa.string()},
}

IDS = [None, "", " ", "A1", " a1", *(f"a{i}" for i in range(24)), *["hot"] * 14]
STATES = [
    None,
    "",
    "Alder",
    "alder",
    " Alder ",
    "QA",
    "Ést/Öre",
    "O'Birch",
    "is.null",
    "a=b%20",
    "x" * 300,
]
URLS = [
    None,
    "",
    "n/a",
    " HTTP://Ale.example/a_b?x=1 ",
    "www.ale.example:80",
    "https://www.bräu.example#K",
]
VALUES = {
    "name": [
        None,
        "",
        " ",
        "Oak",
        "oak ",
        "Oaks",
        "Yak",
        "a||b",
        'Say "ale"',
        "two\nlines",
        "🍺 é",
        "\uffee",
        "#1",
    ],
    "brewery_type": [None, "", "micro", " Micro", "brewpub"],
    "address_1": [None, "1 Malt St"],
    "city": [None, "", "Elm", " ELM", "Élm"],
    "state_province": STATES,
    "postal_code": [None, "01234", "71854"],
    "country": [None, "", "Norland", "Sudland"],
    "longitude": [None, "1.50", "-0", "1e2", "N/A", "4,5"],
    "latitude": [None, "12.25", "0"],
    "phone": [
        None,
        "",
        "n/a",
        "0044",
        "000-000",
        "+1 (555) 010-2030",
        "15550102030",
        "５５５",
        "9" * 19,
        "0" * 30 + "7",
    ],
    "website_url": URLS,
    "state": STATES,
}
RESCUED = [
    *[None] * 8,
    '{"founded":"1990"}',
    '{"county":"Fen","founded":"0042"}',
    '{ "tags": [1.50, "é"], "founded": 1875, "open": null }',
    '{"founded":"c. 1990"}',
    '{"founded":"1990\\n"}',
    '{"founded":1990.0}',
    '{"Founded":"1990"}',
    '{"founded":"1","founded":"2001"}',
    '["founded"]',
    '{"founded":"1990"',
    "{}",
]
CHANGE_TIMES = [
    *[
        None,
        "",
        "unknown",
        "01/02/2026",
        "2026-1-2",
        "2026-02-30",
        "0000-01-01",
        "2026-01-02\n",
        "\t2026-01-02",
    ],
    *[
        "2026-01-02",
        "2026-01-02Z",
        " 2026-01-02 03:04:05 ",
        "2026-01-02T03:04:05Z",
        "2026-01-02t03:04:05",
    ],
    *[
        "2026-01-02T23:59:59.5-03:00",
        "2026-01-02T00:00:00.123456+05:30",
        "2026-01-02T00:00:00.1234567Z",
    ],
    *[
        "2026-01-02T24:00:00",
        "2026-01-02T23:59:60Z",
        "2026-01-02T03:04",
        "2026-01-02T03:04:05+25:00",
        "1582-10-10",
    ],
    *[
        "2026-01-02T03:04:05+20:00",
        "2026-01-02T03:04:05-00:30",
        "2026-01-02T03:04:05+01:60",
    ],
]
EXTRA_JSON_FIELDS = [
    *[
        '"county":"Fen"',
        '"county":null',
        '"Phone":"1"',
        '"taproom":true',
        '"rating":4',
        '"rating":4.0',
        '"rating":"4"',
    ],
    *[
        '"tags":[ "a" , 1.10, {"z":1,"a":"\\u00e9🍺"} ]',
        '"founded":1E3',
        '"":"no key"',
        '"a.b`c":1',
        '"year":"1999"',
    ],
    *['"name":"said twice"', '"state":{"code": "QA"}', '"id":7', '"latitude":true'],
    *['"_run":"forged"', '"notes":"\\\\\\t"'],
]
LATER_JSON_FIELDS = [
    '"hours":{"open":"16:00"}',
    '"COUNTY":"Moor"',
    '"source_file":"own"',
    '"never":null',
]
NON_OBJECT_LINES = [
    "",
    "   ",
    "\t",
    "null",
    "42",
    '"text"',
    "[]",
    '[{"id":"a1"}]',
    "<p>",
    "{'id':'a1'}",
    '{"id":NaN}',
]
CORRUPTION_TEMPLATES = [
    "{}x",
    "data: {}",
    ",{}",
    "{0}{0}",
    "{0},{0}",
    "junk {{ {}",
    "\ufeff{}",
    " {}\r",
]
BAD_BODIES = [
    None,
    "",
    "null",
    '{"message":"busy"}',
    '[{"id":"a1"}',
    '[{"id":"a1"}] []',
    '[{"id":"a1"},]',
    "<p>",
]


def write_archive(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given rows as a Parquet archive. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    contents = [_make_content(rng) for _ in range(120)]
    runs = _runs(rng)
    return {
        "api_runs": runs,
        "api_pages": _make_pages(rng, runs, contents),
        "bronze_lines": _make_lines(rng, contents),
        "bronze_records": _make_records(rng, contents),
        "silver_history": _generate_version_history(rng, contents),
        "brewery_listings": _generate_listings(rng),
        "events": [
            {
                "event_id": i % 4,
                "ts": [datetime(2026, 1, 1, 23, 59), datetime(2026, 1, 2), None][i % 3],
            }
            for i in range(20)
        ],
        "orders": [
            {"o_orderkey": key, "o_orderpriority": [None, "", "A/b", "a/b"][key % 4]}
            for key in range(10)
        ],
        "duplicate_reviews": [
            {
                "review_id": review_id,
                "listing_a": rng.randrange(-5, 170),
                "listing_b": rng.randrange(-5, 170),
                "is_duplicate": rng.choice([True, False, None]),
            }
            for review_id in range(60)
        ],
        "state_areas": [
            dict(zip(SCHEMAS["state_areas"], area))
            for area in [
                ("QB", "Alder", "Norland", 0.0, 10.0, 0.0, 10.0),
                ("QA", "Alder", "Sudland", 170.0, 180.0, -10.0, 0.0),
                ("QE", "ÉST/ÖRE", "Norland", 0.0, 1.0, 0.0, 1.0),
                ("QO", "O'Birch", "Norland", 10.0, 10.0, 10.0, 10.0),
                ("QZ", "Nowhere", "Sudland", 0.0, 1.0, 0.0, 1.0),
            ]
        ],
    }


def _make_content(rng: random.Random) -> dict:
    sampled_values = {name: rng.choice(values) for name, values in VALUES.items()}
    return {**dict.fromkeys(FEED_FIELDS), **sampled_values, "id": rng.choice(IDS)}


def _with_shifted_address_value(rng: random.Random, content: dict) -> dict:
    return (
        {**content, rng.choice(["address_2", "address_3"]): "Unit 4"}
        if rng.random() < 0.4
        else content
    )


def _make_json_object(
    rng: random.Random, content: dict, extra_fields: list[str]
) -> str:
    members = []
    for key, value in _with_shifted_address_value(rng, content).items():
        as_number = (
            value in ("1.50", "-0", "1e2", "12.25", "71854") and rng.random() < 0.7
        )
        if value is not None or rng.random() < 0.5:
            members.append(
                f'"{key}":{value if as_number else json.dumps(value, ensure_ascii=rng.random() < 0.5)}'
            )
    rng.shuffle(members)
    return (
        "{"
        + rng.choice([",", " , "]).join(
            members + rng.sample(extra_fields, rng.choice([0, 0, 1, 3]))
        )
        + "}"
    )


def _runs(rng: random.Random) -> list[dict]:
    base_time = datetime(2026, 2, 9, 2, 59, 59, tzinfo=UTC)
    offsets = [timedelta(0), timedelta(seconds=1), timedelta(hours=23)]
    return [
        {
            "run_id": run_id,
            "feed_id": rng.randrange(-1, 3),
            "started_at": base_time
            + timedelta(days=rng.randrange(3))
            + rng.choice(offsets),
            "trigger_kind": ["schedule", "manual", "schedule", None, "Schedule"][
                run_id % 5
            ],
        }
        for run_id in range(40)
    ]


def _make_pages(
    rng: random.Random, runs: list[dict], contents: list[dict]
) -> list[dict]:
    pages = []
    for response_id in range(-3, 150):
        items = [
            _make_json_object(rng, rng.choice(contents), EXTRA_JSON_FIELDS)
            for _ in range(rng.randrange(5))
        ]
        items += rng.sample(
            ["{}", "null", "7", '"{not an object}"', '[{"id":"nested"}]'],
            rng.choice([0, 0, 2]),
        )
        rng.shuffle(items)
        pages.append(
            {
                "response_id": response_id,
                "run_id": rng.randrange(2, len(runs) + 2),
                "page": rng.choice([0, 1, 1, 2, 2, 3, 5, 250, 251]),
                "fetched_at": rng.choice(
                    [
                        rng.choice(runs)["started_at"],
                        datetime(2018, 1, 1, 2, 30, tzinfo=UTC),
                    ]
                ),
                "http_status": rng.choice([*[200] * 25, 503, None]),
                "body": (
                    rng.choice(BAD_BODIES)
                    if rng.random() < 0.08
                    else "[\n" + ",\r\n".join(items) + "]"
                ),
            }
        )
    return pages + rng.sample(pages, 10)


def _make_source_files(
    rng: random.Random, first_day: datetime, day_offsets: list[int]
) -> list[tuple[datetime, dict]]:
    """Return (fetch day, file metadata) pairs, including unusual file names and malformed partition values."""
    source_files = []
    for i, offset in enumerate(day_offsets):
        day = first_day + timedelta(days=offset)
        partition_values = {
            "year": f"{day:%Y}",
            "month": f"{day:%m}",
            "day": f"{day:%d}",
        }
        partition_values |= {
            3: {"day": "31", "month": "02"},
            5: {"month": "2"},
            6: {"day": ""},
        }.get(i, {})
        name = [
            "pull.json",
            "two words+50%.json",
            "_é=ü.json",
            "deep/" * 60 + "pull.json",
        ][i % 4]
        delay = (
            rng.choice([timedelta(minutes=5), timedelta(days=3), timedelta(days=4)])
            if i
            else timedelta(0)
        )
        source_file = f"api/year=2026/month=01/day={i}/{name}"
        source_files.append(
            (
                day,
                {
                    "landed_at": day + delay,
                    "source_file": source_file,
                    **partition_values,
                },
            )
        )
    return source_files


def _make_lines(rng: random.Random, contents: list[dict]) -> list[dict]:
    source_files = _make_source_files(
        rng, datetime(2026, 1, 26, tzinfo=UTC), [0, 0, 1, 2, 3, 4, 5, 7, 9]
    )
    lines = []
    for line_id in range(400):
        _, file_metadata = rng.choice(source_files)
        has_later_fields = file_metadata["landed_at"] >= datetime(
            2026, 1, 29, tzinfo=UTC
        )
        payload = _make_json_object(
            rng,
            rng.choice(contents),
            EXTRA_JSON_FIELDS + LATER_JSON_FIELDS * has_later_fields,
        )
        malformed = [
            rng.choice(NON_OBJECT_LINES),
            rng.choice(CORRUPTION_TEMPLATES).format(payload),
            payload[: rng.randrange(len(payload))],
        ]
        lines.append(
            {
                "line_id": line_id,
                "payload": rng.choice([*[payload] * 8, *malformed, "{}"]),
                **file_metadata,
            }
        )
    return lines


def _make_records(rng: random.Random, contents: list[dict]) -> list[dict]:
    source_files = _make_source_files(
        rng, datetime(2025, 12, 22, tzinfo=UTC), [0, 1, 2, 3, 4, 5, 6, 8, 16, 25, 26]
    )
    offsets = [timedelta(0)] * 4 + [
        timedelta(microseconds=-1),
        timedelta(microseconds=1),
        timedelta(hours=5.5),
    ]
    records = []
    for record_id in range(500):
        day, file_metadata = rng.choice(source_files)
        clock_skew = timedelta(days=40) if record_id % 97 == 0 else timedelta(0)
        records.append(
            {
                "record_id": record_id,
                **_with_shifted_address_value(rng, rng.choice(contents)),
                "_rescued_data": rng.choice(RESCUED[:9]),
                "updated_at": rng.choice(CHANGE_TIMES),
                "fetched_at": day + rng.choice(offsets) + clock_skew,
                **file_metadata,
            }
        )
    records.append(
        {
            **records[0],
            **dict.fromkeys([*FEED_FIELDS, "_rescued_data"]),
            "record_id": 500,
        }
    )
    return records + rng.sample(records, 30)


def _generate_version_history(rng: random.Random, contents: list[dict]) -> list[dict]:
    boundaries = [datetime(2025, month, 1, tzinfo=UTC) for month in (1, 3, 7, 10)] + [
        datetime(2026, 1, 1, tzinfo=UTC)
    ]
    timestamps = [
        *boundaries,
        *(ts - timedelta(microseconds=1) for ts in boundaries),
        datetime(2026, 1, 17, tzinfo=UTC),
    ]
    versions = {}
    for _ in range(150):
        version = {**rng.choice(contents[:50]), "_rescued_data": rng.choice(RESCUED)}
        version |= {
            "ingestion_time": rng.choice(timestamps),
            "source_file": rng.choice("abÄ"),
        }
        version["row_hash"] = row_hash(version)
        if version["id"] is not None:
            versions[version["id"], version["row_hash"]] = version
    return list(versions.values())


def _generate_listings(rng: random.Random) -> list[dict]:
    edge_case_coords = [
        (None, 1.0),
        (math.nan, 1.0),
        (1.0, math.inf),
        (0.0, 0.0),
        (200.0, 0.0),
        (10.0, 10.0),
        (180.0, -5.0),
    ]
    clusters = [(5.0, 5.0), (179.9995, -5.0), (-180.0, -5.0), (30.0, 89.999)]
    listings = []
    for listing_id in range(-5, 160):
        longitude, latitude = rng.choice(clusters)
        jittered_coords = (
            longitude + rng.uniform(0, 0.0015),
            latitude + rng.uniform(0, 0.0015),
        )
        longitude, latitude = rng.choice(
            [rng.choice(edge_case_coords), jittered_coords, jittered_coords]
        )
        contacts = {
            "phone": f"555-01{rng.randrange(150):03}",
            "website_url": f"s{rng.randrange(150)}.example",
        }
        listing = {**_make_content(rng), **(contacts if rng.random() < 0.7 else {})}
        listings.append(
            {
                **listing,
                "listing_id": listing_id,
                "longitude": longitude,
                "latitude": latitude,
            }
        )
    return listings
