"""Test that the JSON functions match a strict parser on both well-formed and malformed input."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    map_filter,
    struct,
    transform_values,
)
from pyspark.sql.types import StructType

from lauter.functions import flat_json, json_text
from lauter.sources.records import explode_objects, with_fields, with_json_items
from tests.support import model
from tests.support.frames import create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic data: inputs that lenient parsers accept or parse incorrectly.
JSON_EDGE_CASES = [
    *[
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        "{}",
        " {\t}\r\n",
        "{} {}",
        "{},{}",
        "{}]",
        '{},{"end":""}]}',
        "\ufeff{}",
    ],
    *[
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        "{1:2}",
        '{"a":01}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":+1}',
        '{"a":-}',
        '{"a":NaN}',
    ],
    *[
        '{"a":1}//',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":"\\u12"}',
        '{"a":"b',
        '{"a":"b\\',
        '{"a":tru}',
        '{"a":1 2}',
    ],
    *[
        '{"a":1.50,"b":-0,"c":1E+2,"d":12345678901234567890.10}',
        '{"a":1,"b":2,"a":null}',
        '{"a":1,"\\u0061":2}',
    ],
    *[
        '{"#":"#","1#":"1#","end":""}',
        '{"a":"true","b":true,"c":"[]","d":[]}',
        '{"a":["1#",1,"#1",{"2#":2.0}]}',
    ],
    *[
        '{"a":["🍺","\\ud83c\\udf7a","\\\\uD83C\\\\uDF7A","\\/"]}',
        '{"a":"x\\"y\\\\","b":"1"}',
    ],
    *['{},{"end":"#"}]}', '{},{"end":"\\u0023"}]}', '{"a":"#1#","b":"t\\u0072ue"}'],
    *['{"values":[],"failed":1}', '{"a":{"#1#":"#1#","##":"##","t" :1}}'],
]

numbers = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
values = st.recursive(
    st.none() | st.booleans() | numbers | st.text('a1#"\\{é🍺\n'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text('a1#"', max_size=2), inner, max_size=3),
    max_leaves=6,
)


def parse_members(texts):
    def describe_member(_, value):
        return struct(
            json_text.value_text(value).alias("text"),
            json_text.value_type(value).alias("type"),
        )

    members = transform_values(json_text.parse_json_object("text"), describe_member)
    parsed_df = create_df("text string", zip(texts)).select("text", members)
    return {
        text: members if members is None else dict(members)
        for text, members in collect_tuples(parsed_df)
    }


def get_expected_members(text):
    record = model.parse_json(text, dict)
    if record is None:
        return None
    return {
        key: {"text": model.as_text(value), "type": model.get_json_type(value)}
        for key, value in record.items()
    }


def generate_corrupted_texts(valid_text, count):
    """Generate synthetic variants of ``valid_text`` with one or two characters inserted, replaced or deleted."""
    rng, texts = random.Random(3), set()
    while len(texts) < count:
        text = valid_text
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'"\\{}[],:#0-.eE \t'])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


def test_edge_cases_match_strict_parser():
    assert parse_members(JSON_EDGE_CASES) == {
        text: get_expected_members(text) for text in JSON_EDGE_CASES
    }


def test_corrupted_objects_match_strict_parser():
    texts = generate_corrupted_texts(
        '{"id": "a\\"1", "n": -1.50e3, "tags": [0, "#x", {"k": null}], "ok": true, "f": "false"}',
        4000,
    )
    actual = parse_members(texts)
    assert [text for text in texts if actual[text] != get_expected_members(text)] == []


def test_flat_object_fast_path_matches_strict_parser():
    valid_texts = [
        '{"a":"x\\":1","b":-1.50e3,"c":2.50,"d":null}',
        '{ "b": ":1", "a": true, "a": "\\u00e9\\\\", "c": -0 }\r',
    ]
    texts = sorted(
        {
            *JSON_EDGE_CASES,
            *valid_texts,
            *(
                text
                for line in valid_texts
                for text in generate_corrupted_texts(line, 2500)
            ),
        }
    )
    lines_df = create_df("payload string", zip(texts))

    def get_expected_row(text):
        record = model.parse_json(text, dict)
        members = record or {}
        number = model.as_number(members.get("c"))
        parsed_keys = ["a", "b", "d"] + ["c"] * (number is not None)
        rescued_keys = sorted(
            key
            for key, value in members.items()
            if key not in parsed_keys and value is not None
        )
        rescued = (
            model.compact({key: model.as_text(members[key]) for key in rescued_keys})
            if rescued_keys
            else None
        )
        return (
            text,
            record is not None,
            *model.texts(members, "a", "b", "d"),
            number,
            rescued,
        )

    schema = StructType.fromDDL("a string, b string, d string, c double")
    valid_df = lines_df.filter(json_text.is_json_object("payload"))
    fast_path_df = lines_df.filter(
        flat_json.is_flat_object(col("payload"), schema.names, number_keys=["c"])
    )

    assert sorted(collect_tuples(with_fields(lines_df, schema))) == [
        get_expected_row(text) for text in texts
    ]
    assert sorted(collect_tuples(with_fields(lines_df, schema, rescue=False))) == [
        get_expected_row(text)[:-1] for text in texts
    ]
    assert sorted(collect_tuples(valid_df)) == [
        (text,) for text in texts if model.parse_json(text, dict) is not None
    ]
    assert set(zip(valid_texts)) < set(collect_tuples(fast_path_df))


def test_corrupted_arrays_match_strict_parser():
    texts = generate_corrupted_texts(
        '[{"id": "a\\"1", "n": 1.50}, 7, null, [{}], {"tags": ["x"]}]', 4000
    )
    arrays_df = with_json_items(create_df("body string", [(text,) for text in texts]))
    expected = {text: model.parse_json(text, list) for text in texts}

    sizes = dict(collect_tuples(arrays_df.select("body", array_size("_items"))))
    objects = collect_tuples(
        explode_objects(arrays_df).select(
            "body", "item_no", json_text.item_to_json("item")
        )
    )

    assert sizes == {
        text: None if items is None else len(items) for text, items in expected.items()
    }
    assert sorted(objects) == [
        (text, item_no, model.compact(item))
        for text in texts
        for item_no, item in model.enumerate_page_objects(expected[text])
    ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(st.text(max_size=3), values, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_arbitrary_objects_match_strict_parser(records):
    texts = [
        json.dumps(record, ensure_ascii=i % 2, indent=i % 3 or None)
        for i, record in enumerate(records)
    ]
    assert parse_members(texts) == {text: get_expected_members(text) for text in texts}


def test_parses_long_escaped_string_without_truncation():
    text = json.dumps({"notes": '"\\\n' * 100_000})
    assert parse_members([text, text[:-2]]) == {
        text: get_expected_members(text),
        text[:-2]: None,
    }


def test_parses_large_flat_object_without_truncation():
    record = {"notes": '"\\\n' * 100_000, **{f"k{i}": i for i in range(20_000)}}
    lines_df = create_df("payload string", [(json.dumps(record),)])
    parsed_df = with_fields(
        lines_df, StructType.fromDDL("notes string, k19999 string"), rescue=False
    )
    assert collect_tuples(parsed_df.select("notes", "k19999")) == [
        (record["notes"], "19999")
    ]


def test_members_serialize_with_original_types_or_as_strings():
    members = json_text.parse_json_object(
        lit('{"b": [1.0, "]"], "[a]": "[\\"x\\"]", "c": 2.50, "d": null}')
    )
    non_null_members = map_filter(members, lambda _, value: value.isNotNull())
    serialized_df = create_df("n int", [(1,)]).select(
        json_text.members_as_json(members),
        json_text.members_as_strings(non_null_members),
    )
    assert collect_tuples(serialized_df) == [
        (
            '{"b":[1.0,"]"],"[a]":"[\\"x\\"]","c":2.50,"d":null}',
            '{"[a]":"[\\"x\\"]","b":"[1.0,\\"]\\"]","c":"2.50"}',
        )
    ]
