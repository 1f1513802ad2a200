"""Strict, lossless JSON parsing with ``from_json``.

On its own, ``from_json`` is too lenient for a change hash: it reads ``1.50`` as ``1.5``, cannot tell ``true`` from
``"true"``, and ignores content after the first value. A regular expression therefore *marks* the text first. It
quotes each number to preserve its formatting, and prefixes strings that could be mistaken for another type:

    {"a": "x", "b": 1.50, "c": "true"}   becomes   {"a": "x", "b": "#1.50#", "c": "##true"}

A sentinel that marking cannot produce is appended to the text. It is parsed as the second element only if the text
was exactly one value.

An object's *members* are represented as a map from keys to marked values. Read the values with :func:`value_text`
and :func:`value_type`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    substr,
    to_json,
    transform,
    transform_values,
    when,
)

from lauter.functions.columns import ColumnOrName, as_column
from lauter.functions.flat_json import NUMBER, is_flat_object

# The content of a string, excluding the enclosing quotes.
_STRING_CONTENT = r'[^"\\]*(?:\\.[^"\\]*)*+'

_PLAIN_STRING = r'"(?![#\[{tf\\])' + _STRING_CONTENT + '"[:, ]*'
_KEY = rf'"{_STRING_CONTENT}"\s*:'
_PUNCTUATION = '[^"0123456789-]+'
# Each match is anchored to the end of the previous one, so none starts inside a string. A number used as a key
# stays unquoted and therefore invalid.
_UP_TO_NEXT_MARK = rf'\G((?:{_PLAIN_STRING}|{_PUNCTUATION}|{_KEY})*+)(?:({NUMBER})(?!\s*:)|"({_STRING_CONTENT})")'
_MARKED_OR_PLAIN = (
    rf'"#([^"#]+)#"(?!:)|(")(?:##(?!{_STRING_CONTENT}":))?({_STRING_CONTENT}")'
)

# Tokenizes JSON text into escaped surrogate pairs, other escapes and runs of unescaped characters.
_ESCAPE_OR_RUN = r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failed",
}
_OBJECT_SCHEMA = "map<string,string>"


def parse_json_object(text: ColumnOrName) -> Column:
    """Return the members of ``text`` if it is exactly one JSON object, else null. Duplicate keys use the last value."""
    return _evaluate_once(_parse_object(text), _normalize_members)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one JSON object."""
    return is_flat_object(as_column(text)) | _parse_object(text).isNotNull()


def parse_json_array(text: ColumnOrName) -> Column:
    """Return the elements of ``text`` if it is exactly one JSON array, else null.

    Read the elements with :func:`item_is_object`, :func:`parse_item_members` and :func:`item_to_json`.
    """
    return _parse_single_value(
        text, "array<string>", '["#"]', lambda sentinel: get(sentinel, 0)
    )


def item_is_object(item: ColumnOrName) -> Column:
    return as_column(item).startswith("{")


def parse_item_members(item: ColumnOrName) -> Column:
    """Parse the members of an array element that is an object."""
    return _evaluate_once(from_json(item, _OBJECT_SCHEMA), _normalize_members)


def item_to_json(item: ColumnOrName) -> Column:
    """Return single-line JSON for an array element that is an object."""
    return _unmark(as_column(item))


def value_text(value: Column) -> Column:
    """Return the decoded content of a string, the compact JSON of any other value, or null for null."""
    return (
        when(~value.startswith("#"), value)
        .when(value.startswith("##"), substr(value, lit(3)))
        .otherwise(btrim(value, lit("#")))
    )


def value_type(value: Column) -> Column:
    """Return the JSON type of a marked value: string, number, boolean, array, object or null."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith("#") & ~value.startswith("##"), "number")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("string")
    )


def get_member_text(members: ColumnOrName, key: str) -> Column:
    """Return the member ``key`` as text, or null if it is null or missing."""
    return _evaluate_once(as_column(members)[key], value_text)


def members_as_strings(members: Column) -> Column:
    """Serialize members to compact JSON with string values and keys in code point order. Return null if empty."""
    entries = sort_array(
        map_entries(transform_values(members, lambda _, value: value_text(value)))
    )
    return _evaluate_once(
        entries, lambda pairs: when(size(pairs) > 0, to_json(map_from_entries(pairs)))
    )


def members_as_json(members: Column) -> Column:
    """Serialize members to compact JSON, preserving their types and order. Return null if empty."""

    def serialize_entry(entry: Column) -> Column:
        text = value_text(entry["value"])
        value = when(
            value_type(entry["value"]) == "string", _to_json_string(text)
        ).otherwise(text)
        return concat_ws(
            ":", _to_json_string(entry["key"]), coalesce(value, lit("null"))
        )

    pairs = array_join(transform(map_entries(members), serialize_entry), ",")
    return when(size(members) > 0, concat(lit("{"), pairs, lit("}")))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def _to_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def _parse_object(text: ColumnOrName) -> Column:
    return _parse_single_value(
        text, _OBJECT_SCHEMA, '{"end":"#"}', lambda sentinel: sentinel["end"]
    )


def _parse_single_value(
    text: ColumnOrName,
    data_type: str,
    sentinel: str,
    get_marker: Callable[[Column], Column],
) -> Column:
    marked = regexp_replace(text, _UP_TO_NEXT_MARK, '$1"#$2#$3"')
    wrapped = concat(lit('{"values":['), marked, lit(f",{sentinel}]}}"))

    def extract_single_value(parsed: Column) -> Column:
        values = parsed["values"]
        return when(
            parsed["failed"].isNull() & (get_marker(get(values, 1)) == "#"),
            get(values, 0),
        )

    return _evaluate_once(
        from_json(
            wrapped, f"values array<{data_type}>, failed string", _STRICT_JSON_OPTIONS
        ),
        extract_single_value,
    )


def _normalize_members(parsed: Column) -> Column:
    """Deduplicate keys and unmark nested values. Most objects need neither and skip the per-member work."""
    keys, count = map_keys(parsed), size(parsed)
    last_entries = F.filter(
        map_entries(parsed),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, count), entry["key"]
        ),
    )
    deduplicated = when(size(array_distinct(keys)) == count, parsed).otherwise(
        map_from_entries(last_entries)
    )

    def unmark_nested(_: Column, value: Column) -> Column:
        return when(
            value.startswith("[") | value.startswith("{"), _unmark(value)
        ).otherwise(value)

    has_quotes = concat_ws("", map_values(parsed)).contains('"')
    return _evaluate_once(
        deduplicated,
        lambda members: when(
            has_quotes, transform_values(members, unmark_nested)
        ).otherwise(members),
    )


def _unmark(nested: Column) -> Column:
    """Restore the JSON text of a marked array or object, decoding surrogate pairs (e.g. emoji) that Spark escaped."""

    def unescape(token: Column) -> Column:
        character = from_json(format_string('["%s"]', token), "array<string>")[0]
        return when(token.startswith("\\uD"), character).otherwise(token)

    unescaped = array_join(
        transform(regexp_extract_all(nested, lit(_ESCAPE_OR_RUN), 0), unescape), ""
    )
    return regexp_replace(
        when(nested.contains("\\uD"), unescaped).otherwise(nested),
        _MARKED_OR_PLAIN,
        "$1$2$3",
    )
