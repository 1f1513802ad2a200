"""Parse JSON text into typed rows.

The general path has two stages: parse the text into a map of fields, then cast those fields to a schema's columns.
Most lines contain only the schema's own fields and take a fast path that skips the map.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    from_json,
    lit,
    map_filter,
    map_keys,
    posexplode,
    size,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lauter.feed import RESCUED_DATA_COLUMN
from lauter.functions.columns import ColumnOrName, quoted
from lauter.functions.flat_json import extract_flat_fields, is_flat_object, is_plain_key
from lauter.functions.json_text import (
    parse_json_array,
    item_is_object,
    parse_item_members,
    members_as_strings,
    parse_json_object,
    value_text,
    value_type,
)
from lauter.operators.barrier import with_pushdown_barrier

JSON_FIELDS = "_members"
ITEMS = "_items"
IS_OBJECT = "_is_object"
_FLAT = "_flat"


def with_json_fields(df: DataFrame, column: ColumnOrName = "payload") -> DataFrame:
    """Add ``_members``: a map of the fields in ``column``, or null if it is not a single JSON object."""
    return with_pushdown_barrier(df, JSON_FIELDS, parse_json_object(column))


def with_json_items(df: DataFrame, column: ColumnOrName = "body") -> DataFrame:
    """Add ``_items``: the elements of ``column``, or null if it is not a single JSON array."""
    return with_pushdown_barrier(df, ITEMS, parse_json_array(column))


def parse_line_objects(lines: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``_members``, dropping the raw text and any line that is not a single JSON object."""
    return with_json_fields(lines).filter(col(JSON_FIELDS).isNotNull()).drop("payload")


def explode_objects(df: DataFrame) -> DataFrame:
    """Explode the objects in ``_items`` into ``item``, with their 1-based position in the full array as ``item_no``."""
    return (
        df.select("*", posexplode(ITEMS).alias("item_no", "item"))
        .filter(item_is_object("item"))
        .withColumn("item_no", col("item_no") + 1)
        .drop(ITEMS)
    )


def parse_array_objects(documents: DataFrame) -> DataFrame:
    """Parse each ``body`` that is a JSON array into one row per object, with ``item_no`` and ``_members``."""
    return parse_item_objects(explode_objects(with_json_items(documents).drop("body")))


def parse_item_objects(items: DataFrame) -> DataFrame:
    """Replace ``item`` in the output of :func:`explode_objects` with its parsed ``_members``."""
    return with_pushdown_barrier(items, JSON_FIELDS, parse_item_members("item")).drop(
        "item"
    )


def member_key(field: StructField) -> str:
    """Return a column's source JSON key, which differs from its name if the key is not a usable column name."""
    return field.metadata.get("member", field.name)


def apply_schema(
    df: DataFrame, schema: StructType, rescue: bool = False, nested_as_text: bool = True
) -> DataFrame:
    """Replace ``_members`` with the columns of ``schema``. Columns already in ``df`` are not overwritten.

    Keys are case-sensitive. A value that does not match its column's type becomes null without affecting the rest of
    the row. String columns accept any value as text, but arrays and objects only if ``nested_as_text`` is set. With
    ``rescue``, non-null fields that are unknown or have a type mismatch are kept in ``_rescued_data``.
    """
    fields = [field for field in schema if field.name not in df.columns]
    json_fields = col(JSON_FIELDS)
    raw_columns = {
        field.name: try_element_at(json_fields, lit(member_key(field)))
        for field in fields
    }
    if rescue:
        raw_columns[RESCUED_DATA_COLUMN] = _build_rescued_data(
            json_fields, fields, nested_as_text
        )
    typed_columns = {
        field.name: _cast_json_value(
            col(quoted(field.name)), field.dataType, nested_as_text
        )
        for field in fields
    }
    return df.withColumns(raw_columns).withColumns(typed_columns).drop(JSON_FIELDS)


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    rescue: bool = True,
    nested_as_text: bool = True,
) -> DataFrame:
    """Replace ``payload`` with the columns of :func:`with_fields`, dropping lines that are not a single JSON object."""
    # Rename the raw column to avoid a collision, since the feed may have its own ``payload`` field.
    parsed_df = with_fields(
        lines.withColumnRenamed("payload", "_line"),
        schema,
        "_line",
        rescue,
        nested_as_text,
    )
    return parsed_df.filter(IS_OBJECT).drop("_line", IS_OBJECT)


def with_fields(
    lines: DataFrame,
    schema: StructType,
    column: str = "payload",
    rescue: bool = True,
    nested_as_text: bool = True,
) -> DataFrame:
    """Add the fields of ``schema``, parsed from the JSON text in ``column`` using the rules of :func:`apply_schema`.

    All lines are kept. ``_is_object`` flags those that are a single JSON object; the others get null fields.
    """
    fields = [field for field in schema if field.name not in lines.columns]
    flat_fields = {
        member_key(field): field for field in fields if _supports_flat_parse(field)
    }
    numeric_keys = [
        key for key, field in flat_fields.items() if field.dataType == DoubleType()
    ]
    text, flat_values = col(column), col(_FLAT)
    needs_other_keys = rescue or len(flat_fields) < len(fields)
    is_flat = is_flat_object(
        text, list(flat_fields) if needs_other_keys else None, numeric_keys
    )
    parsed_df = lines.withColumn(
        _FLAT, when(is_flat, extract_flat_fields(text, list(flat_fields)))
    )
    parsed_df = with_json_fields(parsed_df, when(flat_values.isNull(), text))
    parsed_df = parsed_df.withColumn(
        IS_OBJECT, flat_values.isNotNull() | col(JSON_FIELDS).isNotNull()
    )
    coalesced_columns = {
        field.name: expr(
            f"coalesce(CAST({_FLAT}.`{key}` AS {field.dataType.simpleString()}), {quoted(field.name)})"
        )
        for key, field in flat_fields.items()
    }
    return (
        apply_schema(parsed_df, schema, rescue, nested_as_text)
        .withColumns(coalesced_columns)
        .drop(_FLAT)
    )


def parse_rescued_fields(column: str = RESCUED_DATA_COLUMN) -> Column:
    """Parse the data rescued by :func:`apply_schema` into a map from key to string value."""
    return from_json(column, "map<string,string>")


def _supports_flat_parse(field: StructField) -> bool:
    """Check if the flat fast path can populate the column: any scalar casts to string, and any number to double."""
    return is_plain_key(member_key(field)) and field.dataType in (
        StringType(),
        DoubleType(),
    )


def _cast_json_value(
    value: Column, data_type: DataType, nested_as_text: bool
) -> Column:
    text = value_text(value)
    if isinstance(data_type, StringType):
        return (
            text
            if nested_as_text
            else when(~value_type(value).isin("array", "object"), text)
        )
    if isinstance(data_type, ArrayType):
        return when(value_type(value) == "array", from_json(text, data_type))
    if isinstance(data_type, StructType | MapType):
        return when(value_type(value) == "object", from_json(text, data_type))
    if isinstance(data_type, NumericType):
        return when(value_type(value) == "number", text.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return when(value_type(value) == "boolean", text == "true")
    return when(value_type(value) == "string", text.try_cast(data_type))


def _build_rescued_data(
    json_fields: Column, fields: list[StructField], nested_as_text: bool
) -> Column:
    keys_by_type: dict[DataType, list[str]] = {}
    for field in fields:
        keys_by_type.setdefault(field.dataType, []).append(member_key(field))

    def should_rescue(key: Column, value: Column) -> Column:
        schema_matches = [
            key.isin(keys)
            & _cast_json_value(value, data_type, nested_as_text).isNotNull()
            for data_type, keys in keys_by_type.items()
        ]
        return ~reduce(or_, schema_matches, value.isNull())

    # Most records only have keys whose columns accept any value, so skip the per-field check for them.
    always_valid_keys = keys_by_type.get(StringType(), []) if nested_as_text else []
    keys_to_check = array_except(
        map_keys(json_fields), lit(always_valid_keys).cast("array<string>")
    )
    return when(
        size(keys_to_check) > 0,
        members_as_strings(map_filter(json_fields, should_rescue)),
    )
