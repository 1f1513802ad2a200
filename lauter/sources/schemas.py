"""Infer a feed's schema and persist it between runs.

Inferred columns are all strings: a feed that sends a postal code as a number one day and as a string the next
must not change the column's type or the record's hash.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, json_object_keys, map_keys, when
from pyspark.sql.types import StringType, StructField, StructType

from lauter.functions.flat_json import is_flat_object, is_plain_key
from lauter.functions.json_text import parse_json_object
from lauter.operators.lineage import DELIVERY_COLUMNS
from lauter.sources.records import JSON_FIELDS, member_key
from lauter.storage import VersionedJsonStore

_RESERVED_NAMES = (*DELIVERY_COLUMNS, "line_id", "load_id", "row_hash")


def widen_schema(schema: StructType, keys: Iterable[str]) -> StructType:
    """Return ``schema`` extended with a string column for each new JSON key.

    Unlike JSON keys, column names are case-insensitive and allow few characters. If ``phone`` exists, ``Phone``
    therefore becomes ``phone_2``, with the original key stored in the column metadata.
    """
    fields = list(schema)
    used_names = {*_RESERVED_NAMES, *(name.lower() for name in schema.names)}
    new_keys = set(keys) - {member_key(field) for field in schema}
    # Keys that are already valid column names take priority in a name collision.
    for key in sorted(
        new_keys, key=lambda key: (_normalize_column_name(key) != key, key)
    ):
        name, suffix = _normalize_column_name(key), 1
        while name in used_names:
            suffix += 1
            name = f"{_normalize_column_name(key)}_{suffix}"
        used_names.add(name)
        fields.append(
            StructField(
                name, StringType(), True, {} if name == key else {"member": key}
            )
        )
    return StructType(fields)


def infer_schema(df: DataFrame, base_schema: StructType | None = None) -> StructType:
    """Extend ``base_schema`` with every top-level JSON key in ``df``, with no sampling or limit on the key count."""
    return _widen_by_keys(df, map_keys(JSON_FIELDS), base_schema or StructType())


def infer_line_schema(
    lines: DataFrame, base_schema: StructType | None = None
) -> StructType:
    """Infer a schema from unparsed lines, as in :func:`infer_schema`. Lines that are not JSON objects are skipped."""
    base_schema, text = base_schema or StructType(), col("payload")
    has_only_known_keys = is_flat_object(
        text, [key for key in map(member_key, base_schema) if is_plain_key(key)]
    )
    keys = when(is_flat_object(text), json_object_keys(text)).otherwise(
        map_keys(parse_json_object(text))
    )
    return _widen_by_keys(lines.filter(~has_only_known_keys), keys, base_schema)


class StoredSchema:
    """A feed's read schema, persisted in a folder with its version history."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._documents = VersionedJsonStore(spark, folder)

    def get(self) -> StructType | None:
        document = self._documents.latest()
        return StructType.fromJson(document) if document else None

    def put(self, schema: StructType) -> StructType:
        if schema != self.get():
            self._documents.add(schema.jsonValue())
        return schema

    def get_or_put(self, schema_factory: Callable[[], StructType]) -> StructType:
        """Return the stored schema, calling ``schema_factory`` to create it on the first run only."""
        stored_schema = self.get()
        return self.put(schema_factory()) if stored_schema is None else stored_schema


def _widen_by_keys(df: DataFrame, keys: Column, base_schema: StructType) -> StructType:
    # Most rows have the same keys, so deduplicate the key arrays before exploding them.
    key_arrays_df = df.select(keys.alias("keys")).distinct()
    return widen_schema(
        base_schema,
        [key for (key,) in key_arrays_df.select(explode("keys")).distinct().collect()],
    )


def _normalize_column_name(key: str) -> str:
    return re.sub("[^a-z0-9]+", "_", key.lower())[:100].strip("_") or "member"
