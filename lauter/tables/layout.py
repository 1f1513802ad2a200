"""Schema, partitioning and bucketing definitions for tables and feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lower,
    regexp_replace,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from lauter.functions.columns import quoted, to_sql_literal
from lauter.storage import load_document

NOT_NULL_MESSAGE = "null in the not-null column"

# Values that are safe as folder names on all file systems, including case-insensitive ones.
_PLAIN_VALUE = r"\A[a-z0-9][a-z0-9-]{0,39}\z"


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and bucketing. NOT NULL constraints are enforced on every write.

    Partitioning by ``state`` creates one folder per state, named by a derived ``state_key``, while ``state`` itself
    stays in the data files. Raw values are unsafe as folder names: empty strings would be read back as null and long
    values would fail.

    A table bucketed by its merge key can be joined on that key without being shuffled. Unless ``buckets`` is set, the
    bucket count starts at the session's shuffle partition count and grows with the table during compaction.
    """

    schema: StructType
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int | None = None

    def __post_init__(self) -> None:
        unknown_columns = {*self.partition_by, *self.bucket_by} - set(self.schema.names)
        if unknown_columns:
            raise ValueError(
                f"cannot partition or bucket by undeclared columns: {sorted(unknown_columns)}"
            )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        not_null: Sequence[str] = (),
    ) -> Layout:
        """Build a layout from the schema of ``df``."""
        fields = [
            StructField(field.name, field.dataType, field.name not in not_null)
            for field in df.schema
        ]
        return cls(StructType(fields), partition_by, bucket_by)

    @classmethod
    def load(cls, spark: SparkSession, schema: str) -> Layout:
        """Load a layout from a ``.json`` path, the name of a file in ``lauter/schemas``, or a DDL string."""
        if schema.endswith(".json") or schema.isidentifier():
            return cls.from_json(load_document(spark, schema, "schemas"))
        ddl = schema.strip()
        return cls(StructType.fromDDL(ddl[1:-1] if ddl.startswith("(") else ddl))

    @classmethod
    def from_json(cls, document: dict) -> Layout:
        """Parse a bare Spark schema, or one nested under ``schema`` alongside ``partition_by`` and ``bucket_by``."""
        fields = document.get("schema", document)["fields"]
        schema = StructType(
            [
                StructField.fromJson({"nullable": True, "metadata": {}, **field})
                for field in fields
            ]
        )
        return cls(
            schema,
            document.get("partition_by", ()),
            document.get("bucket_by", ()),
            document.get("buckets"),
        )

    def to_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "partition_by": list(self.partition_by),
            "bucket_by": list(self.bucket_by),
            "buckets": self.buckets,
        }

    def with_fields(self, fields: Sequence[StructField]) -> Layout:
        """Return a copy of this layout extended with any ``fields`` not already in its schema."""
        new_fields = [field for field in fields if field.name not in self.schema.names]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    @property
    def partition_keys(self) -> list[str]:
        """Names of the derived columns used in partition paths."""
        return [f"{name}_key" for name in self.partition_by]

    def partition_key_values(self) -> dict[str, Column]:
        return {
            key: _encode_partition_value(name)
            for key, name in zip(self.partition_keys, self.partition_by)
        }

    def with_partition_keys(self, df: DataFrame) -> DataFrame:
        typed_df = df.withColumns(
            {
                name: col(name).cast(self.schema[name].dataType)
                for name in self.partition_by
            }
        )
        return typed_df.withColumns(self.partition_key_values())

    def conform(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Cast ``df`` to the schema by name, filling missing columns with null and appending ``extra_columns``."""
        input_columns = {name.lower() for name in df.columns}

        def build_select_expr(field: StructField) -> str:
            source_expr = (
                quoted(field.name) if field.name.lower() in input_columns else "NULL"
            )
            cast_expr = f"CAST({source_expr} AS {field.dataType.simpleString()})"
            if not field.nullable:
                cast_expr = f"coalesce({cast_expr}, raise_error({to_sql_literal(f'{NOT_NULL_MESSAGE} <{field.name}>')}))"
            return f"{cast_expr} AS {quoted(field.name)}"

        return df.selectExpr(
            *[build_select_expr(field) for field in self.schema],
            *map(quoted, extra_columns),
        )


def _encode_partition_value(column: str) -> Column:
    """Keep path-safe values and encode others as ``<slug>.<hash>``. The dot prevents collisions with safe values."""
    text = col(column).cast("string")
    slug = regexp_replace(lower(substring(text, 1, 24)), "[^a-z0-9]+", "-")
    return (
        when(text.isNull(), "is.null")
        .when(text.rlike(_PLAIN_VALUE), text)
        .otherwise(concat_ws(".", slug, lower(F.hex(xxhash64(text)))))
    )
