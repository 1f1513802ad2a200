"""Row hashes for change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, md5, sha2, struct, to_json

# Delimiter between values in the change hash input.
_SEPARATOR = "||"

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def change_hash(columns: Sequence[str]) -> Column:
    """Return the MD5 of the non-null values in the given order, which silver stores as ``row_hash``.

    Nulls are skipped, so moving a value into an adjacent null column does not change the hash.
    """
    return md5(concat_ws(_SEPARATOR, *columns))


def strict_hash(columns: Sequence[str]) -> Column:
    """Return a SHA-256 that changes when any column changes, including to or from null. Supports nested types."""
    return sha2(to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS), 256)
