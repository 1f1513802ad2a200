"""Fast path for the most common record format: a single-line JSON object with no nested values.

A regular expression recognizes such objects, which ``from_json`` can then parse safely. The fast path is only an
optimization: unrecognized input falls back to :mod:`lauter.functions.json_text`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

# RFC 8259 numbers, strings and literals. Java matches enumerated characters faster than a character range.
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_CONTROL_CHARACTERS = "".join(rf"\x{code:02x}" for code in range(0x20))
_UNESCAPED = rf'[^"\\{_CONTROL_CHARACTERS}]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING = f'"{_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+"'
_SCALAR = f"(?:{_STRING}|null|{NUMBER}|true|false)"

# A quote between a word character and a colon can only be the end of a key.
_NUMBER_AFTER_KEY = rf'":(?<=\w":) *({NUMBER})'


def is_plain_key(key: str) -> bool:
    """Check whether ``key`` is safe to pass to the functions below. Plain keys cannot differ only in case."""
    return re.fullmatch("[a-z][a-z0-9_]*", key) is not None


def is_flat_object(
    text: Column,
    allowed_keys: Sequence[str] | None = None,
    number_keys: Sequence[str] = (),
) -> Column:
    """Check whether ``text`` matches the flat JSON object pattern. Non-matching text may still be valid JSON.

    If ``allowed_keys`` is given, no other keys may appear. Values of ``number_keys`` must be numbers or null.
    """
    if allowed_keys is not None and not allowed_keys:
        return lit(False)
    key_pattern = r'"\w+"' if allowed_keys is None else _build_key_pattern(allowed_keys)
    member_pattern = f"{key_pattern}: *{_SCALAR}"
    if number_keys:
        member_pattern = f"(?:{_build_key_pattern(number_keys)}: *(?:{NUMBER}|null)|(?!{_build_key_pattern(number_keys)}){member_pattern})"
    return text.rlike(
        r"\A\{ *" + f"{member_pattern}(?:, *{member_pattern})*+" + r" *\}\r?\z"
    )


def extract_flat_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` into a struct of strings, with numbers verbatim. Requires :func:`is_flat_object` to be true."""
    numbers_quoted = regexp_replace(text, _NUMBER_AFTER_KEY, '":"$1"')
    return from_json(
        numbers_quoted, StructType([StructField(key, StringType()) for key in keys])
    )


def _build_key_pattern(keys: Sequence[str]) -> str:
    return '"(?:' + "|".join(keys) + ')"'
