"""Helpers for cleaning and comparing free text, phone numbers and URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from lauter.functions.columns import ColumnOrName

# Matches characters not allowed in a sanitized URL: anything except ASCII letters, digits and . - / :
# Java matches enumerated characters with one table lookup, which is twice as fast as testing three ranges.
_UNSAFE_IN_URL = f"[^{string.ascii_letters}{string.digits}./:-]"
_HOST = r"^(?:https?://)?(?:www\.)?([^/?#:]*)"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether ``text`` is empty or contains only spaces."""
    return trim(text) == ""


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase ``text`` and trim surrounding spaces."""
    return lower(trim(text))


def normalize_text_or_null(text: ColumnOrName) -> Column:
    """Apply :func:`normalize_text`, returning null for blank text."""
    return when(~is_blank(text), normalize_text(text))


def parse_phone_number(phone: ColumnOrName) -> Column:
    """Parse the ASCII digits of ``phone`` as a bigint. Return null if there are no digits or the value overflows."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return nullif(digits, lit("")).try_cast("bigint")


def sanitize_url(url: ColumnOrName) -> Column:
    """Lowercase ``url`` and strip unsafe characters. This is lossy: ``? = & # _ %`` are all removed."""
    return regexp_replace(lower(url), _UNSAFE_IN_URL, "")


def has_unsafe_url_characters(url: ColumnOrName) -> Column:
    """Check whether ``url`` contains unsafe characters, ignoring surrounding spaces."""
    return trim(url).rlike(_UNSAFE_IN_URL)


def extract_url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host without ``www.``, or an empty string if ``url`` has none. The scheme is optional."""
    return regexp_extract(normalize_text(url), _HOST, 1)
