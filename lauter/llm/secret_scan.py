"""Detect credentials in a corpus and use ownership counts to distinguish real secrets from examples.

An example key from documentation is copied by many unrelated owners, while a leaked key stays with one owner, however
many repositories contain it. Candidates are therefore matched by regex, and their distinct repositories and owners are
counted across the corpus. Only candidate hashes are shuffled, and everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from lauter.functions.columns import quoted
from lauter.llm.joins import salted_join
from lauter.llm.texts import text_or_empty
from lauter.storage import materialize


class SecretRule(NamedTuple):
    """A detection rule. The secret is capture ``group`` of ``pattern`` and must have at least ``shortest`` characters.

    Matches of ``base`` rules are always reported. Other matches are reported only if the secret is classified as live.
    """

    name: str
    pattern: str
    base: bool
    group: int = 0
    shortest: int = 0


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        base=True,
        group=2,
        shortest=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretRule("hex", r"[0-9a-f]{24,}", base=True),
    SecretRule("url", r"://[^\s:/@]+:([^\s/@]+)@", base=False, group=1, shortest=6),
    SecretRule(
        "key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        base=False,
        group=1,
    ),
    # A long run of token characters that has both digits and letters.
    SecretRule(
        "opaque",
        r"(?<![A-Za-z0-9+_-])(?=[A-Za-z0-9+_-]{24})(?=[A-Za-z+_-]*[0-9])(?=[0-9+_-]*[A-Za-z])[A-Za-z0-9+_-]+",
        base=False,
    ),
)

# Common placeholders used instead of a real secret.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxxx|12345678|abcdefgh"

_ALPHABET = string.ascii_letters + string.digits
_MIN_DISTINCT_CHARACTERS = 6

_SPAN_FIELDS = ("kind", "start", "end", "verdict", "n_repositories", "n_owners")


@dataclass(frozen=True)
class OwnershipSettings:
    """The owner and repository columns, and the minimum distinct count of each to classify a secret as an example.

    All rows with a null owner count as one owner, and likewise for repositories.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def scan_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each input row, with spans sorted by start, then rule order.

    Each span has the ``kind`` (see ``SECRET_RULES``), ``start`` and exclusive ``end`` of a match, in code points; the
    ``n_repositories`` and ``n_owners`` that contain its secret; and a ``verdict``: ``example`` if it is widely copied,
    otherwise ``live`` if it looks random, otherwise ``weak``. Null or empty texts have no spans. Duplicate rows are
    each reported, but do not increase the repository or owner counts.
    """
    scanned_df = _scan_patterns(docs, col("doc_id"), ownership)
    spans_df = _get_reported_spans(scanned_df, ownership)
    sorted_spans = sort_array(
        collect_list(struct("start", "rank", struct(*_SPAN_FIELDS).alias("span")))
    )
    findings_df = spans_df.groupBy("row_id").agg(sorted_spans["span"].alias("spans"))
    return _join_findings(scanned_df, findings_df).selectExpr(
        "carried AS doc_id", "coalesce(spans, array()) AS spans"
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    marker: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span found by :func:`scan_secrets` with ``marker``, except those classified as examples.

    Overlapping spans share one marker. If given, ``length_column`` is updated to the new character count. Other columns
    are unchanged, as are rows with nothing to redact, including those with a null text.
    """
    scanned_df = _scan_patterns(docs, struct("*"), ownership)
    preceding_window = (
        Window.partitionBy("row_id")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = _get_reported_spans(scanned_df, ownership).filter("verdict != 'example'")
    spans_df = spans_df.withColumn(
        "clear_from", coalesce(F.max("end_byte").over(preceding_window), lit(0))
    )
    unredacted_span = when(
        col("start_byte") >= col("clear_from"), struct("clear_from", "start_byte")
    )
    redactions_df = spans_df.groupBy("row_id").agg(
        sort_array(collect_list(unredacted_span)).alias("stretches"),
        F.max("end_byte").alias("last_end"),
    )

    def slice_text(start: Column, end: Column) -> Column:
        return substring(
            "bytes", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    # Slice by byte offset, because character indexing into UTF-8 is slow and a text may have many spans.
    text_bytes = make_valid_utf8("carried.text").cast("binary")
    joined_df = _join_findings(scanned_df, redactions_df).withColumn(
        "bytes", when(isnotnull("last_end"), text_bytes)
    )
    unredacted_parts = transform(
        "stretches", lambda span: slice_text(span["clear_from"], span["start_byte"])
    )
    parts = array_append(unredacted_parts, slice_text(col("last_end"), length("bytes")))
    redacted = col("carried").withField("text", array_join(parts, marker))
    if length_column:
        new_length = length(redacted["text"]).cast(docs.schema[length_column].dataType)
        redacted = redacted.withField(quoted(length_column), new_length)
    document = when(isnull("bytes"), col("carried")).otherwise(redacted)
    return joined_df.select(document.alias("document")).select("document.*")


def _scan_patterns(
    docs: DataFrame, passthrough_col: Column, ownership: OwnershipSettings
) -> DataFrame:
    """Apply the rules and materialise the result. ``matches`` has each match's length and gap from the previous one."""
    ownership_cols = {
        "owner": col(ownership.owner),
        "repository": col(ownership.repository),
    }
    df = docs.select(
        passthrough_col.alias("carried"),
        text_or_empty().alias("text"),
        xxhash64(ownership_cols["owner"]).alias("owner"),
        xxhash64(*ownership_cols.values()).alias("repository"),
    )
    df = df.withColumns(
        {
            rule.name: regexp_extract_all("text", lit(rule.pattern), 0)
            for rule in SECRET_RULES
        }
    )
    matches = concat(
        *(
            _describe_matches(rule_index, rule)
            for rule_index, rule in enumerate(SECRET_RULES)
        )
    )
    df = df.select(
        monotonically_increasing_id().alias("row_id"),
        "carried",
        *ownership_cols,
        matches.alias("matches"),
    )
    return materialize(df.withColumn("has_matches", size("matches") > 0), "zstd")


def _describe_matches(rule_index: int, rule: SecretRule) -> Column:
    def build_match_struct(match: Column, gap: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return struct(
            lit(rule_index).alias("rank"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            octet_length(gap).alias("gap_bytes"),
            octet_length(match).alias("n_bytes"),
            when(length(secret) >= rule.shortest, unhex(sha2(secret, 256))).alias(
                "digest"
            ),
            _looks_random(secret).alias("looks_random"),
        )

    gaps = F.slice(split("text", rule.pattern), 1, size(rule.name))
    return when(
        size(rule.name) > 0, zip_with(rule.name, gaps, build_match_struct)
    ).otherwise(array())


def _looks_random(secret: Column) -> Column:
    unused_chars = call_function("translate", lit(_ALPHABET), secret, lit(""))
    has_enough_distinct_chars = (
        len(_ALPHABET) - length(unused_chars) >= _MIN_DISTINCT_CHARACTERS
    )
    has_mixed_char_classes = secret.rlike("[0-9][A-Za-z]|[a-z][A-Z]")
    return (
        has_enough_distinct_chars & has_mixed_char_classes & ~secret.rlike(_PLACEHOLDER)
    )


def _get_reported_spans(
    scanned_df: DataFrame, ownership: OwnershipSettings
) -> DataFrame:
    """Return one row per reported span, including ``row_id``, rule index ``rank``, ``start_byte`` and ``end_byte``."""
    exploded_df = scanned_df.filter("has_matches").select(
        "row_id", "owner", "repository", posexplode("matches")
    )
    matches_df = exploded_df.select("row_id", "owner", "repository", "pos", "col.*")
    # Each stage partially aggregates before its shuffle, so a very common secret does not cause skew.
    repo_counts_df = (
        matches_df.filter("digest IS NOT NULL")
        .groupBy("digest", "owner", "repository")
        .count()
    )
    owner_counts_df = repo_counts_df.groupBy("digest", "owner").agg(
        count("*").alias("n_repositories"), F.sum("count").alias("count")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_repositories", "count")]
    secret_counts_df = materialize(
        owner_counts_df.groupBy("digest").agg(count("*").alias("n_owners"), *sum_exprs)
    )

    cumulative_window = (
        Window.partitionBy("row_id", "rank")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_deltas = {
        "end": col("gap") + col("length"),
        "end_byte": col("gap_bytes") + col("n_bytes"),
    }
    end_offsets = {
        name: F.sum(delta).over(cumulative_window)
        for name, delta in offset_deltas.items()
    }
    spans_df = matches_df.withColumns(end_offsets).filter("digest IS NOT NULL")
    is_example = (col("n_owners") >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    classified_df = salted_join(
        spans_df, secret_counts_df, "digest", size="count"
    ).withColumns(
        {
            "kind": lit([rule.name for rule in SECRET_RULES])[col("rank")],
            "base": lit([rule.base for rule in SECRET_RULES])[col("rank")],
            "start": col("end") - col("length"),
            "start_byte": col("end_byte") - col("n_bytes"),
            "verdict": when(is_example, "example")
            .when(col("looks_random"), "live")
            .otherwise("weak"),
        }
    )
    span_window = Window.partitionBy("row_id").orderBy("start")
    classified_df = classified_df.withColumn(
        "base_end", F.max(when(col("base"), col("end")).otherwise(0)).over(span_window)
    )
    return classified_df.filter("base OR verdict = 'live' AND end > base_end")


def _join_findings(scanned_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left join the findings to each row's ``carried`` column. Rows without matches (most rows) bypass the shuffle."""
    matched_df = (
        scanned_df.filter("has_matches")
        .select("row_id", "carried")
        .join(findings_df, "row_id", "left")
    )
    return matched_df.unionByName(
        scanned_df.filter("NOT has_matches").select("carried"), allowMissingColumns=True
    )
