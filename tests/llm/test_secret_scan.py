from __future__ import annotations

import hashlib
import random
import re

from lauter.llm.corpus_queries import secret_spans
from lauter.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import (
    assert_equal_unordered,
    collect_dicts,
    documents,
    edge_case_docs,
)
from tests.support.frames import (
    assert_rows_equal,
    get_physical_plan,
    stored,
    collect_tuples,
)

SCHEMA = "doc_id bigint, text string, source string"
BASE_KINDS = ("assign", "access", "hex")

# All credentials in this file are fake test values.
HEX = "0f1e2d3c4b5a69788796a5b4c3"
OPAQUE = "tok_Zq8Lm2Xv9Rb4Nc7Hd1Kf6Tp3"
COPIED = "demo_Pw5Jy0Ug3Es8Ai2Oz7Cm4Bt9"


def base_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        *(
            ("assign", *match.span())
            for match in re.finditer(assign_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *"=: \n\"'é🍺ſ",
        "token",
        "Secret",
        "API_KEY",
        "apikey",
        "abc",
        "abcdef12",
        "AKIA",
        "MADEUP00",
        HEX,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += ["secret=token: abcdefg", f"{HEX} " * 3_000]
    docs = [
        (doc_id, text, None)
        for doc_id, text in [*enumerate(texts), *edge_case_docs(), (1, texts[1])]
    ]

    rows = collect_dicts(scan_secrets(documents(docs, SCHEMA)))

    def to_base_span_tuples(spans):
        return [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in BASE_KINDS
        ]

    expected = [(doc_id, base_spans(text)) for doc_id, text, _ in docs]
    assert {span[0] for _, spans in expected for span in spans} == set(BASE_KINDS)
    assert_equal_unordered(
        [(row["doc_id"], to_base_span_tuples(row["spans"])) for row in rows], expected
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    docs = [
        *((i, f"see {COPIED} or {HEX}", f"owner{i}") for i in range(12)),
        *((i, f"use {OPAQUE}", "one owner") for i in range(100, 140)),
        (100, f"use {OPAQUE}", "one owner"),
        (200, "password = changeme", None),
        (201, "db://admin:h7Gk2Lq9x@host", None),
        (
            202,
            "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
            None,
        ),
        (
            203,
            "Donaudampfschifffahrtsgesellschaft your_key_goes_here_0123456789a",
            None,
        ),
    ]

    spans_by_doc = {
        row["doc_id"]: row["spans"]
        for row in collect_dicts(scan_secrets(documents(docs, SCHEMA)))
    }

    def summarize_spans(doc_id):
        return [
            (span["kind"], span["verdict"], span["n_repositories"], span["n_owners"])
            for span in spans_by_doc[doc_id]
        ]

    assert summarize_spans(0) == [("hex", "example", 12, 12)]
    assert summarize_spans(100) == [("opaque", "live", 40, 1)]
    assert summarize_spans(200) == [("assign", "weak", 1, 1)]
    assert summarize_spans(201) == [("url", "live", 1, 1)]
    assert summarize_spans(202) == [("key", "live", 1, 1)]
    assert summarize_spans(203) == []


def test_redaction_merges_overlaps_and_preserves_other_content(spark):
    unchanged_rows = [(doc_id, text, "a") for doc_id, text in edge_case_docs()]
    unchanged_rows += [(i, f"token={COPIED}", f"owner{i}") for i in range(10, 22)]
    redactions = {f'🍺 token = "{HEX}" é {OPAQUE}\nend': '🍺 [SECRET]" é [SECRET]\nend'}
    redactions |= {
        OPAQUE: "[SECRET]",
        "token=x": "token=x",
        f"é {HEX}" * 20_000: "é [SECRET]" * 20_000,
    }
    docs_df = documents(
        [*unchanged_rows, *((1, text, "a") for text in redactions)], SCHEMA
    )

    result = redact_secrets(docs_df)

    assert result.dtypes == docs_df.dtypes
    assert_rows_equal(
        result,
        [
            (row[0], redactions.get(row[1], row[1]), *row[2:])
            for row in collect_tuples(docs_df)
        ],
    )


def test_empty_table(spark):
    assert (
        collect_tuples(scan_secrets(documents([], SCHEMA)))
        == collect_tuples(redact_secrets(documents([], SCHEMA)))
        == []
    )


def test_query_runs_without_python_udfs(spark, corpus):
    def build_expected_row(doc):
        spans = base_spans(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result = secret_spans(spark, corpus)

    assert_rows_equal(
        result.select(result.columns[:5]),
        map(build_expected_row, stored(corpus, "documents")),
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
