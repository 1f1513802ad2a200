from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from lauter.llm.corpus_queries import quality_verdicts
from lauter.llm.fertility import evaluate_quality
from lauter.llm.text_measures import TextProfiler
from lauter.llm.tokens import PIECE_MODEL_FILE, vocabulary_path
from tests.llm.corpora import (
    collect_dicts,
    documents,
    edge_case_docs,
    generate_text,
    split_words,
)
from tests.support.frames import assert_rows_equal, stored, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string"
GREEK = "τα ρε μι ον ου βερ σα νι δο κέ λο αν"
CONSONANTS = "zq xk vj qx wz kq jx"


@pytest.fixture(scope="module")
def paths(tokenizer_path):
    return vocabulary_path(PIECE_MODEL_FILE), tokenizer_path


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(paths, encode):
    rng = random.Random(0)
    model = sentencepiece.SentencePieceProcessor(model_file=paths[0])
    texts = [
        "".join(rng.choices(["a", "é", "#", "🍺", " ", " ", "\n", "\r"], k=size % 50))
        for size in range(300)
    ]
    texts += [text or "" for _, text in edge_case_docs(2_000)]

    for text, metrics in zip(
        texts, TextProfiler(*paths).measure(pa.array(texts)).to_pylist()
    ):
        pieces = [piece for word in split_words(text) for piece in model.encode(word)]
        probabilities = [count / len(pieces) for count in Counter(pieces).values()]
        assert tuple(metrics.values())[:5] == compute_base_metrics(text)
        assert metrics["chars_per_piece"] == metrics["word_chars"] / max(len(pieces), 1)
        assert metrics["chars_per_token"] == len(text) / max(len(encode(text)), 1)
        assert metrics["fallback_share"] == sum(map(model.is_byte, pieces)) / max(
            len(pieces), 1
        )
        assert metrics["token_entropy"] == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_detects_dominant_script(paths):
    metrics = TextProfiler(*paths).measure(
        pa.array(["plain été", "ab αβγ", "12 🍺", "日本語 a"])
    )
    assert metrics.field("script").to_pylist() == ["LATIN", "GREEK", "NONE", "CJK"]


def test_outlier_thresholds_depend_on_language_and_script(spark, paths):
    clean_docs = [
        (seed, generate_text(seed, 100), "aa") for seed in range(1_000, 1_200)
    ]
    clean_docs += [(seed, generate_text(0, 100), "aa") for seed in range(100, 300)]
    clean_docs += [
        (seed, generate_text(seed, 100, CONSONANTS), "bb") for seed in range(300, 330)
    ]
    clean_docs += [
        (seed, generate_text(seed, 100, GREEK), None) for seed in range(400, 430)
    ]
    clean_docs += [
        (500, generate_text(500, 100), "rare"),
        (501, generate_text(501, 100, "ва ри мо ну ле"), None),
    ]
    # These texts are deliberately corrupted.
    corrupted_docs = [
        (600, generate_text(600, 100).replace(" ", "🫧 "), "aa"),
        (601, generate_text(601, 100, CONSONANTS), "aa"),
        (602, generate_text(602, 100, CONSONANTS), None),
        (
            603,
            " ".join(
                "ta" * size for size in random.Random(0).choices(range(1, 30), k=100)
            ),
            "aa",
        ),
    ]
    edge_cases = [(doc_id, text, None) for doc_id, text in edge_case_docs()]

    rows = collect_dicts(
        evaluate_quality(
            documents(clean_docs + corrupted_docs + edge_cases, SCHEMA), *paths
        )
    )

    outliers = {
        row["doc_id"]: row["out_of_band"]
        for row in rows
        if not row["kept"] and not row["base_failed"]
    }
    assert set(outliers) == {600, 601, 602, 603}
    assert "fallback_share" in outliers[600]
    assert "chars_per_token" in outliers[601]
    assert "token_entropy" in outliers[603]
    expected = [
        (doc_id, len(split_words(text)) < 50)
        for doc_id, text, _ in clean_docs + corrupted_docs + edge_cases
    ]
    assert_rows_equal([(row["doc_id"], row["base_failed"]) for row in rows], expected)
    assert not any(row["kept"] for row in rows if row["base_failed"])


def test_empty_table_without_a_language_column(spark, paths):
    assert collect_tuples(evaluate_quality(documents([]), *paths, language=None)) == []


def test_quality_verdicts_query(spark, corpus):
    def build_expected_row(doc):
        n_words, *_, n_repeated = metrics = compute_base_metrics(doc["text"])
        return doc["doc_id"], *metrics, n_words < 50 or 100 * n_repeated > 50 * n_words

    rows = collect_tuples(quality_verdicts(spark, corpus))

    assert_rows_equal(
        [row[:7] for row in rows], map(build_expected_row, stored(corpus, "documents"))
    )
    assert 0.8 < sum(row[7] for row in rows) / sum(not row[6] for row in rows) < 1
