from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from lauter.llm.corpus_queries import predicted_languages
from lauter.llm.language import (
    LanguageSettings,
    add_language,
    drop_unidentified,
    train_language_identifier,
)
from lauter.llm.subwords import SubwordClassifier
from tests.llm.corpora import collect_dicts, documents, edge_case_docs, generate_text
from tests.support.frames import (
    assert_rows_equal,
    get_physical_plan,
    stored,
    collect_tuples,
)

SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages that share half their syllables.
SYLLABLES = {
    "aa": "ta re mi on ul ver",
    "bb": "ta re mi sch ung ei",
    "cc": "ta re mi ción qué ar",
}


def make_examples(seeds, n_words):
    return [
        (seed, generate_text(seed, n_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(doc_id, text, None) for doc_id, text in edge_case_docs()] + [
        (1, None, "zz"),
        (2, "123", "zz"),
    ]
    return train_language_identifier(
        documents(make_examples(range(40), 80) + invalid_rows, SCHEMA)
    )


def test_identifies_unseen_texts(identifier):
    _, texts, languages = zip(*make_examples(range(100, 150), 20))
    predictions = identifier.identify(pa.array(texts)).to_pylist()
    assert identifier.languages == list(SYLLABLES)
    assert [(pred["lang"], pred["accepted"]) for pred in predictions] == [
        (language, True) for language in languages
    ]


def test_scores_are_calibrated_on_short_ambiguous_texts(identifier):
    _, texts, languages = zip(*make_examples(range(1_000, 1_500), 1))
    predictions = identifier.identify(pa.array(texts))
    is_correct = np.array(predictions.field("lang").to_pylist()) == languages
    accepted = np.array(predictions.field("accepted").to_pylist())

    assert abs(predictions.field("score").to_numpy().mean() - is_correct.mean()) < 0.1
    assert is_correct[accepted].mean() > 0.9 > 0.6 > is_correct[~accepted].mean()


def test_prediction_uses_full_text(identifier):
    text = f"{generate_text(1, 3_000, SYLLABLES['aa'])} {generate_text(2, 9_000, SYLLABLES['bb'])}"
    assert identifier.identify(pa.array([text]))[0]["lang"].as_py() == "bb"


def test_handles_edge_case_documents(spark, identifier):
    docs_df = documents([*edge_case_docs(), (1, "совсем другое письмо")])
    rows = collect_dicts(add_language(docs_df, identifier))

    for row in rows:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["language"]["lang"] in SYLLABLES
            assert 0 < row["language"]["score"] <= 1
        else:
            assert row["language"] == {"lang": "und", "score": 0.0, "accepted": False}
    accepted = {row["text"] for row in rows if row["language"]["accepted"]}
    assert "совсем другое письмо" not in accepted
    assert_rows_equal(
        drop_unidentified(docs_df, identifier),
        [row for row in collect_tuples(docs_df) if row[1] in accepted],
    )


def test_training_sample_is_bounded_deduplicated_and_covers_all_languages(
    spark, monkeypatch
):
    training_texts = []
    monkeypatch.setattr(
        SubwordClassifier,
        "train",
        lambda _, texts, *settings: training_texts.extend(texts),
    )
    duplicates = [
        (doc_id, generate_text(0, 100, SYLLABLES["aa"]), "aa") for doc_id in range(300)
    ]
    rows = [*make_examples(range(100), 100), *duplicates, (1, "ωμέγα", "dd")]

    identifier = train_language_identifier(
        documents(rows, SCHEMA), LanguageSettings(sample_bytes=20_000)
    )

    assert identifier.languages == [*SYLLABLES, "dd"]
    assert len(training_texts) == len(set(training_texts))
    assert 5_000 < sum(len(text.encode()) for text in training_texts) <= 20_000


def test_empty_training_set(spark):
    identifier = train_language_identifier(documents([], SCHEMA))
    result = add_language(documents([(1, "text"), (2, "")]), identifier).select(
        "doc_id", "language.*"
    )
    assert_rows_equal(result, [(1, "und", 0.0, True), (2, "und", 0.0, False)])
    assert collect_tuples(add_language(documents([]), identifier)) == []


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    languages = {doc["doc_id"]: doc["lang"] for doc in stored(corpus, "documents")}
    result = predicted_languages(spark, corpus)
    rows = collect_dicts(result)

    assert_rows_equal(
        result.select("doc_id", "held_out"),
        [(key, zlib.crc32(b"%d" % key) % 4 == 2) for key in languages],
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.95
    )
    assert "Exchange" not in get_physical_plan(result)
