from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from lauter.storage import materialize
from tests.llm.corpora import (
    assert_equal_unordered,
    collect_dicts,
    documents,
    edge_case_docs,
    generate_text,
    perturb_words,
)
from tests.support.frames import create_df, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(50, 30)

# Fake credential, used only for testing.
SECRET = "token=9f8e7d6c5b4a"


@pytest.fixture
def folder(spark, tmp_path):
    create_df("item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, encode):
    texts = [
        *enumerate(generate_text(seed, 120) for seed in range(10)),
        *edge_case_docs(2_000),
    ]
    texts += [
        (20, perturb_words(generate_text(1, 120), 1, 0)),
        (21, f"{generate_text(21, 60)} {BENCHMARK_ITEM}"),
        (22, f"{generate_text(22, 60)} {SECRET}"),
    ]
    docs = documents(
        [
            (doc_id, text, "aa" if doc_id else None, None, None)
            for doc_id, text in texts
        ],
        SCHEMA,
    )
    *filters, (_, pack) = corpus_pipeline.STAGES

    affected_ids = {}
    for name, stage in filters:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        affected_ids[name], docs = [
            row[0] for row in collect_tuples(docs.exceptAll(output_df))
        ], output_df

    assert_equal_unordered(affected_ids["language_id"], [-3, 902, 903, None, 2**62])
    assert_equal_unordered(affected_ids["near_dedup"], [20, 901])
    assert (affected_ids["decontamination"], affected_ids["secret_scan"]) == (
        [21],
        [22],
    )
    redacted = f"{generate_text(22, 60)} [SECRET]"
    assert collect_tuples(docs.filter("doc_id = 22").select("text", "n_chars")) == [
        (redacted, len(redacted))
    ]
    chunks = collect_dicts(pack(spark, docs, folder))
    assert sum(chunk["length"] for chunk in chunks) == sum(
        len(encode(doc["text"])) + 1 for doc in collect_dicts(docs)
    )
    assert [
        np.frombuffer(chunk["ids"], "<u4").tolist()
        for chunk in chunks
        if chunk["doc_id"] == 22
    ] == [[*encode(redacted), 2]]


def test_empty_corpus(spark, folder):
    create_df(SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert collect_tuples(corpus_pipeline.run(spark, folder)) == []
