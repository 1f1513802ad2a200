from __future__ import annotations

import random

import numpy as np
import pytest

from lauter.llm import qgrams
from lauter.llm.corpus_queries import benchmark_contamination
from lauter.llm.decontamination import (
    BenchmarkIndex,
    MatchRule,
    add_benchmark_matches,
    drop_contaminated,
)
from tests.llm.corpora import (
    assert_equal_unordered,
    collect_dicts,
    documents,
    edge_case_docs,
    generate_text,
)
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    stored,
    collect_tuples,
)

BENCHMARK_ITEMS = [
    (1, generate_text(101, 40)),
    (2, generate_text(102, 40)),
    (2, generate_text(102, 40)),
    (3, "too short"),
    (4, None),
    (5, "?!"),
]


def benchmark(items=BENCHMARK_ITEMS):
    return create_df("item_id bigint, text string", items)


def min_edit_distance(probe, text):
    costs = [0] * (len(text) + 1)
    for row, probe_char in enumerate(probe, 1):
        next_costs = [row]
        for column, text_char in enumerate(text):
            next_costs.append(
                min(
                    costs[column] + (probe_char != text_char),
                    costs[column + 1] + 1,
                    next_costs[-1] + 1,
                )
            )
        costs = next_costs
    return min(costs)


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        letter = rng.choice("abc")
        text = (
            text[:position]
            + rng.choice(["", letter, text[position] + letter])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("q, hits_per_step", [(2, 7), (4, 7), (5, 2**19)])
def test_qgram_filter_and_banded_alignment_match_full_alignment(
    monkeypatch, q, hits_per_step
):
    monkeypatch.setattr(qgrams, "_HITS_PER_STEP", hits_per_step)
    rng = random.Random(q)

    def random_string(length):
        return "".join(rng.choices("abc", k=length))

    rule = MatchRule(probe_length=24, error_rate=0.13, shortest_item=16, q=q)
    items = [random_string(length) for length in (16, 20, 24, 24, 24)] + ["a" * 24]
    passages = [
        apply_random_edits(rng.choice(items), rng.randrange(7), rng) for _ in range(200)
    ]
    texts = [
        random_string(rng.choice([0, 1, 25]))
        + passage
        + random_string(rng.randrange(3))
        for passage in passages
    ]

    actual = BenchmarkIndex(list(enumerate(items)), rule).find(texts).to_pylist()

    max_edits = rule.budget(np.array([len(item) for item in items]))
    distances = [[min_edit_distance(item, text) for item in items] for text in texts]
    expected = [
        [
            (item_id, distance)
            for item_id, distance in enumerate(row)
            if distance <= max_edits[item_id]
        ]
        for row in distances
    ]
    assert [
        [(match["item_id"], match["edits"]) for match in matches] for matches in actual
    ] == expected
    assert 50 < sum(map(bool, expected)) < 190


def test_match_does_not_cross_document_boundaries():
    item = generate_text(5, 9)[:60]
    assert BenchmarkIndex([(1, item)], MatchRule()).find(
        [item[:30], item[30:]]
    ).to_pylist() == [[], []]


def test_rejects_edit_budget_exceeding_qgram_lemma_bound():
    with pytest.raises(ValueError, match="smaller q"):
        BenchmarkIndex([(1, generate_text(1, 30))], MatchRule(error_rate=0.3))


def test_detects_reformatted_edited_and_partial_passages_regardless_of_pass_count(
    spark,
):
    first_item = BENCHMARK_ITEMS[0][1]
    second_item = BENCHMARK_ITEMS[1][1]
    filler = generate_text(7, 50)
    contaminated_docs = [
        (1, f"🍺 {filler} {first_item} {filler}"),
        (2, second_item.upper().replace(" ", "!!\n")),
        (3, apply_random_edits(first_item, 12, random.Random(1))),
        (4, f"{filler} {second_item[50:135]} {filler} {first_item}"),
    ]
    docs = documents(
        [
            *contaminated_docs,
            (5, f"{filler} too short {first_item[:40]}"),
            *edge_case_docs(),
        ]
    )

    annotated_df = add_benchmark_matches(docs, benchmark())

    matches = {
        row["doc_id"]: row["matches"]
        for row in collect_dicts(annotated_df)
        if row["matches"]
    }
    assert {
        doc_id: [match["item_id"] for match in matches[doc_id]] for doc_id in matches
    } == {1: [1], 2: [2], 3: [1], 4: [1, 2]}
    assert (
        contaminated_docs[0][1][matches[1][0]["start"] : matches[1][0]["end"]]
        == first_item
    )
    assert matches[1][0]["share"] == 1 > matches[4][1]["share"]
    assert_equal_unordered(
        collect_tuples(add_benchmark_matches(docs, benchmark(), index_characters=100)),
        collect_tuples(annotated_df),
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark()),
        [row for row in collect_tuples(docs) if row[0] not in matches],
    )


def test_empty_tables(spark):
    assert collect_tuples(drop_contaminated(documents([]), benchmark())) == []
    assert drop_contaminated(
        documents(edge_case_docs(10)), benchmark([])
    ).count() == len(edge_case_docs(10))


def test_query_flags_contaminated_documents_without_shuffle(spark, corpus):
    items = [item["text"].lower() for item in stored(corpus, "benchmark")]
    counts = {
        doc["doc_id"]: sum(item in doc["text"].lower() for item in items)
        for doc in stored(corpus, "documents")
    }

    result = benchmark_contamination(spark, corpus)

    assert any(counts.values())
    assert_rows_equal(
        result.drop("matches"),
        [(doc_id, count > 0, count) for doc_id, count in counts.items()],
    )
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
