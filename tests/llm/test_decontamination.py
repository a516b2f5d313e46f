"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

from __future__ import annotations

import random

from outlay.llm.decontamination import find_leaks
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    table,
    words,
)
from tests.support import assert_same_rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the harbour. "
    "If {0} then walks {2} {4} back, how much farther than {1} has the first one gone?"
)
QUESTION = QUESTION_TEMPLATE.format("Ada", "Bo", 12, 7.5, "miles")
NUMBER_SEQUENCE = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "which river runs through both capitals"),
    (3, NUMBER_SEQUENCE),
    (
        None,
        "die größte straße der kleinen stadt führt weit hinaus zum alten weißen schloß",
    ),
    (4, "小明有三个苹果他又买了五个苹果现在一共有几个"),
    (5, "yes"),
    (6, None),
    (7, ""),
]


def leaks(spark, rows, items):
    benchmark_df = table(spark, items, "item_id bigint, text string")
    return find_leaks(make_corpus(spark, rows), benchmark_df).collect()


def test_detects_copies_and_consistent_substitutions(spark, any_size):
    cases = {
        QUESTION: [(1, 0)],
        QUESTION.upper(): [(1, 0)],
        QUESTION.lower().replace(" ", " |\n"): [(1, 0)],
        QUESTION.title(): [(1, 0)],
        QUESTION_TEMPLATE.format("Émile", "Noor", "1,200", 3, "km"): [(1, 10)],
        QUESTION_TEMPLATE.format("Bo", "Ada", 12, 7.5, "miles"): [(1, 4)],
        QUESTION_TEMPLATE.format("Noor", "Noor", 4, 3, "km"): [],
        QUESTION_TEMPLATE.format("Cy", "Di", 4, 3, "km").replace(
            "4 km back", "9 km back"
        ): [],
        QUESTION.replace("than Bo", "than Cy"): [(1, 1)],
        QUESTION[:45]: [],
        "Which river runs through both capitals?": [(2, 0)],
        "which river runs through both": [],
        NUMBER_SEQUENCE: [(3, 0)],
        " ".join(map(str, range(40))): [],
        BENCHMARK_ITEMS[4][1].upper(): [(None, 0)],
        BENCHMARK_ITEMS[5][1]: [(4, 0)],
        "yes": [],
    }
    rng = random.Random(11)
    rows = list(
        enumerate(
            f"{generate_text(rng, 9)} {text} {generate_text(rng, 9)}" for text in cases
        )
    )
    expected = list(enumerate(cases.values()))
    rows += [(None, QUESTION)] * 2 + [
        (0, f"{generate_text(rng, 60_000)} {QUESTION}"),
        *make_edge_case_documents(),
    ]
    expected += [(None, [(1, 0)])] * 2 + [
        (0, [(1, 0)]),
        *((doc_id, []) for doc_id, _ in make_edge_case_documents()),
    ]

    results = leaks(spark, rows, BENCHMARK_ITEMS)
    assert all(row.contaminated == bool(row.leaks) for row in results)
    actual = [
        (row.doc_id, [(leak.item_id, leak.changed) for leak in row.leaks])
        for row in results
    ]
    assert_same_rows(actual, expected)


def test_ngram_overlap_matches_brute_force(spark):
    rng = random.Random(12)
    items = [words(rng, 30) for _ in range(20)]
    texts = []
    for _ in range(200):
        start = rng.randint(0, 20)
        passage = rng.choice(items)[start : start + rng.randint(8, 18)]
        prefix, suffix = (words(rng, rng.randint(0, 9)) for _ in range(2))
        texts.append(prefix + passage + suffix)

    def extract_ngrams(tokens):
        return set(zip(*(tokens[offset:] for offset in range(13))))

    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item in enumerate(items)
                if extract_ngrams(item) & extract_ngrams(text)
            ],
        )
        for doc_id, text in enumerate(texts)
    ]
    results = leaks(
        spark, enumerate(map(" ".join, texts)), enumerate(map(" ".join, items))
    )
    actual = [(row.doc_id, [leak.item_id for leak in row.leaks]) for row in results]
    assert_same_rows(actual, expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert leaks(spark, [], BENCHMARK_ITEMS) == []
    assert [row.contaminated for row in leaks(spark, [(1, QUESTION)], [])] == [False]
