from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from outlay.llm import crowds
from outlay.llm.lsh_forest import ForestConfig
from outlay.llm.near_dedup import near_duplicates
from outlay.llm.shingles import Similarity
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import LARGE_SCALE_CONFIG, assert_same_rows, configured


def shingle_set(text, width):
    tokens = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {" ".join(tokens[start : start + width]) for start in starts}


def brute_force_near_dedup(rows, width):
    rows = sorted(rows, key=lambda row: by_id(row[0]))
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    roots = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    for i, (doc_id, _) in enumerate(rows):
        yield doc_id, len(shingle_sets[i]), rows[roots[i]][0], roots[i] == i


def make_variant(rng, base_tokens, num_edits):
    tokens = list(base_tokens)
    for pos in rng.sample(range(len(base_tokens)), num_edits):
        tokens[pos] = words(rng, 1)[0]
    return " ".join(tokens)


def collect_duplicate_clusters(spark, rows, width, forest_config=ForestConfig()):
    return (
        near_duplicates(make_corpus(spark, rows), Similarity(width), forest_config)
        .drop("row_key")
        .collect()
    )


def make_mixed_documents():
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(40)]
    for _ in range(25):
        base_tokens = words(rng, rng.randint(20, 120))
        texts += [
            make_variant(rng, base_tokens, rng.randint(0, 5))
            for _ in range(rng.randint(2, 5))
        ]
    chain_tokens = words(rng, 200)
    texts += [" ".join(chain_tokens[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        "a b c d e f",
        "a b c d e",
        "p q r s t",
        "p q r s",
        "ONE",
        "É",
        "é",
        "x Y",
        "X  y\n",
    ]
    texts += [texts[0]] * 60
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def make_near_duplicate_documents():
    """Return an original with its variants, variants of an omitted original, and texts sharing a template."""
    rng = random.Random(3)
    original, omitted_original, template = (words(rng, 100) for _ in range(3))
    texts = [" ".join(original)] + [make_variant(rng, original, 5) for _ in range(120)]
    texts += [
        make_variant(rng, omitted_original, rng.choice([2, *[4, 5, 6] * 20]))
        for _ in range(150)
    ]
    texts += [" ".join(template + words(rng, rng.randint(12, 90))) for _ in range(120)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, limits", [(2, {}), (5, LARGE_SCALE_CONFIG)], ids=["pairs", "fives-huge"]
)
def test_clusters_match_brute_force(spark, width, limits):
    with configured(spark, limits):
        actual = collect_duplicate_clusters(spark, make_mixed_documents(), width)
    assert_same_rows(actual, brute_force_near_dedup(make_mixed_documents(), width))


def test_finds_all_duplicates_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 20_000)
    monkeypatch.setattr(crowds, "POSTING_LENGTH", 50)
    monkeypatch.setattr(crowds, "COLUMNS_AT_ONCE", 64)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = collect_duplicate_clusters(spark, make_near_duplicate_documents(), 2)
    assert_same_rows(actual, brute_force_near_dedup(make_near_duplicate_documents(), 2))


def test_exact_search_alone_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(ForestConfig, "max_distance", lambda self, similarity: -1)
    rows = make_near_duplicate_documents() + [
        (1000 + doc_id, text) for doc_id, text in make_mixed_documents()[:150]
    ]
    actual = collect_duplicate_clusters(
        spark, rows, 2, ForestConfig(leaf_size=1, crowded_trees=1)
    )
    assert_same_rows(actual, brute_force_near_dedup(rows, 2))


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_clusters(spark, [], 5) == []


def test_false_negative_probability_is_within_documented_bounds():
    assert ForestConfig().miss_chance(0.8) < 5.1e-5
    assert ForestConfig().miss_chance(0.9) < 2e-11


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        Similarity(percent=0)
