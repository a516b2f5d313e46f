"""Tests for document quality scoring. All corrupted texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from outlay.llm import quality
from outlay.llm.boosting import BoostingParams, fit
from outlay.llm.quality import quality_scores, compute_text_statistics
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    table,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:7] * 40,
)


def scores(spark, rows, labels, **options):
    labels = table(spark, labels, "doc_id bigint, label int")
    return quality_scores(make_corpus(spark, rows), labels, **options).collect()


def test_classifies_unlabelled_documents_with_capped_training_sample(
    spark, monkeypatch
):
    rng = random.Random(13)
    true_labels = [rng.random() < 0.7 for _ in range(900)]
    texts = [
        (str if is_clean else rng.choice(TEXT_CORRUPTIONS))(generate_text(rng, 40))
        for is_clean in true_labels
    ]
    labels = [(doc_id, int(true_labels[doc_id])) for doc_id in range(600)]
    labels += [*labels[:20], (0, 1), (0, 0), (None, 0), (700, None), (123456, 0)]
    rows = [*enumerate(texts), (5000, texts[800]), *make_edge_case_documents()]

    training_sizes = []
    monkeypatch.setattr(
        quality, "fit", lambda *args: training_sizes.append(len(args[0])) or fit(*args)
    )
    results = scores(spark, rows, labels, max_training_rows=250)
    assert training_sizes == [250]
    assert len(results) == len(rows) and all(0 < row.score < 1 for row in results)
    score_by_id = {row.doc_id: row.score for row in results}
    assert (
        np.mean(
            [
                (score_by_id[doc_id] >= 0.5) == true_labels[doc_id]
                for doc_id in range(600, 900)
            ]
        )
        > 0.98
    )
    assert (
        score_by_id[5000] == score_by_id[800] and score_by_id[9000] == score_by_id[9002]
    )


def test_handles_empty_labels_or_documents(spark):
    assert [row.score for row in scores(spark, [(1, "text"), (2, None)], [])] == [
        0.5,
        0.5,
    ]
    assert scores(spark, [], [(1, 1)]) == []


def test_computes_expected_text_statistics():
    stats = compute_text_statistics(b"Go go GO!\nend 42.\nend 42.")
    assert (stats.n_bytes, stats.n_words) == (25, 7)
    assert (stats.distinct_words, stats.commonest_word) == (4 / 7, 2 / 7)
    assert (stats.repeated_lines, stats.finished_lines) == (1 / 3, 2 / 3)
    assert (stats.capitals, stats.digits, stats.symbols) == pytest.approx(
        (0.12, 0.16, 0.04)
    )
    assert not any(compute_text_statistics(b""))


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(14).normal(size=(3000, 4)).astype(np.float32)
    samples[:, 3] = 1
    labels = ((samples[:, 0] > 0.3) != (samples[:, 1] > -0.2)).astype(float)
    model = fit(samples[:2000], labels[:2000], BoostingParams(trees=30, depth=3))
    assert np.mean((model.probability(samples[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(sample, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if sample[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = model.prior + np.sum(
        [[traverse_tree(sample, *tree) for tree in trees] for sample in samples[:50]], 1
    )
    assert model.probability(samples[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_single_class_training_predicts_that_class():
    samples = np.random.default_rng(15).normal(size=(50, 3))
    assert (fit(samples, np.ones(50)).probability(samples) > 0.9).all()
