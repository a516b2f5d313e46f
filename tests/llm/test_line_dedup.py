from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outlay.llm import line_dedup
from outlay.llm.edit_distance import (
    BITS_PER_EDIT,
    compute_parity_sketches,
    is_within_edit_distance,
)
from outlay.llm.line_dedup import deduplicate_lines
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_documents,
    generate_text,
)
from tests.support import LARGE_SCALE_CONFIG, assert_same_rows, configured


@cache
def close(left, right, edits):
    """Return whether the edit distance is at most `edits`, trying each edit type at the first mismatch."""
    if left == right or abs(len(left) - len(right)) > edits or not edits:
        return left == right
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if len(set(pair)) > 1), None
    )
    if prefix_len is None:
        return True
    edit_offsets = (1, 1), (1, 0), (0, 1)
    return any(
        close(left[prefix_len + a :], right[prefix_len + b :], edits - 1)
        for a, b in edit_offsets
    )


def apply_random_edits(rng, line, edits):
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(rows, max_edits, min_length):
    seen, results = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: by_id(row[0])):
        lines = (text or "").split("\n")
        output_lines = []
        exact_count = 0
        near_count = 0
        for line in lines:
            candidates = (
                seen_line
                for seen_line in seen
                if min(len(seen_line), len(line)) >= min_length
            )
            if not line.strip(" \t\r\x0b\x0c"):
                output_lines.append(line)
                continue
            if line in seen:
                exact_count += 1
            elif any(close(seen_line, line, max_edits) for seen_line in candidates):
                near_count += 1
            else:
                output_lines.append(line)
            seen[line] = None
        results[doc_id, text] = (
            doc_id,
            "\n".join(output_lines),
            len(lines),
            exact_count,
            near_count,
        )
    return [results[row] for row in rows]


def documents(max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé ", k=length))
        for length in [*range(1, 70), 96, 192, 193]
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, max_edits + 1))
        for base in base_lines * 6
    ]
    lines += [
        apply_random_edits(rng, base_lines[50], rng.randint(2, 6)) for _ in range(150)
    ]
    lines += ["the same footer on every page"] * 100 + ["", "  "] * 10
    rng.shuffle(lines)
    long_line = generate_text(rng, 20_000)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    return [
        *enumerate([*texts, long_line, f"x{long_line}", f"xy{long_line}yz"]),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    "max_edits, min_length, limits",
    [(2, 12, {}), (3, 4, LARGE_SCALE_CONFIG), (1, 2, {}), (0, 1, {})],
)
def test_line_dedup_matches_brute_force(
    spark, monkeypatch, max_edits, min_length, limits
):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 20)
    rows = documents(max_edits)
    with configured(spark, limits):
        actual = deduplicate_lines(
            make_corpus(spark, rows), max_edits, min_length
        ).collect()
    assert_same_rows(actual, brute_force_line_dedup(rows, max_edits, min_length))


def test_deduplicates_document_with_many_lines(spark):
    rng = random.Random(8)
    lines = [generate_text(rng, 4) for _ in range(20_000)]
    text = "\n".join(lines + [f"{line}!" for line in lines] + lines)
    actual = deduplicate_lines(make_corpus(spark, [(1, text)])).collect()
    assert_same_rows(actual, [(1, "\n".join(lines), 60_000, 20_000, 20_000)])


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_corpus(spark, [])).count() == 0


@settings(deadline=None, database=None, max_examples=1500)
@given(*[st.text("ab😀", min_size=1, max_size=12)] * 2, st.integers(0, 5))
def test_banded_edit_distance_and_parity_sketch_agree_with_brute_force(
    left, right, max_edits
):
    assert is_within_edit_distance(left, right, max_edits) == close(
        left, right, max_edits
    )
    if close(left, right, max_edits):
        left_sketch, right_sketch = compute_parity_sketches([left, right])
        assert (
            np.bitwise_count(left_sketch ^ right_sketch) <= max_edits * BITS_PER_EDIT
        ).all()
