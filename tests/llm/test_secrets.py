"""Tests for secret detection. All credentials in this file are fake."""

from __future__ import annotations

import random
import re

from outlay.llm.secrets import DETECTORS, find_secrets
from tests.llm.corpora import make_corpus, make_edge_case_documents
from tests.support import assert_same_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_HEX_SECRET = "0123abcd" * 4
FAKE_OPAQUE_TOKEN = "Made0up1Made2up3Made4up5"

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
HIGH_CONFIDENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force_secret_scan(text, max_distance):
    part_by_kind = {detector.kind: detector.part for detector in DETECTORS}
    high_confidence_spans = [
        (*match.span(group), kind)
        for kind, pattern, group, min_length in HIGH_CONFIDENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    low_confidence_spans = [
        (*match.span(detector.group), detector.kind)
        for detector in DETECTORS[len(HIGH_CONFIDENCE_RULES) :]
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.accept, match[detector.group])
    ]
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n[ \t\r]*(\n|\[[\w .-]+\])", text)
    ]

    def is_linked(start, end, kind):
        return any(
            (part_by_kind[kind] == "secret") != (part_by_kind[other_kind] == "secret")
            and abs(start - other_start) <= max_distance
            and (end <= other_start or other_end <= start)
            and not any(
                (boundary < start) != (boundary < other_start)
                for boundary in scope_boundaries
            )
            for other_start, other_end, other_kind in high_confidence_spans
            + low_confidence_spans
        )

    matched_ranges = {span[:2] for span in high_confidence_spans}
    findings = high_confidence_spans + [
        span
        for span in low_confidence_spans
        if is_linked(*span) and span[:2] not in matched_ranges
    ]
    findings.sort(key=lambda span: (span[0], list(part_by_kind).index(span[2])))
    return [(*span, is_linked(*span)) for span in findings]


def test_spans_match_brute_force(spark):
    rng = random.Random(7)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:23],
        FAKE_OPAQUE_TOKEN,
    ]
    fragments += ["token", "ApiKey", "ſecret", "user", "pwd"]
    fragments += [
        "=",
        " : ",
        '="',
        "abc12",
        "abc123",
        "https://db.test/x",
        "10.0.0.1:80",
        "😀é",
    ]
    fragments += [" "] * 8 + ["=", "=", "\n", "\n\n", "\n[prod]"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts.append("token=token: abcdefg")
    rows = [
        *enumerate(texts),
        *[(None, f"😀 {FAKE_HEX_SECRET}")] * 2,
        *make_edge_case_documents(),
    ]
    actual = [
        (
            row.doc_id,
            [(span.start, span.end, span.kind, span.linked) for span in row.spans],
        )
        for row in find_secrets(make_corpus(spark, rows), reach=60).collect()
    ]
    assert_same_rows(
        actual,
        [(doc_id, brute_force_secret_scan(text or "", 60)) for doc_id, text in rows],
    )


def test_low_confidence_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        f"id {FAKE_ACCESS_KEY}\nkey {FAKE_OPAQUE_TOKEN}": [
            FAKE_ACCESS_KEY,
            FAKE_OPAQUE_TOKEN,
        ],
        f"id {FAKE_ACCESS_KEY}\n\nkey {FAKE_OPAQUE_TOKEN}": [FAKE_ACCESS_KEY],
        f"id {FAKE_ACCESS_KEY}\n[other]\nkey {FAKE_OPAQUE_TOKEN}": [FAKE_ACCESS_KEY],
        f"id {FAKE_ACCESS_KEY}{' far' * 100} {FAKE_OPAQUE_TOKEN}": [FAKE_ACCESS_KEY],
        "user=nobody pwd=n0t!real at db://host.test": [
            "nobody",
            "n0t!real",
            "db://host.test",
        ],
        "user=nobody at https://host.test": [],
        f"commit {FAKE_OPAQUE_TOKEN} and pwd=n0t!real": [],
    }
    texts = list(cases)
    for row in find_secrets(make_corpus(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        assert [text[span.start : span.end] for span in row.spans] == cases[text]


def test_finds_all_secrets_in_large_document(spark):
    line = f"😀 {FAKE_ACCESS_KEY} {FAKE_HEX_SECRET}\n"
    (row,) = find_secrets(make_corpus(spark, [(1, line * 20_000)])).collect()
    assert len(row.spans) == 40_000
    assert row.spans[-1].end == len(line) * 20_000 - 1


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_corpus(spark, [])).count() == 0
