"""Tests for building chat training examples. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from outlay.llm.chat import (
    PART_CHARS,
    parse_turns,
    build_prefix_examples,
    summarize_round_trip,
    unescape,
)
from tests.llm.corpora import by_id, table
from tests.support import assert_same_rows


def make_conversations(spark, rows):
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def make_edge_case_turns():
    rng = random.Random(10)
    fragments = [
        "</turn>\n",
        "<turn>assistant<text>",
        "&lt;",
        "&amp;",
        "&",
        "\\",
        "😀",
        " so ",
        "\n",
    ]
    roles = ["user", "assistant", "assistant", "system", "<text>", None]
    rows = [
        (
            rng.choice([None, 0, 0, 0, 0, *range(1, 12)]),
            rng.choice([None, *range(20)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randint(0, 8)))]),
        )
        for _ in range(200)
    ]
    single_turns = [
        (20, 0, "user", "unanswered"),
        (21, 0, "assistant", "long " * 50_000),
    ]
    return rows + rows[:10] + single_turns


def group_sorted_turns(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((by_id(turn), role or "", text or ""))
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def test_builds_one_example_per_assistant_turn(spark):
    turns = zip(["user", "assistant"] * 3, ["a<b", "R&D", "c", "ok", "d"])
    examples_df = build_prefix_examples(
        make_conversations(spark, [(5, i, *turn) for i, turn in enumerate(turns)])
    )
    first_text = "<turn>user<text>a&lt;b</turn>\n<turn>assistant<text>R&amp;D</turn>\n"
    second_text = (
        f"{first_text}<turn>user<text>c</turn>\n<turn>assistant<text>ok</turn>\n"
    )
    expected = [(5, 0, 2, 0, first_text, 51, 58), (5, 1, 2, 0, second_text, 112, 114)]
    assert_same_rows(examples_df.collect(), expected)


@pytest.mark.parametrize("part_chars", [PART_CHARS, 150])
def test_examples_include_full_history_with_loss_on_last_turn_only(spark, part_chars):
    parts_df = build_prefix_examples(
        make_conversations(spark, make_edge_case_turns()), part_chars=part_chars
    )
    texts, replies = defaultdict(str), {}
    for part in parts_df.orderBy("offset").collect():
        key = part.conv_id, part.example
        assert part.offset == len(texts[key]) and key not in replies
        assert len(part.text) < part_chars + 300 or part.conv_id == 21
        texts[key] += part.text
        if part.loss_end is not None:
            replies[key] = unescape(part.text[part.loss_start : part.loss_end])

    expected = {}
    for conv_id, turns in group_sorted_turns(make_edge_case_turns()).items():
        prefix_ends = [
            i + 1 for i, (role, _) in enumerate(turns) if role == "assistant"
        ]
        expected |= {
            (conv_id, example_no): turns[:end]
            for example_no, end in enumerate(prefix_ends)
        }
    assert {key: parse_turns(text) for key, text in texts.items()} == expected
    assert replies == {key: turns[-1][1] for key, turns in expected.items()}


@pytest.mark.parametrize("part_chars", [PART_CHARS, 150])
def test_round_trip_preserves_all_turns(spark, any_size, part_chars):
    def build_expected_summary(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        loss_summary = len(loss_text), sha256(loss_text.encode()).hexdigest()
        return conv_id, len(turns), sha256(transcript).hexdigest(), *loss_summary

    summary_df = summarize_round_trip(
        build_prefix_examples(
            make_conversations(spark, make_edge_case_turns()), True, part_chars
        )
    )
    expected = [
        build_expected_summary(*conversation)
        for conversation in group_sorted_turns(make_edge_case_turns()).items()
    ]
    assert_same_rows([row[:5] for row in summary_df.collect()], expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        summarize_round_trip(
            build_prefix_examples(make_conversations(spark, []))
        ).count()
        == 0
    )
