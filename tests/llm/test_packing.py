from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outlay.llm.packing import (
    solve_subset_sum,
    generate_minimum_slack_patterns,
    pack_documents,
    build_packed_sequences,
)
from outlay.llm.tokenization import build_encoder, read_vocabulary
from tests.llm.corpora import make_corpus, make_edge_case_documents, generate_text
from tests.support import assert_same_rows

CAPACITY, END = 64, 2


@cache
def encoders(name="byte_bpe_50k.json"):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    reference_tokenizer = Tokenizer.from_str(vocabulary)
    return (
        build_encoder(vocabulary),
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


def expected_pieces(rows):
    for doc_id, text in rows:
        token_ids = [*encoders()[1](text or ""), END]
        end_offsets = sorted(range(len(token_ids), 0, -CAPACITY))
        for piece_no, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            checksum = zlib.crc32(
                struct.pack(f"<{end - start}I", *token_ids[start:end])
            )
            yield doc_id, piece_no, start, end - start, checksum, token_ids[start:end]


def test_packs_each_token_once_with_near_optimal_sequence_count(spark, any_size):
    rng = random.Random(9)
    texts = [generate_text(rng, rng.randint(1, 25)) for _ in range(300)] + [
        "same length"
    ] * 150
    texts += [
        " a" * count
        for count in (CAPACITY - 2, CAPACITY - 1, CAPACITY, 2 * CAPACITY - 1)
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    pieces_df = pack_documents(make_corpus(spark, rows), CAPACITY, END, with_ids=True)
    assert_same_rows(
        pieces_df.drop("sequence_id", "offset").collect(), expected_pieces(rows)
    )

    sequences = defaultdict(list)
    for piece in pieces_df.orderBy("offset").collect():
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert {
        row.sequence_id: row.ids for row in build_packed_sequences(pieces_df).collect()
    } == sequences
    assert max(map(len, sequences.values())) <= CAPACITY
    assert len(sequences) <= math.ceil(sum(map(len, sequences.values())) / CAPACITY) + 2


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_corpus(spark, []), CAPACITY, END).count() == 0


def test_minimum_slack_outperforms_first_fit_decreasing():
    patterns = list(generate_minimum_slack_patterns({4: 2 * 10**12, 3: 4 * 10**12}, 10))
    assert patterns == [([4, 3, 3], 2 * 10**12)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=12), st.integers(0, 60))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    subset = solve_subset_sum(Counter(sorted(lengths, reverse=True)), capacity)
    assert sum(subset) == max(reachable_sums)
    assert Counter(subset) <= Counter(lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "\n", "'s", "\u00a0", "\x1c", "<|endoftext|>"])
    )
)
def test_fast_encoder_matches_reference(fragments):
    fast_encode, reference_encode = encoders()
    assert fast_encode("".join(fragments)).tolist() == reference_encode(
        "".join(fragments)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_encoder_matches_reference_on_long_inputs_across_vocabularies(name):
    fast_encode, reference_encode = encoders(name)
    for text in ("ab" * 100_000, " " * 1_100_000 + "x", "Plain words."):
        assert fast_encode(text).tolist() == reference_encode(text)
