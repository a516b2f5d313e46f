from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outlay.llm.corpus import filter_by_verdict
from outlay.llm.cuckoo import CuckooFilter, DigestShard
from outlay.llm.exact_dedup import (
    HASHED_WITHOUT_WHITESPACE,
    VERBATIM,
    DigestIndex,
    already_present,
    exact_duplicates,
    with_digests,
)
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


def random_digests(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def documents():
    rng = random.Random(1)
    texts = [generate_text(rng, 12) for _ in range(60)]
    texts += [texts[0]] * 40 + [texts[1].replace(" ", "\t "), texts[2].replace(" ", "")]
    texts += [texts[3].upper(), texts[4].replace(" ", "\u00a0"), "a 😀", "a😀 "]
    return [*enumerate(texts), *make_edge_case_documents()]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for normalized_text, members in groups.items():
        members.sort(key=lambda member: (-len(member[1]), by_id(member[0])))
        digest = sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), not rank, digest


def test_duplicate_groups_match_brute_force(spark, any_size):
    result_df = exact_duplicates(make_corpus(spark, documents())).drop("row_key")
    assert_same_rows(result_df.collect(), brute_force_exact_dedup(documents()))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = exact_duplicates(make_corpus(spark, documents()), digest_bits=3).drop(
        "row_key"
    )
    assert_same_rows(result_df.collect(), brute_force_exact_dedup(documents()))


def test_hashed_content_produces_same_groups(spark):
    actual = exact_duplicates(
        make_corpus(spark, documents()), HASHED_WITHOUT_WHITESPACE
    ).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [row[:4] for row in brute_force_exact_dedup(documents())],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus(spark, [])
    assert filter_by_verdict(docs_df, exact_duplicates(docs_df)).count() == 0


def test_dedup_preserves_schema_and_removes_duplicate_rows(spark, any_size):
    docs_df = make_corpus(spark, documents())
    deduped_df = filter_by_verdict(docs_df, exact_duplicates(docs_df, VERBATIM))
    assert deduped_df.dtypes == docs_df.dtypes
    texts = [row.text or "" for row in deduped_df.collect()]
    assert sorted(texts) == sorted({text or "" for _, text in documents()})


def test_persisted_index_reflects_inserts_and_deletes(spark, tmp_path):
    indexed_rows = [(doc_id, f"text {doc_id % 900}") for doc_id in range(1000)]
    deleted_rows = indexed_rows[:500]
    remaining_rows = indexed_rows[500:]
    index = DigestIndex.empty(spark, len(indexed_rows)).insert(
        with_digests(make_corpus(spark, indexed_rows))
    )
    index.shards.write.parquet(str(tmp_path / "index"))
    index = DigestIndex(spark.read.parquet(str(tmp_path / "index")), index.n_shards)
    index = index.delete(
        with_digests(make_corpus(spark, [*deleted_rows, (0, "never stored")]))
    )

    incoming_df = make_corpus(
        spark, [(doc_id, f"text  {doc_id}") for doc_id in range(1200)]
    )
    expected_ids = {*range(100), *range(500, 900)}
    assert (
        len(expected_ids)
        <= index.probe(with_digests(incoming_df)).count()
        <= len(expected_ids) + 2
    )
    verdicts = already_present(
        incoming_df, make_corpus(spark, remaining_rows), index
    ).collect()
    assert len(verdicts) == 1200
    assert {row.doc_id for row in verdicts if row.present} == expected_ids


def test_overflow_resizes_filter_from_stored_digests():
    digests = random_digests(1, 20_000)
    assert not CuckooFilter.with_buckets(64).insert(digests[:300])
    shard = DigestShard()
    for batch in np.split(digests, 40):
        shard.insert(batch, np.ones(len(batch), np.int64))
    assert shard.filter.contains(digests).all()
    assert shard.filter.slots.size < 4 * len(digests)
    assert shard.filter.contains(random_digests(2, 100_000)).mean() == pytest.approx(
        0, abs=5e-4
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.booleans(), st.sets(st.integers(0, 399))), max_size=12))
def test_shard_reference_counts_match_counter(operations):
    # Each group of four digests differs only in its middle bits, forcing fingerprint and bucket collisions.
    digest_pool = (random_digests(3, 100)[:, None] ^ (np.arange(4) << 30)).ravel()
    shard, expected = DigestShard(), Counter()
    for is_insert, indices in operations:
        digests = digest_pool[sorted(indices)]
        (shard.insert if is_insert else shard.delete)(
            digests, np.ones(len(digests), np.int64)
        )
        delta = Counter(digests.tolist())
        expected = expected + delta if is_insert else expected - delta
        assert dict(zip(shard.digests.tolist(), shard.holders.tolist())) == expected
        assert shard.filter.contains(shard.digests).all()
        assert np.count_nonzero(shard.filter.slots) == len(expected)
