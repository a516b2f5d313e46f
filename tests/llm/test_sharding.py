from __future__ import annotations

import random
from collections import defaultdict
from itertools import batched, combinations

from outlay.llm.sharding import assign_shards
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_documents,
    generate_text,
    table,
)


def assert_shards_balanced(assignments, rows, num_shards):
    assert sorted(map(by_id, (row.doc_id for row in assignments))) == sorted(
        by_id(doc_id) for doc_id, _ in rows
    )
    slots_by_shard = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def group_shards_by_text(assignments):
    shards_by_text = defaultdict(list)
    for row in assignments:
        shards_by_text[row.said].append(row.shard)
    return shards_by_text


def copies(rng, hot=0):
    texts = [generate_text(rng, 5) for _ in range(300)]
    texts += [text for text in texts[:20] for _ in range(rng.randint(1, 4))] + [
        "hot"
    ] * hot
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_duplicate_texts_share_a_shard_regardless_of_row_order(spark, any_size):
    rows = copies(random.Random(4)) + make_edge_case_documents()
    assignments = assign_shards(
        make_corpus(spark, rows), 8, figures={"said": "text"}
    ).collect()
    assert_shards_balanced(assignments, rows, 8)
    assert all(
        len(set(shards)) == 1 for shards in group_shards_by_text(assignments).values()
    )
    reordered_df = assign_shards(
        make_corpus(spark, rows[::-1]).coalesce(1), 8, figures={"said": "text"}
    )
    assert set(reordered_df.collect()) == set(assignments)


def test_group_larger_than_a_shard_is_split(spark):
    rows = copies(random.Random(5), hot=180)
    assignments = assign_shards(
        make_corpus(spark, rows), 4, None, 2, {"said": "text"}
    ).collect()
    assert_shards_balanced(assignments, rows, 4)
    hot_text_shards = group_shards_by_text(assignments)["hot"]
    assert max(map(hot_text_shards.count, range(4))) > 0.8 * len(rows) / 4


def test_swapping_documents_between_full_shards_reduces_edge_cut(spark):
    rows = [(doc_id, f"page {doc_id}") for doc_id in range(240)]
    links = [
        pair for clique in batched(range(240), 6) for pair in combinations(clique, 2)
    ]
    edge_case_links = [(0, 0), (0, 1), (None, 3), (4, 777)]
    links_df = table(spark, links + edge_case_links, "doc_id bigint, other_id bigint")
    assignments = assign_shards(
        make_corpus(spark, rows), 4, links_df, max_rounds=4
    ).collect()
    assert_shards_balanced(assignments, rows, 4)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    random_edge_cut = 0.75 * len(links)
    assert (
        sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in links)
        < 0.35 * random_edge_cut
    )


def test_fewer_documents_than_shards(spark):
    assert assign_shards(make_corpus(spark, []), 8).count() == 0
    rows = [(1, "same"), (2, "same"), (3, None)]
    assert_shards_balanced(
        assign_shards(make_corpus(spark, rows), 8).collect(), rows, 8
    )
