"""Exact similarity search within crowds, to recover edges that deeper forest leaves may miss.

A crowd is a group of documents connected by dense regions of the LSH forest. Only edges between its
connected components can change the result, so only shingles found in multiple components matter.
Sets with enough overlap share one of their rarest shingles (prefix filtering; Xiao, Wang, Lin and
Yu, "Efficient Similarity Joins for Near Duplicate Detection"). Documents that only share a template
have no such shingle and are pruned. Rare shingles generate candidate pairs directly. Documents
whose rarest shingles are still frequent are compared in pairs of bounded-size blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import self_contained, stage
from outlay.functions.formulas import named_exprs
from outlay.llm.corpus import map_texts
from outlay.llm.shingles import Similarity

POSTING_LENGTH = 4096
MAX_RARE_DOC_FREQUENCY = 8
# Target shingles per block. A fixed overhead per document also bounds the document count.
BLOCK_SHINGLES = 500_000
SHINGLES_PER_DOCUMENT = 400
COLUMNS_AT_ONCE = 2048
# Bit flags for a block's `kind`. Two blocks that share a flag cannot produce a new edge.
IN_LARGEST_COMPONENT, ONLY_AS_LARGER_SET = 1, 2
NUM_BLOCK_GROUPS = 4


@self_contained
def crowd_candidates(
    members: DataFrame, texts: Lookup, similarity: Similarity
) -> DataFrame:
    """Return candidate pairs (`node`, `other`) with enough edges to merge all linked components.

    `members` has `node`, `crowd` and `component` columns. `texts` maps each node to its `text`.
    """
    mixed_crowds = Lookup.build(
        _find_cross_component_keys(members, "crowd"), ["crowd"], "holders"
    )
    if mixed_crowds.is_empty:
        return members.selectExpr("node", "node AS other").limit(0)

    members = stage(mixed_crowds.attach(members, spread_by="node"))
    shingle_sets = _build_shared_shingle_sets(
        texts.table.join(members, "node"), similarity
    )
    prefixes = _extract_prefix_shingles(shingle_sets, similarity)
    shared_shingles = _find_cross_component_keys(
        prefixes, "shingle", possible="bool_or(as_smaller)"
    ).filter("possible")
    shared_shingles = Lookup.build(shared_shingles, ["shingle"], "holders")
    matched_prefixes = shared_shingles.attach(prefixes, spread_by="node")
    pairs = _find_pairs_by_prefix(
        matched_prefixes.filter(f"holders <= {MAX_RARE_DOC_FREQUENCY}"), similarity
    )
    if shared_shingles.measured["hottest"] > MAX_RARE_DOC_FREQUENCY:
        frequent = matched_prefixes.filter(
            f"holders > {MAX_RARE_DOC_FREQUENCY}"
        ).groupBy("node")
        block_sets = stage(
            shingle_sets.join(
                frequent.agg(*named_exprs(as_smaller="bool_or(as_smaller)")), "node"
            )
        )
        pairs = pairs.union(_find_pairs_by_block(block_sets, similarity))
    return pairs


def _find_cross_component_keys(rows: DataFrame, key: str, **figures: str) -> DataFrame:
    """Return each `key` that occurs in multiple components, with its row count as `holders`."""
    spans_components = "min(component) < max(component)"
    key_stats = rows.groupBy(key).agg(
        *named_exprs(holders="count(*)", several=spans_components, **figures)
    )
    return key_stats.filter("several").drop("several")


@self_contained
def _build_shared_shingle_sets(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Collect cross-component `shingles`, rarest first, for members that have enough to match."""
    hashed = map_texts(
        members.repartition("node"),
        lambda text: (similarity.hashed_shingles(text),),
        "hashes array<long>",
    )
    postings = stage(
        hashed.select(
            "*",
            *named_exprs(member="struct(node, crowd, component, size(hashes) AS size)"),
        )
        .selectExpr("member", "holders", "explode(hashes) AS hash")
        .groupBy(
            *named_exprs(
                shingle="hash ^ xxhash64(member.crowd)",
                page=f"pmod(xxhash64(member.node), ceil(holders / {POSTING_LENGTH}))",
            )
        )
        .agg(*named_exprs(posting="collect_list(member)"))
    )
    shingle_stats = postings.groupBy("shingle").agg(
        *named_exprs(
            holders="sum(size(posting))",
            several="min(array_min(posting.component)) < max(array_max(posting.component))",
        )
    )
    return (
        Lookup.build(shingle_stats.filter("several"), ["shingle"], "holders")
        .attach(postings, spread_by="page")
        .selectExpr("holders", "shingle", "inline(posting)")
        .groupBy("node", "crowd", "component", "size")
        .agg(
            *named_exprs(
                shingles="sort_array(collect_list(struct(holders, shingle))).shingle"
            )
        )
        .filter(f"100L * size(shingles) >= {similarity.percent}L * size")
    )


def _extract_prefix_shingles(
    shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Explode each set's prefix shingles, with an upper bound on `overlap` from each position."""
    prefix_length = (
        f"size(shingles) - int(({similarity.percent}L * size + 99) DIV 100) + 1"
    )
    return shingle_sets.selectExpr(
        *("node", "component", "size", "size(shingles) AS contested"),
        f"posexplode(slice(shingles, 1, {prefix_length})) AS (place, shingle)",
    ).select(
        *("shingle", "node", "component", "size"),
        *named_exprs(
            overlap="contested - place",
            as_smaller=similarity.enough_formula("contested - place", "2L * size"),
        ),
    )


def _find_pairs_by_prefix(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    can_match = similarity.enough_formula(
        "least(a.overlap, b.overlap)", "bigint(a.size) + b.size"
    )
    join_condition = F.expr(
        f"a.shingle = b.shingle AND a.component < b.component AND {can_match}"
    )
    joined_df = prefixes.alias("a").join(prefixes.alias("b"), join_condition)
    return joined_df.selectExpr("a.node AS node", "b.node AS other").distinct()


def _find_pairs_by_block(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Partition each crowd into blocks by `kind` and compare all block pairs that could match."""
    largest_components = (
        shingle_sets.groupBy("crowd", "component")
        .count()
        .groupBy("crowd")
        .agg(
            *named_exprs(
                largest="max(struct(count, component)).component", members="sum(count)"
            )
        )
    )
    kind_expr = (
        f"IF(component = largest, {IN_LARGEST_COMPONENT}, 0)"
        f" + IF(as_smaller, 0, {ONLY_AS_LARGER_SET})"
    )
    shingle_sets = Lookup.build(largest_components, ["crowd"], "members").attach(
        shingle_sets, spread_by="node"
    )
    shingle_sets = shingle_sets.select(
        "crowd", "node", "component", "size", "shingles", *named_exprs(kind=kind_expr)
    )
    n_blocks_expr = (
        f"ceil(sum(size(shingles) + {SHINGLES_PER_DOCUMENT}) / {BLOCK_SHINGLES})"
    )
    block_counts = (
        shingle_sets.groupBy("crowd", "kind")
        .agg(*named_exprs(blocks=n_blocks_expr, members="count(*)"))
        .groupBy("crowd")
        .agg(
            *named_exprs(
                grid="map_from_entries(collect_list((kind, blocks)))",
                members="sum(members)",
            )
        )
    )

    def compare_blocks(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block_ids = rows["block"].to_numpy()
        left, right = (
            rows.filter(block_ids == block_id.as_py()) for block_id in group_key[1:]
        )
        edges = np.array(
            list(_find_spanning_edges(left, right, similarity)), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

    return (
        Lookup.build(block_counts, ["crowd"], "members")
        .attach(shingle_sets, spread_by="node")
        .selectExpr("*", "explode(grid) AS (other_kind, blocks)")
        .filter("(kind & other_kind) = 0")
        .select(
            *("crowd", "node", "component", "size", "shingles"),
            *named_exprs(
                block=f"pmod(xxhash64(node), grid[kind]) * {NUM_BLOCK_GROUPS} + kind",
                facing=f"explode(sequence(bigint(other_kind), blocks * {NUM_BLOCK_GROUPS} - 1, {NUM_BLOCK_GROUPS}))",
            ),
        )
        .select(
            "*",
            *named_exprs(low="least(block, facing)", high="greatest(block, facing)"),
        )
        .groupBy("crowd", "low", "high")
        .applyInArrow(compare_blocks, "node long, other long")
    )


def _find_spanning_edges(
    left: pa.Table, right: pa.Table, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield edges between two blocks, skipping any whose endpoints are already connected."""
    if not left.num_rows or not right.num_rows:
        return
    size_sums = np.add.outer(
        left["size"].to_numpy().astype(np.int64), right["size"].to_numpy()
    )
    is_match = similarity.enough(
        _count_overlaps(left["shingles"], right["shingles"]), size_sums
    )
    components = np.concatenate(
        [left["component"].to_numpy(), right["component"].to_numpy()]
    )
    left_nodes = left["node"].to_numpy()
    right_nodes = right["node"].to_numpy()
    for row in np.flatnonzero(is_match.any(axis=1)):
        neighbors = np.flatnonzero(
            is_match[row] & (components[len(left_nodes) :] != components[row])
        )
        to_merge, first_idx = np.unique(
            components[len(left_nodes) + neighbors], return_index=True
        )
        components[np.isin(components, to_merge)] = components[row]
        yield from (
            (left_nodes[row], other) for other in right_nodes[neighbors[first_idx]]
        )


def _count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle sets in `left` and `right`."""
    sides = [side.combine_chunks() for side in (left, right)]
    shared = np.intersect1d(*(side.flatten().to_numpy() for side in sides))
    coords = []
    for side in sides:
        shingles = side.flatten().to_numpy()
        rows = np.repeat(np.arange(len(side)), side.value_lengths().to_numpy())
        is_shared = np.isin(shingles, shared)
        columns = shared.searchsorted(shingles[is_shared])
        coords.append((rows[is_shared], *np.divmod(columns, COLUMNS_AT_ONCE)))

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in range(-(-len(shared) // COLUMNS_AT_ONCE)):
        width = min(COLUMNS_AT_ONCE, len(shared))
        matrices = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, (rows, chunk_ids, columns) in zip(matrices, coords):
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
