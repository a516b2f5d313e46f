"""Cluster near duplicates as connected components of the document similarity graph.

Documents with identical shingle sets collapse into one node. An LSH forest generates candidate
pairs, and every edge is verified on the full sets. Only candidates' texts are read a second time.
Verification runs in two passes: each node's best candidates first, then only pairs that could still
merge two components, so a large cluster costs a few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame

from outlay.distributed.components import connected_components
from outlay.distributed.concurrency import run_concurrently
from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import self_contained, stage, stage_with_metrics
from outlay.functions.formulas import named_exprs
from outlay.llm import lsh_forest
from outlay.llm.corpus import (
    PARTITION_ID_EXPR,
    TEXT_BATCH_SIZE,
    slice_batches,
    with_row_key,
)
from outlay.llm.crowds import crowd_candidates
from outlay.llm.lsh_forest import ForestConfig
from outlay.llm.shingles import Similarity

PAIR_COLUMNS = ["node", "other"]


@self_contained
def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each row of `docs`.

    `component_id` is the smallest id in the row's connected component. Exactly one row per
    component is `kept`: the one with that id. Edges have no false positives, and the false negative
    rate is at most `forest.miss_chance`: 5 in 100,000 at the default threshold, 1 in 10 ** 11 at
    90 percent.

    Null, empty and blank texts form singleton components. Texts are never truncated. Rows with null
    or duplicate ids are treated as ordinary documents; null ids sort last. Empty input gives an
    empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    doc_signatures = _with_nodes(with_row_key(docs), similarity, forest)
    nodes = doc_signatures.filter("node = row_no AND n_shingles > 0")
    entries = lsh_forest.shared_entries(nodes, forest)
    hub_pairs = lsh_forest.spokes(entries, forest)
    candidates = stage(
        _find_candidate_pairs(
            entries, hub_pairs, forest, forest.max_distance(similarity)
        )
    )
    best_pairs = stage(_select_best_candidates(candidates))
    # Dense regions need no second pass because the exact search in `crowd_candidates` covers them.
    sparse_pairs = candidates.filter("sparse").select(*PAIR_COLUMNS)
    texts = _build_text_lookup(
        docs,
        nodes,
        best_pairs.union(sparse_pairs).union(hub_pairs.select(*PAIR_COLUMNS)),
    )

    components, dense_clusters = run_concurrently(
        spark,
        lambda: _build_component_lookup(_verify_pairs(best_pairs, texts, similarity)),
        lambda: _build_component_lookup(hub_pairs),
    )
    dense_members = _with_component(
        dense_clusters.table.withColumnRenamed("component", "crowd"), components
    )
    dense_pairs = crowd_candidates(dense_members, texts, similarity)
    unresolved_pairs = _filter_cross_component_pairs(
        stage(_filter_cross_component_pairs(sparse_pairs, components)), dense_clusters
    )
    unverified_pairs = stage(
        _to_undirected_pairs(unresolved_pairs.union(dense_pairs)).join(
            best_pairs, PAIR_COLUMNS, "anti"
        )
    )
    new_edges, metrics = stage_with_metrics(
        _verify_pairs(unverified_pairs, texts, similarity), rows="count(*)"
    )
    if metrics["rows"]:
        components = _build_component_lookup(new_edges.union(components.table))
    return _build_dedup_verdicts(doc_signatures, nodes, components)


@self_contained
def _with_nodes(
    texts: DataFrame, similarity: Similarity, forest: ForestConfig
) -> DataFrame:
    """Compute signatures and assign `node` and `node_id` from the first row with equal shingles."""
    signatures = lsh_forest.compute_signatures(texts, similarity, forest)
    numbered_rows = stage(
        signatures.select("*", *named_exprs(row_no="monotonically_increasing_id()"))
    )
    duplicate_sets = (
        numbered_rows.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(
            *named_exprs(
                copies="count(*)", first="min(struct(row_key, row_no, doc_id))"
            )
        )
        .filter("copies > 1")
    )
    return (
        Lookup.build(duplicate_sets, ["set_digest"], "copies")
        .attach(numbered_rows, "left")
        .select(
            *numbered_rows.drop("set_digest").columns,
            *named_exprs(
                node="coalesce(first.row_no, row_no)",
                node_id="coalesce(first.doc_id, doc_id)",
            ),
        )
    )


def _find_candidate_pairs(
    entries: DataFrame, hub_pairs: DataFrame, forest: ForestConfig, max_distance: int
) -> DataFrame:
    """Return neighbour and hub pairs within `max_distance`. Only hubs have a nonzero `weight`."""
    neighbours = (
        lsh_forest.find_prefix_neighbours(entries, forest, max_distance)
        .groupBy(
            *named_exprs(node="greatest(node, other)", other="least(node, other)"),
            "distance",
        )
        .agg(*named_exprs(weight="0L", sparse="bool_or(sparse)"))
    )
    return neighbours.unionByName(
        hub_pairs.filter(f"distance <= {max_distance}"), allowMissingColumns=True
    )


def _build_text_lookup(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> Lookup:
    """Map each node in `pairs` to its `text`. Not broadcast, since each task needs only a few."""
    endpoints = pairs.selectExpr("explode(array(node, other)) AS node").distinct()
    node_lookup = Lookup.build(
        nodes.select("row_key", "node").join(endpoints, "node"), ["row_key"]
    )
    node_texts = node_lookup.sift(
        with_row_key(docs), spread_by=PARTITION_ID_EXPR
    ).select("node", "text")
    return replace(
        Lookup.build(node_texts.dropDuplicates(["node"]), ["node"]), may_broadcast=False
    )


def _to_undirected_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *named_exprs(node="greatest(node, other)", other="least(node, other)")
    ).distinct()


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Pair each node with its nearest and highest-weight candidates, breaking ties by `other`."""
    best_per_node = candidates.groupBy("node").agg(
        *named_exprs(
            nearest="min(struct(distance, other)).other",
            central="min(struct(-weight, other)).other",
        )
    )
    return _to_undirected_pairs(
        best_per_node.selectExpr("node", "explode(array(nearest, central)) AS other")
    )


def _verify_pairs(pairs: DataFrame, texts: Lookup, similarity: Similarity) -> DataFrame:
    """Return the `pairs` whose full shingle sets meet the similarity threshold."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT_BATCH_SIZE):
            is_similar = map(
                similarity.links, batch["text"].to_pylist(), batch["facing"].to_pylist()
            )
            yield batch.select(PAIR_COLUMNS).filter(list(is_similar))

    with_node_text = texts.attach(pairs, spread_by="other")
    swapped = with_node_text.selectExpr(
        "other AS node", "node AS other", "binary(text) AS facing"
    )
    with_both_texts = texts.attach(swapped, spread_by="other")
    return with_both_texts.selectExpr(
        *PAIR_COLUMNS, "binary(text) AS text", "facing"
    ).mapInArrow(verify_partition, "node long, other long")


def _build_component_lookup(edges: DataFrame) -> Lookup:
    return Lookup.build(connected_components(edges), ["node"])


def _with_component(
    df: DataFrame, components: Lookup, spread_by: str = "node"
) -> DataFrame:
    joined = components.attach(df, "left", spread_by=spread_by)
    return joined.select(
        *df.columns, *named_exprs(component="coalesce(component, node)")
    )


def _filter_cross_component_pairs(pairs: DataFrame, components: Lookup) -> DataFrame:
    with_node_component = _with_component(
        pairs.select(*PAIR_COLUMNS), components, "other"
    )
    swapped = with_node_component.selectExpr(
        "other AS node", "node AS other", "component AS facing"
    )
    return (
        _with_component(swapped, components, "other")
        .filter("component != facing")
        .select(*PAIR_COLUMNS)
    )


def _build_dedup_verdicts(
    doc_signatures: DataFrame, nodes: DataFrame, components: Lookup
) -> DataFrame:
    representatives = (
        nodes.join(components.join_side, "node")
        .groupBy("component")
        .agg(
            *named_exprs(first="min(struct(row_key, node, doc_id))", members="count(*)")
        )
    )
    representatives = Lookup.build(representatives, ["component"], "members").attach(
        components.table, spread_by="node"
    )
    return (
        Lookup.build(representatives.select("node", "first"), ["node"])
        .attach(doc_signatures, "left")
        .select(
            *("doc_id", "n_shingles"),
            *named_exprs(
                component_id="coalesce(first.doc_id, node_id)",
                kept="row_no = coalesce(first.node, node)",
            ),
            "row_key",
        )
    )
