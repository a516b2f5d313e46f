"""Connected components by iterative graph contraction.

Each iteration maps every node to the minimum of itself and its neighbours in a pseudo-random order.
This shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of
steps (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions").
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import release, stage_with_metrics
from outlay.functions.formulas import named_exprs

# Reusing a seed for a few iterations lets a hub's whole neighbourhood contract to its minimum node.
STEPS_PER_SEED = 4


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return a `component` label for each non-isolated `node`, given (`node`, `other`) edges.

    Each `group_cols` group is a separate graph. The label is one of the component's nodes.
    """
    keys = [*group_cols, "node"]
    mappings: list[Lookup] = []
    edges, edge_count = _deduplicate_edges(edges, group_cols)
    while edge_count:
        mappings.append(
            _build_contraction_map(
                edges, group_cols, seed=len(mappings) // STEPS_PER_SEED
            )
        )
        previous_edges = edges
        edges, edge_count = _deduplicate_edges(
            _relabel_edges(edges, mappings[-1]), group_cols
        )
        release(previous_edges)

    # Propagate labels from the most contracted graph back to the original.
    labels = (
        mappings.pop()
        if mappings
        else _build_contraction_map(edges, group_cols, seed=0)
    )
    release(edges)
    for mapping in reversed(mappings):
        mapped_df = mapping.table.select(
            *group_cols, *named_exprs(origin="node", node="component")
        )
        labels_df = labels.attach(
            mapped_df, "left", columns=["component"], spread_by="origin"
        ).select(
            *group_cols,
            *named_exprs(node="origin", component="coalesce(component, node)"),
        )
        previous_labels = labels
        labels = Lookup.build(labels_df, keys)
        release(previous_labels.table, mapping.table)
    return labels.table.select(*keys, "component")


def _deduplicate_edges(
    edges: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return distinct undirected edges, hashed for salting, and their count. Drop self-loops."""
    distinct_edges = (
        edges.filter("node != other")
        .select(
            *group_cols,
            *named_exprs(node="least(node, other)", other="greatest(node, other)"),
        )
        .distinct()
        .select("*", *named_exprs(link="xxhash64(node, other)"))
    )
    staged_df, metrics = stage_with_metrics(distinct_edges, rows="count(*)")
    return staged_df, metrics["rows"]


def _relabel_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    """Replace both endpoints with their component. Each pass relabels one and swaps the two."""
    for _ in range(2):
        joined_df = mapping.attach(edges, columns=["component"], spread_by="link").drop(
            "node"
        )
        edges = joined_df.withColumnRenamed("other", "node").withColumnRenamed(
            "component", "other"
        )
    return edges


def _build_contraction_map(
    edges: DataFrame, group_cols: Sequence[str], seed: int
) -> Lookup:
    """Map each node to the `component` it merges into in one iteration.

    Seed 0 uses the natural node order, which suits edges that point to a group's smallest node.
    """

    def sort_key_expr(node: str) -> str:
        hash_expr = f"xxhash64({seed}, {node})" if seed else "0"
        return f"named_struct('draw', {hash_expr}, 'name', {node})"

    min_node_expr = (
        f"least({sort_key_expr('node')}, min({sort_key_expr('other')})).name"
    )
    mapping_df = (
        edges.selectExpr(
            *group_cols, "stack(2, node, other, other, node) AS (node, other)"
        )
        .groupBy(*group_cols, "node")
        .agg(*named_exprs(component=min_node_expr, degree="count(*)"))
    )
    return Lookup.build(mapping_df, [*group_cols, "node"], "degree")
