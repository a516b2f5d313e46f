"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Documents are initially assigned round-robin. In each round, linked documents propose a move to the
shard with most of their neighbours, and quotas limit the moves so that no shard exceeds capacity.
Unlinked documents skip propagation and fill the remaining slots. Uses only DataFrame functions.
Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs".
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.lookup import Lookup
from outlay.distributed.ranking import with_rank
from outlay.distributed.staging import (
    release,
    self_contained,
    stage,
    stage_with_metrics,
)
from outlay.functions.formulas import named_exprs
from outlay.llm.corpus import with_row_key

MAX_ROUNDS = 12


@dataclass(frozen=True)
class _ShardCapacity:
    """Per-shard capacity for `rows` documents in `shards` shards; sizes differ by at most one."""

    rows: int
    shards: int

    def of(self, shard: int) -> int:
        return self.rows // self.shards + (shard < self.rows % self.shards)

    def formula(self, shard: str) -> str:
        return (
            f"({self.rows // self.shards}L + int({shard} < {self.rows % self.shards}))"
        )


@self_contained
def assign_shards(
    docs: DataFrame,
    shards: int,
    links: DataFrame | None = None,
    max_rounds: int = MAX_ROUNDS,
    figures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `shard` and `slot` per row; shard sizes differ by at most one.

    `links` pairs a `doc_id` with an `other_id`. By default each duplicate text is linked to its
    first occurrence. `figures` maps extra output columns to SQL expressions over `text`, computed
    in the same scan. Slots are contiguous from 0. The result is independent of row order and
    partitioning.

    Groups larger than a shard are split. Texts are compared in full, regardless of length, and
    null text is treated as empty. Rows with null or duplicate ids each get a slot. A link resolves
    to the first row with its id and is ignored if there is none. Empty input returns an empty
    result. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    figures = figures or {}
    hashed_docs, metrics = stage_with_metrics(
        with_row_key(docs).select(
            "doc_id",
            "row_key",
            *named_exprs(
                digest="unhex(md5(text))", row_no="monotonically_increasing_id()"
            ),
            F.struct("doc_id", *named_exprs(**figures)).alias("figures"),
        ),
        rows="count(*)",
    )
    nodes = stage(
        with_rank(hashed_docs, ["digest", "row_key", "row_no"]).withColumnRenamed(
            "rank", "node"
        )
    )
    pairs = (
        _build_duplicate_edges(nodes)
        if links is None
        else _map_links_to_nodes(links, nodes)
    )
    edges = stage(
        pairs.filter("node != other")
        .selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .distinct()
    )
    capacity = _ShardCapacity(metrics["rows"], shards)
    placement = _propagate_labels(edges, capacity, max_rounds)
    assigned = _assign_shard_slots(
        nodes.select("node", "row_key", "figures"), placement, capacity
    )
    return assigned.select("figures.*", "row_key", "shard", "slot")


def _build_duplicate_edges(nodes: DataFrame) -> DataFrame:
    groups = nodes.groupBy("digest").agg(
        *named_exprs(other="min(node)", copies="count(*)")
    )
    canonical_lookup = Lookup.build(groups.filter("copies > 1"), ["digest"], "copies")
    return canonical_lookup.attach(nodes, spread_by="node").select("node", "other")


def _map_links_to_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    node_lookup = Lookup.build(
        nodes.groupBy("doc_id").agg(*named_exprs(node="min(node)")), ["doc_id"]
    )
    with_source_node = node_lookup.attach(
        links.select("doc_id", "other_id"), spread_by="other_id"
    )
    swapped = with_source_node.selectExpr("other_id AS doc_id", "node AS other")
    return node_lookup.attach(swapped, spread_by="other").select("node", "other")


def _propagate_labels(
    edges: DataFrame, capacity: _ShardCapacity, max_rounds: int
) -> Lookup:
    """Return the `shard` of each linked `node` from the round with the smallest edge cut."""
    placement = best = Lookup.build(
        _assign_initial_shards(edges, capacity), ["node"], "degree"
    )
    best_cut, stalled_rounds = None, 0
    for round_index in range(max_rounds + 1):
        proposals, metrics = stage_with_metrics(
            _propose_moves(edges, placement), cut="coalesce(sum(degree - at_home), 0)"
        )
        stalled_rounds += 1
        if best_cut is None or metrics["cut"] < best_cut:
            best = placement
            best_cut = metrics["cut"]
            stalled_rounds = 0
        # It takes two rounds for every node to have been eligible to move.
        if not best_cut or stalled_rounds == 2 or round_index == max_rounds:
            break
        eligible_expr = f"coalesce(parity, pmod(xxhash64(node, {round_index // 2}), 2)) = {round_index % 2}"
        moves = _select_moves_within_quota(
            proposals.filter(f"gain > 0 AND {eligible_expr}"), placement.table, capacity
        )
        updated = placement.table.join(moves, "node", "left").select(
            "node", "degree", "parity", *named_exprs(shard="coalesce(target, shard)")
        )
        previous = placement
        placement = Lookup.build(updated, ["node"], "degree")
        release(proposals, moves, *([] if previous is best else [previous.table]))
    return best


def _assign_initial_shards(edges: DataFrame, capacity: _ShardCapacity) -> DataFrame:
    """Return the initial `shard`, `degree` and round `parity` of each linked node.

    Neighbours that move in the same round may just swap shards. Nodes with a higher id than all
    their neighbours are never adjacent and move in even rounds; nodes with a lower id than all
    their neighbours move in odd rounds. The rest get a null parity and are scheduled by hash.
    """
    return edges.groupBy("node").agg(
        *named_exprs(
            degree="count(*)",
            parity="CASE WHEN node > max(other) THEN 0 WHEN node < min(other) THEN 1 END",
            shard=f"int((node - 1) % {capacity.shards})",
        )
    )


def _propose_moves(edges: DataFrame, placement: Lookup) -> DataFrame:
    """Find the `target` shard with most of each node's neighbours, and the `gain` of moving there."""
    votes = (
        placement.attach(edges, columns=["shard"], spread_by="other")
        .groupBy(*named_exprs(voter="other", target="shard"))
        .agg(*named_exprs(votes="count(*)", anchor="min(node)"))
        .withColumnRenamed("voter", "node")
    )
    return (
        votes.join(placement.join_side, "node")
        .groupBy("node", "shard", "degree", "parity")
        .agg(
            *named_exprs(
                at_home="sum(IF(target = shard, votes, 0))",
                best="max(struct(votes, -anchor, anchor, target))",
            )
        )
        .select(
            "*", "best.anchor", "best.target", *named_exprs(gain="best.votes - at_home")
        )
        .drop("best")
    )


@self_contained
def _select_moves_within_quota(
    wishes: DataFrame, placement: DataFrame, capacity: _ShardCapacity
) -> DataFrame:
    """Return the `node` and `target` of the highest-gain proposed moves that fit their quota.

    Each pair of shards swaps as many nodes as can be matched in both directions. Further moves are
    accepted while the target has spare capacity. Moves towards the same neighbour are ranked
    consecutively so that groups move together.
    """
    shard_pair_keys = ["shard", "target"]
    demand = wishes.groupBy(*shard_pair_keys).agg(*named_exprs(wanted="count(*)"))
    reverse_demand = demand.selectExpr(
        "target AS shard", "shard AS target", "wanted AS returning"
    )
    shard_sizes = placement.groupBy(*named_exprs(target="shard")).agg(
        *named_exprs(load="count(*)")
    )
    reserved_expr = (
        "sum(unmatched) OVER (PARTITION BY target ORDER BY shard) - unmatched"
    )
    quotas = (
        demand.join(reverse_demand, shard_pair_keys, "left")
        .join(shard_sizes, "target")
        .select(
            "*", *named_exprs(unmatched="greatest(wanted - coalesce(returning, 0), 0)")
        )
        .select(
            "*",
            *named_exprs(
                room=f"greatest({capacity.formula('target')} - load - ({reserved_expr}), 0)"
            ),
        )
        .select(
            *shard_pair_keys,
            "wanted",
            *named_exprs(quota="wanted - unmatched + least(unmatched, room)"),
        )
    )
    quotas = Lookup.build(
        quotas, shard_pair_keys, "wanted", refused="coalesce(sum(wanted - quota), 0)"
    )
    if quotas.measured["refused"]:
        ranked = with_rank(wishes, [F.desc("gain"), "anchor", "node"], shard_pair_keys)
        wishes = quotas.attach(ranked, spread_by="node").filter("rank <= quota")
    return wishes.select("node", "target")


def _assign_shard_slots(
    nodes: DataFrame, placement: Lookup, capacity: _ShardCapacity
) -> DataFrame:
    """Add `shard` and `slot` to `nodes`. Linked nodes come first; unlinked nodes fill the rest."""
    shard_sizes = dict(placement.table.groupBy("shard").count().collect())
    free_slots = [
        capacity.of(shard) - shard_sizes.get(shard, 0)
        for shard in range(capacity.shards)
    ]
    rank_bounds = [0, *accumulate(free_slots)]

    def build_slot_expr(low: int, high: int) -> str:
        """Build a SQL binary search that maps `rank` to a free slot in shards [`low`, `high`)."""
        if high - low == 1:
            offset = shard_sizes.get(low, 0) - rank_bounds[low] - 1
            return f"named_struct('shard', {low}, 'slot', rank + {offset}L)"
        middle = (low + high) // 2
        return f"IF(rank <= {rank_bounds[middle]}L, {build_slot_expr(low, middle)}, {build_slot_expr(middle, high)})"

    linked = nodes.join(placement.join_side.select("node", "shard"), "node")
    unlinked = nodes.join(placement.join_side, "node", "anti")
    linked_slots = with_rank(linked, ["node"], ["shard"]).select(
        *nodes.columns, "shard", *named_exprs(slot="rank - 1")
    )
    unlinked_slots = with_rank(unlinked, ["node"]).select(
        "*", *named_exprs(seat=build_slot_expr(0, capacity.shards))
    )
    return linked_slots.union(unlinked_slots.select(*nodes.columns, "seat.*"))
