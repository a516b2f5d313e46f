"""Estimate each supplier's price level, controlling for its item mix.

A median benchmark is biased towards a supplier that dominates its peer group. This module instead
models each observation's log price as a peer group level plus a supplier effect, fitted by least
squares with a unit L2 penalty on the effects. A group's optimal level is the mean of its log prices
minus their supplier effects, which leaves one linear equation per supplier:

    (1 + observations) * effect - sum of its groups' mean effects = sum of its centred log prices

The system is solved by conjugate gradients, preconditioned with `1 + observations`. All vectors
stay in Spark tables; each iteration runs three joins and two aggregations and collects only a few
scalars. Shuffle joins are used regardless of size, because a broadcast would send every iteration's
vectors through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.distributed.limits import get_max_group_rows
from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import release, stage, stage_with_metrics
from outlay.functions.formulas import named_exprs, total
from outlay.functions.literals import literal
from outlay.operators.benchmarks import PEER_GROUP

# The system is diagonally dominant with a margin of 1 in every row, so no effect's error exceeds
# the largest residual. This tolerance therefore bounds the error in the price factors.
TOLERANCE = 9e-4

_NODE_ID_EXPR = "monotonically_increasing_id()"


def estimate_supplier_price_effects(
    premiums: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate each supplier's `price_factor` relative to its peers from `item_premiums`."""
    state, groups_by_supplier, suppliers_by_group = _build_linear_system(premiums)
    beta = diagonal_energy = 0.0
    while state.measured["largest_residual"] > tolerance:
        residual_norm = state.measured["residual_norm"]
        direction = f"(residual / (1 + observations) + {literal(beta)} * direction)"
        group_means, metrics = stage_with_metrics(
            _send_to_neighbours(state.table, direction, groups_by_supplier)
            .groupBy("node")
            .agg(*named_exprs(group_mean="avg(value)", observations="count(*)")),
            energy=total("observations * group_mean * group_mean"),
        )

        # The residual is orthogonal to the previous direction, so this sum needs no extra pass.
        diagonal_energy = residual_norm + beta**2 * diagonal_energy
        step_size = literal(residual_norm / (diagonal_energy - metrics["energy"]))
        messages = _send_to_neighbours(group_means, "group_mean", suppliers_by_group)
        message_sums = messages.groupBy("node").agg(*named_exprs(pull="sum(value)"))
        previous_state = state
        state = _build_solver_state(
            state.table.join(message_sums.hint("merge"), "node").select(
                *("supplier_id", "node", "observations"),
                *named_exprs(
                    effect=f"effect + {step_size} * {direction}",
                    residual=f"residual - {step_size} * ((1 + observations) * {direction} - pull)",
                    direction=direction,
                ),
            )
        )
        release(previous_state.table, group_means)
        beta = state.measured["residual_norm"] / residual_norm
    release(groups_by_supplier, suppliers_by_group)
    return state.table.select(
        "supplier_id", "observations", *named_exprs(price_factor="exp(effect)")
    )


def _build_linear_system(premiums: DataFrame) -> tuple[Lookup, DataFrame, DataFrame]:
    """Return the initial solver state (zero effects) and the supplier and group adjacency lists.

    Suppliers and groups get numeric `node` IDs so that iterations do not shuffle item strings.
    """
    log_prices = stage(
        premiums.filter("supplier_id IS NOT NULL").select(
            "supplier_id", *PEER_GROUP, *named_exprs(log_price="ln(supplier_price)")
        )
    )
    groups = Lookup.build(
        log_prices.groupBy(*PEER_GROUP)
        .agg(*named_exprs(group_mean="avg(log_price)", members="count(*)"))
        .select("*", *named_exprs(group_node=_NODE_ID_EXPR)),
        PEER_GROUP,
        "members",
    )
    centred_prices = stage(
        groups.attach(log_prices, spread_by="supplier_id").select(
            "supplier_id",
            "group_node",
            "members",
            *named_exprs(deviation="log_price - group_mean"),
        )
    )
    state = _build_solver_state(
        centred_prices.groupBy("supplier_id")
        .agg(*named_exprs(observations="count(*)", residual="sum(deviation)"))
        .select("*", *named_exprs(node=_NODE_ID_EXPR, effect="0D", direction="0D"))
    )
    edges = stage(
        state.attach(
            centred_prices, columns=["node", "observations"], spread_by="group_node"
        ).select("node", "observations", "group_node", "members")
    )
    groups_by_supplier = _build_adjacency_lists(
        edges, "node", "observations", "group_node"
    )
    suppliers_by_group = _build_adjacency_lists(edges, "group_node", "members", "node")
    release(log_prices, groups.table, centred_prices, edges)
    return state, groups_by_supplier, suppliers_by_group


def _build_solver_state(suppliers: DataFrame) -> Lookup:
    return Lookup.build(
        suppliers,
        ["supplier_id"],
        "observations",
        largest_residual="coalesce(max(abs(residual)), 0D)",
        residual_norm=total("residual * residual / (1 + observations)"),
    )


def _chunk_count_expr(df: DataFrame, degree_col: str) -> str:
    """Return a SQL expression for the number of chunks in a node's adjacency list."""
    return f"ceil({degree_col} / {get_max_group_rows(df.sparkSession)})"


def _build_adjacency_lists(
    edges: DataFrame, src_col: str, degree_col: str, dst_col: str
) -> DataFrame:
    """Collect each source node's neighbours into `others`, in chunks small enough for one task."""
    chunk_expr = f"pmod(xxhash64({dst_col}), {_chunk_count_expr(edges, degree_col)})"
    chunked_edges = edges.select(
        *named_exprs(other=dst_col, part=chunk_expr, node=src_col)
    )
    return stage(
        chunked_edges.groupBy("node", "part").agg(
            *named_exprs(others="collect_list(other)")
        )
    )


def _send_to_neighbours(
    nodes: DataFrame, value_expr: str, adjacency_lists: DataFrame
) -> DataFrame:
    """Emit each node's `value_expr` once per edge, keyed by the destination `node`."""
    chunk_expr = (
        f"explode(sequence(0L, {_chunk_count_expr(nodes, 'observations')} - 1))"
    )
    messages = nodes.select("node", *named_exprs(value=value_expr, part=chunk_expr))
    joined_df = adjacency_lists.join(messages.hint("merge"), ["node", "part"])
    return joined_df.select("value", *named_exprs(node="explode(others)"))
