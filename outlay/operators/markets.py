"""Sourcing clusters: suppliers within a category that are connected by shared items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.distributed.components import connected_components
from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import stage
from outlay.functions.formulas import money_sum, named_exprs
from outlay.operators.spend import SPEND


def find_sourcing_clusters(lines: DataFrame) -> DataFrame:
    """Return the cluster id (its minimum supplier id) and cluster size per category and supplier.

    Each supplier of an item gets an edge to the item's anchor, its minimum supplier id. This yields
    the same connected components as linking all pairs, with only one edge per supplier and item.
    """
    supplier_items = stage(
        lines.filter("category IS NOT NULL AND item IS NOT NULL")
        .groupBy("category", "item", "supplier_id")
        .agg(*named_exprs(spend=SPEND))
    )
    anchors = supplier_items.groupBy("category", "item").agg(
        *named_exprs(anchor="min(supplier_id)", sellers="count(*)")
    )
    with_anchors = Lookup.build(anchors, ["category", "item"], "sellers").attach(
        supplier_items, spread_by="supplier_id"
    )
    edges = with_anchors.select(
        "category", *named_exprs(node="supplier_id", other="anchor")
    )
    components = connected_components(edges, ["category"]).withColumnRenamed(
        "node", "supplier_id"
    )

    # Each item has exactly one anchor, so summing `anchored_items` gives a cluster's distinct item count.
    members = stage(
        with_anchors.groupBy("category", "supplier_id")
        .agg(
            *named_exprs(
                spend=money_sum("spend"),
                anchored_items="count_if(supplier_id = anchor)",
            )
        )
        .join(components, ["category", "supplier_id"], "left")
        .select("*", *named_exprs(market="coalesce(component, supplier_id)"))
    )
    agg_exprs = {
        "cluster_id": "min(supplier_id)",
        "cluster_suppliers": "count(*)",
        "cluster_items": "sum(anchored_items)",
        "cluster_spend": money_sum("spend"),
    }
    clusters = members.groupBy("category", "market").agg(*named_exprs(**agg_exprs))
    return (
        Lookup.build(clusters, ["category", "market"], "cluster_suppliers")
        .attach(members, spread_by="supplier_id")
        .select("category", "supplier_id", *agg_exprs)
    )
