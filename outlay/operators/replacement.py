"""Find alternative sources, and their cost impact, for items from suppliers marked for replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import stage
from outlay.functions.formulas import named_exprs, round_even
from outlay.operators.benchmarks import PEER_GROUP
from outlay.operators.risk import IS_RISKY
from outlay.operators.spend import SPEND

# Average prices are rounded to this many decimals so that identical list prices compare as equal.
PRICE_DIGITS = 4


def find_replacement_options(
    tiered_lines: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return the cheapest eligible alternative for each REPLACE supplier and peer group.

    An eligible supplier already sells the item in that tier and is neither high-risk nor marked
    REPLACE. If there is none, the item needs a new source first. Each group is aggregated to its
    best alternative before the join, which avoids a many-to-many join on popular items.
    """
    supplier_flags = recommendations.select(
        "supplier_id",
        *named_exprs(
            is_leaving="recommendation = 'REPLACE'",
            is_sound=f"NOT (is_leaving OR {IS_RISKY})",
        ),
    )
    supplier_prices = (
        tiered_lines.filter("item IS NOT NULL")
        .groupBy("supplier_id", *PEER_GROUP)
        .agg(*named_exprs(quantity="sum(quantity)", spend=SPEND))
        .select("*", *named_exprs(price=round_even("spend / quantity", PRICE_DIGITS)))
    )
    offers = stage(
        Lookup.build(supplier_flags, ["supplier_id"]).attach(
            supplier_prices, spread_by="item"
        )
    )
    best_alternatives = (
        offers.filter("is_sound")
        .groupBy(*PEER_GROUP)
        .agg(
            *named_exprs(
                alternatives="count(*)", cheapest="min(struct(price, supplier_id))"
            )
        )
        .select(
            *PEER_GROUP,
            "alternatives",
            *named_exprs(
                alternative_id="cheapest.supplier_id",
                alternative_price="cheapest.price",
            ),
        )
    )
    options = Lookup.build(best_alternatives, PEER_GROUP).attach(
        offers.filter("is_leaving"), "left", spread_by="supplier_id"
    )
    return options.select(
        *supplier_prices.columns,
        *named_exprs(alternatives="coalesce(alternatives, 0)"),
        "alternative_id",
        "alternative_price",
        *named_exprs(cost_change="(alternative_price - price) * quantity"),
    )
