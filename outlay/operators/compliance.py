"""Contract compliance metrics and the price premium paid on off-contract (maverick) spend."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.functions.formulas import (
    subtotal_to_double,
    money_sum,
    named_exprs,
    rolled_up,
    round_even,
    rounded_ratio,
    total,
)
from outlay.functions.summaries import cross_join_summaries
from outlay.operators.benchmarks import PEER_GROUP, line_id
from outlay.operators.spend import CELL_SPEND, SPEND, explode_dimensions
from outlay.settings import ComplianceRules
from outlay.sources.schema import IS_OFF_CONTRACT, IS_ON_CONTRACT

DIMENSION_KEYS = ("category", "business_unit", "contract_status")
IS_MAVERICK = f"({IS_OFF_CONTRACT} AND on_contract_ref_price IS NOT NULL)"
MAVERICK_PREMIUM = "greatest((unit_price - on_contract_ref_price) * quantity, 0D)"


def compute_on_contract_reference(peer_groups: Lookup) -> DataFrame:
    """Return the on-contract and overall median prices of peer groups with an on-contract price."""
    contracted = peer_groups.table.filter("on_contract_ref_price IS NOT NULL")
    return contracted.select(*PEER_GROUP, "on_contract_ref_price", "reference_price")


def maverick_lines(priced_lines: DataFrame) -> DataFrame:
    """Return off-contract lines whose peer group has an on-contract price, with the premium paid."""
    return priced_lines.filter(IS_MAVERICK).select(
        *line_id(priced_lines),
        "supplier_id",
        *PEER_GROUP,
        "category",
        "business_unit",
        "quantity",
        "unit_price",
        "line_spend",
        "on_contract_ref_price",
        *named_exprs(maverick_premium_value=MAVERICK_PREMIUM),
    )


def compute_maverick_exposure(maverick_purchases: DataFrame) -> DataFrame:
    """Aggregate the spend and premium of `maverick_lines` by supplier and category."""
    return maverick_purchases.groupBy("supplier_id", "category").agg(
        *named_exprs(redirectable_spend=SPEND, premium="sum(maverick_premium_value)")
    )


def supplier_compliance(profiles: DataFrame, exposure: DataFrame) -> DataFrame:
    """Return each supplier's on-contract spend, off-contract spend and off-contract premium."""
    premiums = exposure.groupBy("supplier_id").agg(*named_exprs(premium="sum(premium)"))
    totals = profiles.withColumnRenamed("spend", "total_spend")
    return _build_compliance_table(
        totals.join(premiums, "supplier_id", "left"),
        ["supplier_id", "supplier_name"],
        "coalesce(premium, 0D)",
    )


def compliance_by_dimension(rollup: DataFrame, exposure: DataFrame) -> DataFrame:
    """Return on- and off-contract spend per category and business unit, with premiums for categories only.

    `rollup` must be an aggregate of the lines grouped by at least `DIMENSION_KEYS`.
    """
    totals = (
        explode_dimensions(
            rollup, ["category", "business_unit"], "amount", "lines", "contract_status"
        )
        .groupBy("dimension", "member")
        .agg(
            *named_exprs(
                total_spend=CELL_SPEND,
                on_contract_spend=subtotal_to_double(
                    rolled_up("amount", IS_ON_CONTRACT)
                ),
                lines="sum(lines)",
                off_contract_lines=f"sum(IF({IS_OFF_CONTRACT}, lines, 0))",
            )
        )
    )
    premiums = exposure.groupBy(*named_exprs(member="category")).agg(
        *named_exprs(premium="sum(premium)")
    )
    return _build_compliance_table(
        totals.join(premiums, "member", "left"),
        ["dimension", "member"],
        "IF(dimension = 'category', coalesce(premium, 0D), NULL)",
    )


def _build_compliance_table(
    totals: DataFrame, keys: list[str], premium_expr: str
) -> DataFrame:
    return totals.select(
        *keys,
        "total_spend",
        "on_contract_spend",
        "lines",
        "off_contract_lines",
        *named_exprs(
            off_contract_spend=round_even("total_spend - on_contract_spend", 2),
            compliance_rate="try_divide(on_contract_spend, total_spend)",
            addressable_premium=premium_expr,
        ),
    )


def compliance_kpis(
    rollup: DataFrame, suppliers: DataFrame, exposure: DataFrame, rules: ComplianceRules
) -> DataFrame:
    """Return a single-row summary of contract coverage and the gap to its target.

    `rollup` is grouped by contract status, and `suppliers` is the output of `supplier_compliance`.
    """
    total_spend = CELL_SPEND
    on_contract_spend = subtotal_to_double(rolled_up("amount", IS_ON_CONTRACT))
    return cross_join_summaries(
        rollup.agg(
            *named_exprs(
                total_spend=total_spend,
                on_contract_spend=on_contract_spend,
                off_contract_spend=subtotal_to_double(
                    rolled_up("amount", IS_OFF_CONTRACT)
                ),
                compliance_rate_spend=rounded_ratio(on_contract_spend, total_spend, 4),
                compliance_rate_count=rounded_ratio(
                    f"sum(IF({IS_ON_CONTRACT}, lines, 0))", "sum(lines)", 4
                ),
                compliance_target=f"{rules.target_rate}D",
                gap_to_target_spend=f"greatest({rules.target_rate}D * {total_spend} - {on_contract_spend}, 0D)",
            )
        ),
        exposure.agg(
            *named_exprs(
                redirectable_off_contract_spend=money_sum("redirectable_spend"),
                addressable_maverick_premium=total("premium"),
            )
        ),
        suppliers.agg(
            *named_exprs(
                n_suppliers_below_50pct_compliance="count_if(compliance_rate < 0.5D)"
            )
        ),
    )
