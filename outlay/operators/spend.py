"""Spend analysis: totals, breakdowns, Pareto curves and concentration."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.ranking import with_rank
from outlay.functions.formulas import (
    EXACT_AMOUNT_LIMIT,
    cents,
    exact_sum,
    subtotal_to_double,
    money_sum,
    named_exprs,
    rolled_up,
    round_even,
    rounded_ratio,
    total,
)
from outlay.functions.summaries import cross_join_summaries

# Total spend over order lines, and over the exact `amount` subtotals of pre-aggregated rows.
SPEND = money_sum("line_spend")
CELL_SPEND = subtotal_to_double(rolled_up("amount"))
DAYS_PER_YEAR = 365.25
PARETO_SHARE = 0.80

# Maps each spend dimension to its ledger column.
DIMENSIONS = {
    "supplier": "supplier_id",
    "category": "category",
    "business_unit": "business_unit",
    "country": "supplier_country",
    "month": "order_month",
    "quarter": "order_quarter",
    "year": "order_year",
}
REPORTED_DIMENSIONS = ("category", "business_unit", "country", "month", "quarter")
REPORTED_KEYS = tuple(DIMENSIONS[name] for name in REPORTED_DIMENSIONS)
PARETO_DIMENSIONS = ("supplier", "category", "business_unit")
SLICES = ("year", "category", "business_unit")
# These columns have low cardinality, so their aggregate stays small regardless of ledger size.
CUBE_KEYS = (*REPORTED_KEYS, "contract_status", "payment_terms")


class LedgerStats(NamedTuple):
    """The ledger's total spend, duration in years and median order date in days since the epoch."""

    spend: float
    years: float | None
    median_day: float | None


def aggregate_spend(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate lines by `keys` into subtotals that can be rolled up to coarser breakdowns."""
    return lines.groupBy(*keys).agg(
        *named_exprs(
            amount=exact_sum("line_spend"),
            lines="count(*)",
            units="sum(quantity)",
            priced_units="sum(unit_price * quantity)",
        )
    )


def compute_ledger_stats(lines: DataFrame) -> LedgerStats:
    """Compute ledger statistics. The median uses daily counts, so the date range bounds its input."""
    daily_totals = aggregate_spend(
        lines.select("*", *named_exprs(day="unix_date(order_date)")), "day"
    )
    agg_exprs = named_exprs(
        spend=CELL_SPEND,
        years=f"(max(day) - min(day)) / {DAYS_PER_YEAR}D",
        median_day="percentile(day, 0.5D, lines)",
    )
    return LedgerStats(*daily_totals.agg(*agg_exprs).first())


def explode_dimensions(
    subtotals: DataFrame, dimensions: Sequence[str], *columns: str
) -> DataFrame:
    """Unpivot `dimensions`, keeping `columns`, so several breakdowns can be computed in one pass.

    Rows with a null member are dropped, except for month and quarter. Those keep undated rows so
    that their totals reconcile with the full ledger.
    """
    stack_args = ", ".join(
        f"'{name}', string({DIMENSIONS[name]})" for name in dimensions
    )
    return subtotals.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, member)", *columns
    ).filter("member IS NOT NULL OR dimension IN ('month', 'quarter')")


def spend_by_dimension(
    subtotals: DataFrame,
    dimensions: Sequence[str] = REPORTED_DIMENSIONS,
    *extra_keys: str,
) -> DataFrame:
    """Sum spend per member of each dimension, from `aggregate_spend` output with those columns."""
    members = explode_dimensions(subtotals, dimensions, "amount", *extra_keys)
    return members.groupBy("dimension", "member", *extra_keys).agg(
        *named_exprs(spend=CELL_SPEND)
    )


def spend_by_item(subtotals: DataFrame) -> DataFrame:
    """Aggregate spend by category and item, excluding rows where either is null."""
    categorized = subtotals.filter("category IS NOT NULL AND item IS NOT NULL")
    return categorized.groupBy("category", "item").agg(*named_exprs(spend=CELL_SPEND))


def spend_monthly_by_category(subtotals: DataFrame) -> DataFrame:
    """Aggregate spend by order month and category. Undated lines have a null month."""
    categorized = subtotals.filter("category IS NOT NULL")
    return categorized.groupBy("order_month", "category").agg(
        *named_exprs(spend=CELL_SPEND)
    )


def pareto(
    spend: DataFrame,
    partition_by: Sequence[str] = ("dimension",),
    entity_column: str = "member",
) -> DataFrame:
    """Rank each group's entities by `spend` and flag those needed to reach 80% of its total."""
    spend_cents = f"coalesce({cents('spend')}, {EXACT_AMOUNT_LIMIT}BD * 100)"
    ranked = with_rank(
        spend, [F.desc("spend"), entity_column], partition_by, amount=spend_cents
    )

    def build_share_expr(amount: str) -> str:
        return f"try_divide(double({amount}), double(grand_total))"

    prev_cum_share = build_share_expr(f"running_total - {spend_cents}")
    return ranked.select(
        *partition_by,
        entity_column,
        "spend",
        *named_exprs(
            share=build_share_expr(spend_cents),
            cum_share=build_share_expr("running_total"),
        ),
        "rank",
        *named_exprs(
            within_80pct=f"coalesce({prev_cum_share} < {PARETO_SHARE}D, false)"
        ),
    )


def compute_supplier_pareto_curves(lines: DataFrame) -> DataFrame:
    """Compute a supplier Pareto curve for each year, each category and each business unit."""
    subtotals = aggregate_spend(
        lines, *(DIMENSIONS[name] for name in SLICES), "supplier_id"
    )
    supplier_spend = spend_by_dimension(subtotals, SLICES, "supplier_id")
    return pareto(supplier_spend, ["dimension", "member"], "supplier_id")


def compute_spend_kpis(
    lines: DataFrame, cube: DataFrame, supplier_items: DataFrame
) -> DataFrame:
    """Return one row of spend KPIs: totals, exact distinct counts and averages.

    Only the order count reads `lines`. The rest comes from `cube`, pre-aggregated by `CUBE_KEYS`,
    and `supplier_items`, pre-aggregated by supplier and item.
    """
    totals = cube.agg(
        *named_exprs(
            total_spend=CELL_SPEND,
            po_line_count="coalesce(sum(lines), 0)",
            category_count="count(DISTINCT category)",
            business_unit_count="count(DISTINCT business_unit)",
            country_count="count(DISTINCT supplier_country)",
            total_quantity=total("units"),
            spend_weighted_avg_unit_price="try_divide(sum(priced_units), sum(units))",
        )
    )
    count_exprs = named_exprs(
        supplier_count="count(DISTINCT supplier_id)", item_count="count(DISTINCT item)"
    )
    order_count = lines.agg(*named_exprs(po_count="count(DISTINCT po_id)"))
    return cross_join_summaries(
        totals, supplier_items.agg(*count_exprs), order_count
    ).select(
        *(
            "total_spend",
            "po_count",
            "po_line_count",
            "supplier_count",
            "category_count",
        ),
        *("business_unit_count", "country_count", "item_count", "total_quantity"),
        *named_exprs(
            avg_po_value="try_divide(total_spend, po_count)",
            avg_line_value="try_divide(total_spend, po_line_count)",
        ),
        "spend_weighted_avg_unit_price",
    )


def compute_concentration_kpis(pareto_curve: DataFrame) -> DataFrame:
    """Return one row of supplier and category spend concentration KPIs from `pareto` output."""
    is_supplier = "dimension = 'supplier'"
    is_category = "dimension = 'category'"
    pareto_supplier_count = f"count_if({is_supplier} AND within_80pct)"
    return pareto_curve.agg(
        *named_exprs(
            suppliers_for_80pct_spend=pareto_supplier_count,
            suppliers_for_80pct_pct=rounded_ratio(
                f"100 * {pareto_supplier_count}", f"count_if({is_supplier})", 1
            ),
            categories_for_80pct_spend=f"count_if({is_category} AND within_80pct)",
            supplier_spend_hhi=round_even(total("share * share", is_supplier), 4),
            category_spend_hhi=round_even(total("share * share", is_category), 4),
            top10_supplier_spend_share=round_even(
                total("share", f"{is_supplier} AND rank <= 10"), 4
            ),
        )
    )
