"""Supplier concentration and single-source dependency by category and item."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.functions.formulas import subtotal_to_double, named_exprs, rolled_up
from outlay.operators.spend import CELL_SPEND
from outlay.settings import RiskRules


def _to_cents(subtotal: str) -> str:
    """Return SQL converting `subtotal` to cents.

    Dividing whole numbers keeps a share that is exactly at a threshold from rounding below it.
    """
    return f"(double({subtotal}.cents) + 100 * {subtotal}.excess)"


def category_markets(activity: DataFrame) -> Lookup:
    """Build a lookup of spend in cents, supplier count and concentration metrics by category."""
    spend_cents = _to_cents("amount")
    markets = (
        activity.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            *named_exprs(
                category_cents=_to_cents(rolled_up("amount")),
                supplier_hhi=f"try_divide(sum({spend_cents} * {spend_cents}), category_cents * category_cents)",
                n_suppliers="count(*)",
                top_supplier_share=f"try_divide(max({spend_cents}), category_cents)",
            )
        )
    )
    return Lookup.build(markets, ["category"], "n_suppliers")


def category_concentration(markets: Lookup, rules: RiskRules) -> DataFrame:
    """Flag categories whose Herfindahl index (HHI) or top supplier share reaches its threshold."""
    is_concentrated = (
        f"supplier_hhi >= {rules.single_source_hhi}D"
        f" OR top_supplier_share >= {rules.single_source_share}D"
    )
    return markets.table.drop("category_cents").select(
        "*", *named_exprs(single_source_flag=f"coalesce({is_concentrated}, false)")
    )


def category_shares(activity: DataFrame, markets: Lookup) -> DataFrame:
    """Return each supplier's largest share of any category and its top category by spend."""
    spend_cents = _to_cents("amount")
    sort_key = f"IF(category IS NOT NULL, struct(-{spend_cents}, category), NULL)"
    return (
        markets.attach(activity, "left", spread_by="supplier_id")
        .groupBy("supplier_id")
        .agg(
            *named_exprs(
                max_category_share=f"coalesce(max(try_divide({spend_cents}, category_cents)), 0D)",
                primary_category=f"min_by(category, {sort_key})",
                primary_cat_n_suppliers=f"min_by(n_suppliers, {sort_key})",
            )
        )
    )


def summarize_item_sourcing(supplier_items: DataFrame) -> DataFrame:
    """Return each item's supplier count and the supplier name with the highest spend.

    `supplier_items` holds supplier metrics by item. Each row is grouped once by supplier ID and
    once by name, so both results come from one pass without a join on long item descriptions.
    """
    stack_expr = (
        "stack(2, false, supplier_id, true, supplier_name) AS (is_name, seller)"
    )
    category_sort_key = "IF(category IS NOT NULL, struct(first_row_no, category), NULL)"
    supplier_sort_key = (
        f"IF(is_name, struct(-{subtotal_to_double('amount')}, seller), NULL)"
    )
    return (
        supplier_items.filter("item IS NOT NULL")
        .selectExpr("item", "category", "first_row_no", "amount", stack_expr)
        .groupBy("item", "is_name", "seller")
        .agg(
            *named_exprs(
                amount=rolled_up("amount", "is_name"),
                booking=f"min({category_sort_key})",
            )
        )
        .groupBy("item")
        .agg(
            *named_exprs(
                n_suppliers="count_if(NOT is_name)",
                spend=CELL_SPEND,
                category="min(booking).category",
                single_source_flag="n_suppliers = 1",
                dual_source_flag="n_suppliers = 2",
                top_supplier=f"min_by(seller, {supplier_sort_key})",
            )
        )
    )
