"""Decompose year-over-year changes in category spend into price, volume and item mix effects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.distributed.staging import stage
from outlay.functions.formulas import money_sum, named_exprs, total
from outlay.functions.summaries import with_summary
from outlay.operators.spend import SPEND


def compute_spend_bridge(lines: DataFrame) -> DataFrame:
    """Split the change from `prior_spend` to `spend` into five effects per category and year.

    Items bought in both years are revalued at their prior-year average price. The volume effect is
    revalued spend minus prior spend, and the remainder is the price effect. `price_index` compares
    actual with revalued spend for these items. A year is included only if the ledger has
    categorised orders in both that year and the previous one.
    """
    yearly_spend = stage(
        lines.filter("category IS NOT NULL AND order_year IS NOT NULL")
        .groupBy("category", "item", "order_year")
        .agg(*named_exprs(spend=SPEND, quantity="sum(quantity)"))
    )
    prior_year_spend = yearly_spend.select(
        "category",
        "item",
        *named_exprs(
            order_year="order_year + 1",
            prior_spend="spend",
            prior_price="spend / quantity",
        ),
    )
    revalued_spend = "prior_price * quantity"
    like_for_like_spend = money_sum("spend", "prior_spend IS NOT NULL")
    spend_change = "coalesce(spend, 0D) - coalesce(prior_spend, 0D)"
    bridge = (
        yearly_spend.join(prior_year_spend, ["category", "item", "order_year"], "full")
        .groupBy("category", "order_year")
        .agg(
            *named_exprs(
                prior_spend=money_sum("prior_spend"),
                price_effect=total(f"spend - {revalued_spend}"),
                volume_effect=total(f"{revalued_spend} - prior_spend"),
                new_items_effect=money_sum(
                    spend_change, "item IS NOT NULL AND prior_spend IS NULL"
                ),
                dropped_items_effect=money_sum(
                    spend_change, "item IS NOT NULL AND spend IS NULL"
                ),
                no_item_effect=money_sum(spend_change, "item IS NULL"),
                spend=money_sum("spend"),
                price_index=f"try_divide(100 * {like_for_like_spend}, sum({revalued_spend}))",
            )
        )
    )
    order_years = yearly_spend.agg(*named_exprs(years="collect_set(order_year)"))
    has_both_years = (
        "array_contains(years, order_year) AND array_contains(years, order_year - 1)"
    )
    return with_summary(bridge, order_years).filter(has_both_years).drop("years")
