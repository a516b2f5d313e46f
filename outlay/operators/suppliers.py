"""Supplier performance metrics, computed in a single pass over the ledger.

`aggregate_supplier_activity` produces only additive metrics (sums and counts), so the supplier,
category and compliance tables can all be rolled up from it without rescanning the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.functions.formulas import (
    exact_sum,
    subtotal_to_double,
    named_exprs,
    rolled_up,
    total,
)
from outlay.sources.schema import IS_ON_CONTRACT

_AMOUNT_AGGS = {
    "amount": exact_sum("line_spend"),
    "on_contract_amount": exact_sum("line_spend", IS_ON_CONTRACT),
}
_ACTIVITY_AGGS = {
    "lines": "count(*)",
    "on_time_lines": "count_if(on_time)",
    "defect_lines": "count_if(is_defect)",
    "on_contract_lines": f"count_if({IS_ON_CONTRACT})",
    "delays": "count(delay_days)",
    "delay_sum": total("double(delay_days)"),
    "delay_squares": total("double(delay_days) * delay_days"),
    "overdue_lines": "count_if(delay_days > 0)",
    "overdue_days": total("double(delay_days)", "delay_days > 0"),
    "lead_times": "count(lead_time_days)",
    "lead_time_sum": total("double(lead_time_days)"),
}
_ROLLUP_AGGS = {
    "supplier_name": "min_by(supplier_name, first_row_no)",
    "first_row_no": "min(first_row_no)",
    **{name: rolled_up(name) for name in _AMOUNT_AGGS},
    **{name: f"sum({name})" for name in _ACTIVITY_AGGS},
}


def aggregate_supplier_metrics(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute sums and counts by supplier ID, name variant and category, keeping null categories."""
    return lines.groupBy("supplier_id", "category", "supplier_name", *extra_keys).agg(
        *named_exprs(first_row_no="min(row_no)", **_AMOUNT_AGGS, **_ACTIVITY_AGGS)
    )


def aggregate_supplier_activity(metrics: DataFrame) -> DataFrame:
    """Roll up `aggregate_supplier_metrics` output by supplier and category.

    Selecting a name requires a sort-based aggregate, so a hash aggregate reduces the lines first.
    """
    return metrics.groupBy("supplier_id", "category").agg(*named_exprs(**_ROLLUP_AGGS))


def build_supplier_profiles(activity: DataFrame) -> DataFrame:
    """Return one row per supplier with its spend and rates, using the name from its first line."""
    sum_squared_deviations = (
        "greatest(delay_squares - delay_sum * (delay_sum / delays), 0D)"
    )
    return (
        activity.groupBy("supplier_id")
        .agg(*named_exprs(**_ROLLUP_AGGS, categories="count(category)"))
        .select(
            "supplier_id",
            "supplier_name",
            *named_exprs(spend=subtotal_to_double("amount")),
            *named_exprs(on_contract_spend=subtotal_to_double("on_contract_amount")),
            "lines",
            "categories",
            *named_exprs(
                off_contract_lines="lines - on_contract_lines",
                otd_rate="on_time_lines / lines",
                defect_rate="defect_lines / lines",
                on_contract_rate="on_contract_lines / lines",
                delay_std=f"IF(delays > 1, sqrt({sum_squared_deviations} / (delays - 1)), 0D)",
                delay_mean="try_divide(delay_sum, delays)",
                lead_time_mean="try_divide(lead_time_sum, lead_times)",
                avg_late_delay="coalesce(try_divide(overdue_days, overdue_lines), 0D)",
            ),
        )
    )


def build_profiles_from_lines(lines: DataFrame) -> DataFrame:
    """Build supplier profiles directly from order lines so Spark can prune unused columns."""
    return build_supplier_profiles(
        aggregate_supplier_activity(aggregate_supplier_metrics(lines))
    )


def spend_by_supplier(profiles: DataFrame) -> DataFrame:
    """Return spend, line count and category count per supplier."""
    return profiles.select(
        "supplier_id", "supplier_name", "spend", "lines", "categories"
    )


OPERATIONS_COLUMNS = (
    "spend",
    "lines",
    "otd_rate",
    "defect_rate",
    "on_contract_rate",
    "delay_std",
    "delay_mean",
    "lead_time_mean",
    "categories",
)


def select_supplier_operations(profiles: DataFrame) -> DataFrame:
    """Select each supplier's delivery, quality and contract compliance metrics."""
    return profiles.select("supplier_id", *OPERATIONS_COLUMNS)


def with_supplier_names(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `supplier_name` after `supplier_id`. `df` must have few rows per supplier to avoid skew."""
    return profiles.select("supplier_id", "supplier_name").join(df, "supplier_id")
