"""Sketch-based estimates with documented error bounds and fixed memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.functions.dates import format_month, format_quarter
from outlay.functions.formulas import money_sum, named_exprs
from outlay.operators.benchmarks import PEER_GROUP
from outlay.operators.outliers import is_outlier
from outlay.operators.spend import SPEND
from outlay.settings import BenchmarkRules, QualityRules

# The relative rank error is at most 1 / QUANTILE_ACCURACY, a tenth of the documented 1 percent bound.
QUANTILE_ACCURACY = 1000
# 2**14 registers give a standard error of 0.8 percent, a sixth of the documented 5 percent bound.
HLL_PRECISION = 14

_DISTINCT_COUNT_COLUMNS = {"po": "po_id", "supplier": "supplier_id", "item": "item"}


def _approx_quantile_expr(value: str, quantile: str) -> str:
    return f"percentile_approx({value}, {quantile}, {QUANTILE_ACCURACY})"


def _hll_sketch_expr(value: str) -> str:
    return f"hll_sketch_agg({value}, {HLL_PRECISION})"


def estimate_benchmarks(tiered_lines: DataFrame, rules: BenchmarkRules) -> DataFrame:
    """Estimate peer-group prices and supplier counts in a single aggregation.

    `benchmarkable` is exact when `rules.min_suppliers` is at most two, because a group has multiple
    suppliers if and only if its minimum and maximum supplier ids differ.
    """
    quantiles = f"array({rules.reference_quantile}D, {rules.competitive_quantile}D)"
    approx_supplier_count = (
        f"greatest(hll_sketch_estimate({_hll_sketch_expr('supplier_id')}), 2)"
    )
    return (
        tiered_lines.filter("item IS NOT NULL")
        .groupBy(*PEER_GROUP)
        .agg(
            *named_exprs(
                reference_price=f"{_approx_quantile_expr('unit_price', quantiles)}[0]",
                competitive_price=f"{_approx_quantile_expr('unit_price', quantiles)}[1]",
                n_txns="count(*)",
                n_suppliers=f"IF(min(supplier_id) = max(supplier_id), 1, {approx_supplier_count})",
                benchmarkable=(
                    f"n_txns >= {rules.min_lines} AND n_suppliers >= {rules.min_suppliers}"
                ),
            )
        )
    )


def estimate_outliers(ledger: DataFrame, rules: QualityRules) -> DataFrame:
    """Estimate each item's median price and median absolute deviation from a typed raw ledger.

    Outliers are counted exactly against these estimates.
    """
    priced_rows = ledger.filter("item IS NOT NULL AND unit_price IS NOT NULL")
    medians = priced_rows.groupBy("item").agg(
        *named_exprs(
            n_prices="count(*)", item_median=_approx_quantile_expr("unit_price", "0.5D")
        )
    )

    def add_aggregates(item_stats: DataFrame, **agg_exprs: str) -> DataFrame:
        joined = Lookup.build(item_stats, ["item"], "n_prices").attach(priced_rows)
        return joined.groupBy(*item_stats.columns).agg(*named_exprs(**agg_exprs))

    price_stats = add_aggregates(
        medians, item_mad=_approx_quantile_expr("abs(unit_price - item_median)", "0.5D")
    )
    return add_aggregates(price_stats, outliers=f"count_if({is_outlier(rules)})")


def monthly_summaries(lines: DataFrame) -> DataFrame:
    """Return exact totals and HLL sketches of orders, suppliers and items for each order month."""
    sketches = {
        f"{name}_sketch": _hll_sketch_expr(column)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    return lines.groupBy(*named_exprs(month="trunc(order_date, 'month')")).agg(
        *named_exprs(lines="count(*)", spend=SPEND, **sketches)
    )


def roll_up_period_counts(summaries: DataFrame) -> DataFrame:
    """Merge summaries into totals and approximate distinct counts per month, quarter, year and overall."""
    periods_expr = f"""stack(4,
        'month', {format_month("month")},
        'quarter', {format_quarter("month")},
        'year', string(year(month)),
        'all', 'all'
    ) AS (level, period)"""
    count_exprs = {
        f"{name}_count": f"hll_sketch_estimate(hll_union_agg({name}_sketch))"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    return (
        summaries.selectExpr(periods_expr, "*")
        .filter("period IS NOT NULL")
        .groupBy("level", "period")
        .agg(*named_exprs(lines="sum(lines)", spend=money_sum("spend"), **count_exprs))
    )
