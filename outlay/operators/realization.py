"""Measure how much of the modeled savings is realized in purchases made since the analysis.

New purchases are compared against fixed baseline ledger prices, because recomputed benchmarks would
track the prices paid and hide any gain. Gaps are compared per category, without the savings
register's minimum threshold. This credits moving spend to a better supplier and avoids counting
the regression to the mean that comes from selecting only large gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.distributed.staging import stage
from outlay.functions.formulas import named_exprs
from outlay.operators import outliers, quality, savings
from outlay.operators.changes import LINE_KEY, get_latest_changes
from outlay.operators.spend import SPEND
from outlay.settings import QualityRules, Settings
from outlay.sources.schema import cast_ledger


def extract_new_purchases(
    raw_ledger: DataFrame, changes: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the latest version of the lines that a change feed adds to `raw_ledger`, as clean lines.

    `row_no` holds the change number. Price outliers are detected using the ledger's price statistics.
    """
    new_lines = (
        get_latest_changes(changes)
        .filter("NOT cancelled")
        .join(raw_ledger.select(*LINE_KEY).distinct(), list(LINE_KEY), "left_anti")
        .withColumnRenamed("change_no", "row_no")
    )
    valid_lines = stage(cast_ledger(new_lines).filter(f"NOT {quality.HAS_ROW_ERROR}"))
    with_stats = outliers.compute_item_price_stats(cast_ledger(raw_ledger)).attach(
        valid_lines, "left"
    )
    return stage(
        quality.to_clean_lines(with_stats.filter(f"NOT {outliers.is_outlier(rules)}"))
    )


def realized_savings(
    baseline: DataFrame, new_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the savings realized in `new_lines` for each category and lever with a gap in `baseline`.

    Both inputs are `priced_lines` over the same peer groups. `expected_gap` assumes the gap stays
    at its baseline share of spend. Realized savings are `expected_gap` minus the remaining gap,
    and are negative where that share has grown.
    """
    baseline_spend, baseline_gaps = _compute_spend_and_gaps(baseline, settings)
    new_spend, new_gaps = _compute_spend_and_gaps(new_lines, settings)
    return (
        baseline_gaps.join(baseline_spend, "category")
        .withColumnsRenamed({"spend": "baseline_spend", "gap": "baseline_gap"})
        .join(new_spend, "category", "left")
        .join(new_gaps, ["category", "lever"], "left")
        .select(
            "category",
            "lever",
            "baseline_spend",
            "baseline_gap",
            *named_exprs(
                new_spend="coalesce(spend, 0D)",
                expected_gap="new_spend * try_divide(baseline_gap, baseline_spend)",
                remaining_gap="coalesce(gap, 0D)",
                realized_savings="expected_gap - remaining_gap",
                capture_rate="try_divide(realized_savings, expected_gap)",
            ),
        )
    )


def _compute_spend_and_gaps(
    priced_lines: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the spend per category and the gap per category and lever."""
    categorized = priced_lines.filter("category IS NOT NULL")
    gaps = savings.lever_gaps(
        categorized, settings.savings, settings.benchmark.overpriced_premium
    )
    return (
        categorized.groupBy("category").agg(*named_exprs(spend=SPEND)),
        gaps.groupBy("category", "lever").agg(*named_exprs(gap="sum(gap)")),
    )
