"""Detect mistyped unit prices using the median and median absolute deviation (MAD) of each item's raw prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.distributed.quantiles import (
    compute_group_size_bound,
    compute_median_and_mad,
)
from outlay.distributed.staging import release, self_contained, stage
from outlay.functions.formulas import named_exprs
from outlay.settings import QualityRules

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_Z = 0.6745

_ROW_COLUMNS = ("row_no", "po_line_id", "item", "unit_price")
_PRICE_STAT_ALIASES = {"median": "item_median", "mad": "item_mad"}


def robust_z_score(price_col: str = "unit_price") -> str:
    """Return a SQL expression for the absolute robust z-score of `price_col` within its item."""
    return f"try_divide({MAD_TO_Z}D * abs({price_col} - item_median), item_mad)"


def is_outlier(rules: QualityRules, price_col: str = "unit_price") -> str:
    """Return a SQL predicate for positive prices that exceed the median-multiple or robust z-score limit."""
    return (
        f"coalesce({price_col} > 0 AND ({price_col} > {rules.max_median_multiple}D * item_median"
        f" OR {robust_z_score(price_col)} > {rules.max_robust_z}D), false)"
    )


def compute_item_price_stats(ledger: DataFrame) -> Lookup:
    """Build a lookup of each item's exact median price and MAD, for detecting outliers in other rows."""
    price_stats = compute_median_and_mad(
        ledger, ["item"], "unit_price"
    ).withColumnsRenamed(_PRICE_STAT_ALIASES)
    return Lookup.build(price_stats, ["item"])


def find_items_with_outliers(
    ledger: DataFrame, rules: QualityRules, max_item_rows: int
) -> Lookup:
    """Build a lookup of the exact median price and MAD of each item that has an outlier.

    The statistics include every row with a price, even invalid rows. Checking an item's minimum
    and maximum positive prices is enough to determine whether it has any outliers.
    """
    extremes = {
        "dearest": "max(unit_price)",
        "cheapest": "min(IF(unit_price > 0, unit_price, NULL))",
    }
    price_stats = compute_median_and_mad(
        ledger,
        ["item"],
        "unit_price",
        {"item_rows": "count(*)", **extremes},
        max_item_rows,
    ).withColumnsRenamed(_PRICE_STAT_ALIASES)
    outlier_items = price_stats.filter(
        " OR ".join(is_outlier(rules, col) for col in extremes)
    ).drop(*extremes)
    return Lookup.build(outlier_items, ["item"], largest="coalesce(max(item_rows), 0)")


def find_price_outliers(ledger: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the price outliers in a typed raw ledger, with their item median, MAD and robust z-score."""
    return (
        find_items_with_outliers(
            ledger, rules, compute_group_size_bound(ledger, ["item"])
        )
        .attach(ledger)
        .filter(is_outlier(rules))
        .select(
            *_ROW_COLUMNS,
            "item_median",
            "item_mad",
            *named_exprs(robust_z=robust_z_score()),
        )
    )


@self_contained
def iterated_price_outliers(ledger: DataFrame, rules: QualityRules) -> DataFrame:
    """Find outliers iteratively, removing them and recomputing statistics until none remain.

    An item with no outliers in one iteration has converged, so each iteration processes only the
    items that had a row removed in the previous one.
    """
    remaining = with_stats = ledger.select(*_ROW_COLUMNS)
    max_item_rows = compute_group_size_bound(ledger, ["item"])
    outliers_by_round = []
    while True:
        outlier_items = find_items_with_outliers(remaining, rules, max_item_rows)
        if outliers_by_round and outlier_items.is_empty:
            return reduce(DataFrame.unionByName, outliers_by_round)
        previous = with_stats
        with_stats = stage(outlier_items.attach(remaining))
        outliers = with_stats.filter(is_outlier(rules)).select(
            *_ROW_COLUMNS,
            *named_exprs(round_no=str(len(outliers_by_round) + 1)),
            "item_median",
            "item_mad",
        )
        outliers_by_round.append(stage(outliers))
        release(previous, outlier_items.table)
        remaining = with_stats.filter(f"NOT {is_outlier(rules)}").select(*_ROW_COLUMNS)
        max_item_rows = outlier_items.measured["largest"]
