"""Supplier risk: five scores from 0 to 100, combined into a weighted composite and a risk band."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from outlay.functions.formulas import (
    case_when,
    money_sum,
    named_exprs,
    round_even,
    score,
    weighted_mean,
    weighted_sum,
)
from outlay.functions.literals import literal
from outlay.functions.summaries import cross_join_summaries
from outlay.operators.benchmarks import PRICE_VARIATION
from outlay.operators.spend import SPEND
from outlay.settings import RiskRules

RISK_BANDS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
IS_RISKY = "risk_band IN ('HIGH', 'CRITICAL')"


def price_volatility(lines: DataFrame, rules: RiskRules) -> DataFrame:
    """Compute each supplier's spend-weighted price coefficient of variation over items with enough lines."""
    is_eligible = f"item IS NOT NULL AND lines >= {rules.min_volatility_lines}"
    mean_variation = weighted_mean("variation", f"IF({is_eligible}, spend, NULL)")
    return (
        lines.groupBy("supplier_id", "item")
        .agg(*named_exprs(lines="count(*)", spend=SPEND, variation=PRICE_VARIATION))
        .groupBy("supplier_id")
        .agg(
            *named_exprs(
                n_items=f"count_if({is_eligible})",
                price_cv=f"coalesce({mean_variation}, 0D)",
            )
        )
    )


def trend(lines: DataFrame, median_day: float | None, rules: RiskRules) -> DataFrame:
    """Compute the change in each supplier's defect rate and mean delay after the ledger's `median_day`."""

    def build_delta_expr(metric: str) -> str:
        difference = (
            f"avg(IF(is_early, NULL, {metric})) - avg(IF(is_early, {metric}, NULL))"
        )
        has_enough_lines = f"least(early_lines, later_lines) >= {rules.min_trend_lines}"
        return f"IF({has_enough_lines}, coalesce({difference}, 0D), 0D)"

    is_early = f"coalesce(unix_date(order_date) <= {literal(median_day)}, false)"
    return (
        lines.select("*", *named_exprs(is_early=is_early))
        .groupBy("supplier_id")
        .agg(
            *named_exprs(
                early_lines="count_if(is_early)",
                later_lines="count_if(NOT is_early)",
                d_defect=build_delta_expr("int(is_defect)"),
                d_delay=build_delta_expr("delay_days"),
            )
        )
    )


def supplier_risk(
    profiles: DataFrame,
    volatility: DataFrame,
    shares: DataFrame,
    trends: DataFrame,
    rules: RiskRules,
) -> DataFrame:
    """Return each supplier's risk metrics, scores, risk band and primary risk driver."""
    metrics = (
        profiles.select(
            "supplier_id",
            "supplier_name",
            "spend",
            "lines",
            "otd_rate",
            "defect_rate",
            *named_exprs(late_rate="1 - otd_rate"),
            "avg_late_delay",
        )
        .join(volatility.select("supplier_id", "price_cv"), "supplier_id")
        .join(shares.select("supplier_id", "max_category_share"), "supplier_id")
        .join(trends.select("supplier_id", "d_defect", "d_delay"), "supplier_id")
    )
    score_exprs = {
        "delivery": (
            f"{rules.late_rate_points}D * late_rate + {rules.late_day_points}D * avg_late_delay"
        ),
        "quality": f"100 * defect_rate / {rules.worst_defect_rate}D",
        "price_volatility": f"100 / {rules.worst_price_cv}D * price_cv",
        "concentration": f"100 * max_category_share / {rules.worst_category_share}D",
        "trend": (
            f"{rules.defect_trend_points}D * greatest(d_defect, 0D)"
            f" + {rules.delay_trend_points}D * greatest(d_delay, 0D)"
        ),
    }
    weights = {
        f"{factor}_risk": weight for factor, weight in asdict(rules.weights).items()
    }
    upper_bounds = (rules.medium_from, rules.high_from, rules.critical_from)
    return metrics.select(
        "*",
        *named_exprs(
            **{f"{factor}_risk": score(expr) for factor, expr in score_exprs.items()},
            composite_risk=round_even(weighted_sum(weights), 2),
            risk_band=case_when(
                [
                    (f"composite_risk < {bound}D", f"'{band}'")
                    for band, bound in zip(RISK_BANDS, upper_bounds)
                ],
                f"'{RISK_BANDS[-1]}'",
            ),
            primary_risk_driver=case_when(
                (f"{factor}_risk = greatest({', '.join(weights)})", f"'{factor}'")
                for factor in score_exprs
            ),
        ),
    )


def select_risk_ratings(risk: DataFrame) -> DataFrame:
    """Drop the `supplier_risk` metrics that are already reported in other tables."""
    return risk.drop(
        "lines", "otd_rate", "price_cv", "max_category_share", "d_defect", "d_delay"
    )


def compute_risk_kpis(
    risk: DataFrame, categories: DataFrame, items: DataFrame, rules: RiskRules
) -> DataFrame:
    """Return a single-row summary of exposure to high-risk suppliers and to single or dual sourcing."""
    band_counts = {
        f"{band.lower()}_suppliers": f"count_if(risk_band = '{band}')"
        for band in RISK_BANDS[::-1]
    }
    return cross_join_summaries(
        risk.agg(
            *named_exprs(
                **band_counts, spend_at_high_or_critical=money_sum("spend", IS_RISKY)
            )
        ),
        categories.agg(
            *named_exprs(single_source_categories="count_if(single_source_flag)")
        ),
        items.agg(
            *named_exprs(
                single_source_items="count_if(single_source_flag)",
                single_source_item_spend=money_sum("spend", "single_source_flag"),
                dual_source_items="count_if(dual_source_flag)",
            )
        ),
        risk.agg(
            *named_exprs(
                n_chronically_late=f"count_if(late_rate > {rules.chronic_late_rate}D)",
                n_high_defect=f"count_if(defect_rate > {rules.high_defect_rate}D)",
            )
        ),
    )
