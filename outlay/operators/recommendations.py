"""Recommend one action per supplier from an ordered list of human-readable rules."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.formulas import case_when, money_sum, named_exprs, quoted, total
from outlay.functions.summaries import with_summary
from outlay.operators.risk import IS_RISKY
from outlay.operators.scorecard import SCORE_COLUMNS
from outlay.settings import Settings, SettingsError

ACTIONS = ("RETAIN", "NEGOTIATE", "CONSOLIDATE", "REPLACE", "MONITOR")


class Rule(NamedTuple):
    """A condition on a supplier's `traits`, its action, and a reason template with SQL arguments."""

    condition: str
    action: str
    reason: str
    details: tuple[str, ...] = ()


_PREMIUM_PERCENT = "bigint(rint(100 * weighted_price_premium))"

# The decision table, with the wording shown to buyers. The first matching rule applies.
RULES = (
    Rule(
        "critical",
        "REPLACE",
        "Critical risk band (%s); primary driver %s",
        ("bigint(rint(composite_risk))", "primary_risk_driver"),
    ),
    Rule(
        "poor_quality AND poor_delivery AND dear",
        "REPLACE",
        "Poor quality + poor delivery + above-market price",
    ),
    Rule(
        "weak AND dear AND risky",
        "REPLACE",
        "Bottom-quartile performance, high risk and above-market price",
    ),
    Rule(
        "dear AND NOT weak",
        "NEGOTIATE",
        "Priced %s%% above benchmark at acceptable performance",
        (_PREMIUM_PERCENT,),
    ),
    Rule(
        "dear",
        "NEGOTIATE",
        "Priced %s%% above benchmark (weak performer — hard bargaining)",
        (_PREMIUM_PERCENT,),
    ),
    Rule(
        "fragmented AND minor AND NOT poor_quality",
        "CONSOLIDATE",
        "Minor share in fragmented category (%s suppliers)",
        ("primary_cat_n_suppliers",),
    ),
    Rule(
        "strong AND competitive AND NOT risky",
        "RETAIN",
        "Top-quartile performance at competitive price",
    ),
    Rule("true", "MONITOR", "Acceptable but no decisive lever; monitor"),
)


def traits(settings: Settings) -> dict[str, str]:
    """Return the named SQL predicates on supplier features that `RULES` reference."""
    rules = settings.recommendation
    return {
        "strong": "spi >= strong_from",
        "weak": "spi <= weak_until",
        "dear": f"weighted_price_premium > {rules.dear_premium}D",
        "competitive": f"weighted_price_premium < {rules.competitive_premium}D",
        "poor_quality": f"quality_score < {rules.poor_quality_score}D",
        "poor_delivery": f"delivery_score < {rules.poor_delivery_score}D",
        "critical": "risk_band = 'CRITICAL'",
        "risky": IS_RISKY,
        "fragmented": f"primary_cat_n_suppliers >= {settings.savings.fragmented_suppliers}",
        "minor": f"max_category_share < {rules.minor_share}D",
    }


def build_supplier_features(
    tiered_scores: DataFrame,
    risk: DataFrame,
    shares: DataFrame,
    savings_register: DataFrame,
) -> DataFrame:
    """Return one row per supplier with all the features needed for a recommendation."""
    supplier_savings = savings_register.groupBy("supplier_id").agg(
        *named_exprs(
            savings_base="sum(savings_base)",
            primary_lever="min_by(lever, struct(-savings_base, lever))",
        )
    )
    ratings = risk.select(
        "supplier_id", "composite_risk", "risk_band", "primary_risk_driver"
    )
    return (
        tiered_scores.join(ratings, "supplier_id")
        .join(shares, "supplier_id")
        .join(supplier_savings, "supplier_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "spend",
            "spi",
            "performance_tier",
            *SCORE_COLUMNS,
            "otd_rate",
            "defect_rate",
            "on_contract_rate",
            "weighted_price_premium",
            "weighted_price_index",
            "persistent_premium",
            "composite_risk",
            "risk_band",
            "max_category_share",
            "primary_risk_driver",
            *named_exprs(savings_base="coalesce(savings_base, 0D)"),
            "primary_lever",
            "primary_category",
            "primary_cat_n_suppliers",
        )
    )


def recommend(features: DataFrame, scores: DataFrame, settings: Settings) -> DataFrame:
    """Add the first matching rule's number, action and reason to `features`.

    The strong and weak thresholds are `spi` quantiles over all suppliers in `scores`, ranked or not.
    """
    thresholds = scores.agg(
        *named_exprs(
            strong_from=f"percentile(spi, {settings.recommendation.strong_quantile}D)",
            weak_until=f"percentile(spi, {settings.recommendation.weak_quantile}D)",
        )
    )
    actions = [quoted(rule.action) for rule in RULES]
    reasons = [
        f"format_string({', '.join([quoted(r.reason), *r.details])})" for r in RULES
    ]
    return (
        with_summary(features, thresholds)
        .select("*", *named_exprs(**traits(settings)))
        .select(
            *features.columns,
            *named_exprs(
                rule_no=case_when(
                    (r.condition, str(rule_no))
                    for rule_no, r in enumerate(RULES, start=1)
                ),
                recommendation=f"elt(rule_no, {', '.join(actions)})",
                recommendation_reason=f"elt(rule_no, {', '.join(reasons)})",
            ),
        )
    )


def build_action_plan(
    recommendations: DataFrame, actions: Collection[str] = ACTIONS
) -> DataFrame:
    """Return the suppliers recommended for any of `actions`, with reasons and supporting metrics."""
    unknown = set(actions) - set(ACTIONS)
    if unknown:
        raise SettingsError(
            f"unknown actions {sorted(unknown)}; choose from {list(ACTIONS)}"
        )
    return recommendations.filter(F.col("recommendation").isin(*actions)).select(
        "supplier_id",
        "supplier_name",
        "primary_category",
        "recommendation",
        "recommendation_reason",
        "spend",
        "spi",
        "weighted_price_premium",
        "risk_band",
        "savings_base",
    )


def recommendation_summary(recommendations: DataFrame) -> DataFrame:
    """Aggregate supplier count, spend and savings by recommended action."""
    return recommendations.groupBy("recommendation").agg(
        *named_exprs(
            suppliers="count(*)",
            spend=money_sum("spend"),
            modeled_savings_base="sum(savings_base)",
        )
    )


def compute_recommendation_kpis(recommendations: DataFrame) -> DataFrame:
    """Return a single row with supplier counts per action, REPLACE spend, and NEGOTIATE spend and savings."""
    action_filters = {action: f"recommendation = '{action}'" for action in ACTIONS}
    return recommendations.agg(
        *named_exprs(
            **{
                f"n_{action.lower()}": f"count_if({action_filters[action]})"
                for action in ACTIONS
            },
            spend_flagged_replace=money_sum("spend", action_filters["REPLACE"]),
            spend_flagged_negotiate=money_sum("spend", action_filters["NEGOTIATE"]),
            savings_in_negotiate=total("savings_base", action_filters["NEGOTIATE"]),
        )
    )
