"""Prioritize suppliers for negotiation by potential savings, spend, performance gap and negotiability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.ranking import get_top_n, with_rank
from outlay.functions.formulas import (
    money_sum,
    named_exprs,
    round_even,
    total,
    weighted_sum,
)
from outlay.functions.literals import literal
from outlay.settings import NegotiationRules


def _min_max_scale_exprs(df: DataFrame, **metrics: str) -> dict[str, str]:
    """Return SQL expressions that min-max scale each metric over `df` to [0, 1], or 0 if it is constant."""
    bounds = {
        name: f"array(double(min({expr})), double(max({expr})))"
        for name, expr in metrics.items()
    }
    scaled_exprs = {}
    for name, (low, high) in df.agg(*named_exprs(**bounds)).first().asDict().items():
        offset_from_min = f"({metrics[name]} - {literal(low)})"
        scaled_exprs[name] = (
            "0D" if low == high else f"{offset_from_min} / {literal(high - low)}"
        )
    return scaled_exprs


def priority_scores(suppliers: DataFrame, rules: NegotiationRules) -> DataFrame:
    """Add the four scaled components and their weighted priority score to staged supplier features."""
    competition = _min_max_scale_exprs(
        suppliers, rivals="coalesce(primary_cat_n_suppliers, 1)"
    )["rivals"]
    sole_source_penalty = f"IF(max_category_share >= {rules.sole_source_share}D, 2, 1)"
    features = suppliers.select(
        "*",
        *named_exprs(
            off_contract_share="1 - on_contract_rate",
            performance_gap="100 - spi",
            negotiability=f"(off_contract_share + {competition}) / 2 / {sole_source_penalty}",
        ),
    )
    components = _min_max_scale_exprs(
        features,
        c_savings="savings_base",
        c_spend="spend",
        c_perfgap="performance_gap",
        c_negotiability="negotiability",
    )
    weighted_score = weighted_sum(
        {
            "c_savings": rules.weights.savings,
            "c_spend": rules.weights.spend,
            "c_perfgap": rules.weights.performance_gap,
            "c_negotiability": rules.weights.negotiability,
        }
    )
    return features.select(
        "*",
        *named_exprs(
            **components, priority_score=round_even(f"100 * ({weighted_score})", 2)
        ),
    )


def rank_by_priority(scores: DataFrame) -> DataFrame:
    """Add each supplier's `priority_rank` to the output of `priority_scores`."""
    ranked = with_rank(scores, [F.desc("priority_score"), "supplier_id"])
    return ranked.withColumnRenamed("rank", "priority_rank")


def select_top_targets(scores: DataFrame, rules: NegotiationRules) -> DataFrame:
    """Return negotiation details for the top suppliers in `priority_scores`, without ranking the rest."""
    top_suppliers = get_top_n(
        scores,
        rules.targets,
        [F.desc("priority_score"), "supplier_id"],
        "priority_rank",
    )
    return top_suppliers.select(
        "priority_rank",
        "supplier_id",
        "supplier_name",
        *named_exprs(
            category="primary_category",
            current_spend="spend",
            price_index_vs_benchmark="weighted_price_index",
            price_premium="weighted_price_premium",
            modeled_savings_base="savings_base",
            on_time_delivery_rate="otd_rate",
            quality_score="quality_score",
            contract_compliance_rate="on_contract_rate",
            risk_band="risk_band",
            recommended_action="recommendation",
        ),
        "priority_score",
    )


def compute_negotiation_kpis(
    targets: DataFrame, total_spend: float, rules: NegotiationRules
) -> DataFrame:
    """Return a single-row summary of the spend and savings covered by the negotiation targets."""
    spend_share = f"try_divide(100 * top_targets_spend, {literal(total_spend)})"
    return targets.agg(
        *named_exprs(
            top_n=str(rules.targets),
            top_targets_spend=money_sum("current_spend"),
            top_targets_modeled_savings=total("modeled_savings_base"),
            top_targets_spend_share=round_even(spend_share, 2),
        )
    )
