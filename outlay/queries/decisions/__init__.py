"""Supplier recommendations and negotiation priorities."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import negotiation, recommendations, replacement
from outlay.queries.common import analyse


def supplier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per supplier with scores, price position, risk, savings and main category."""
    return analyse(spark, data_dir).features


def supplier_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an action per supplier: replace, negotiate, consolidate, retain or monitor."""
    recommended = analyse(spark, data_dir).recommended
    return recommended.select(
        "supplier_id", "recommendation", "rule_no", "spend", "savings_base"
    )


def supplier_dispositions(
    spark: SparkSession,
    data_dir: str,
    actions: Collection[str] = recommendations.ACTIONS,
) -> DataFrame:
    """Build the action plan: each recommendation with its reason and supporting metrics."""
    return recommendations.build_action_plan(
        analyse(spark, data_dir).recommended, actions
    )


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supplier count, spend and savings by recommended action."""
    return recommendations.recommendation_summary(analyse(spark, data_dir).recommended)


def negotiation_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all suppliers by savings, spend, performance gap and negotiability."""
    priority_scores = analyse(spark, data_dir).priority_scores.select(
        "supplier_id",
        "off_contract_share",
        "performance_gap",
        "negotiability",
        "c_savings",
        "c_spend",
        "c_perfgap",
        "c_negotiability",
        "priority_score",
    )
    return negotiation.rank_by_priority(priority_scores)


def top_negotiation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten negotiation targets with supporting metrics for buyers."""
    analysis = analyse(spark, data_dir)
    return negotiation.select_top_targets(
        analysis.priority_scores, analysis.settings.negotiation
    )


def replacement_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternative sources and their cost per item for suppliers marked for replacement."""
    analysis = analyse(spark, data_dir)
    return replacement.find_replacement_options(
        analysis.tiered_lines, analysis.recommended
    )
