"""Supplier performance, supplier risk and single-source dependency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import risk, scorecard, sourcing, suppliers
from outlay.queries.common import analyse, analyse_prices, clean_lines
from outlay.settings import DEFAULTS
from outlay.sources.inputs import InputFolder
from outlay.sources.store import Store


def supplier_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's delivery, quality and contract compliance metrics."""
    return suppliers.select_supplier_operations(
        suppliers.build_profiles_from_lines(clean_lines(spark, data_dir))
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's five scores, performance index, rank and quartile tier."""
    return scorecard.scorecard(analyse_prices(spark, data_dir).scores).select(
        "supplier_id",
        "supplier_name",
        "spend",
        "weighted_price_premium",
        *scorecard.SCORE_COLUMNS,
        "spi",
        "rank_confident",
        "spi_rank",
        "performance_tier",
    )


def scorecard_weight_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ranks and tiers per valid row of `weight_sets`; write rejected rows to a report."""
    weight_sets = InputFolder(spark, data_dir).table("weight_sets")
    Store(spark, output_dir).write(
        "refused_weight_sets", scorecard.get_rejected_weight_sets(weight_sets)
    )
    return scorecard.run_weight_sweep(
        analyse_prices(spark, data_dir).scores, weight_sets
    )


def supplier_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's within-item price volatility."""
    return analyse(spark, data_dir).price_volatility


def supplier_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's largest share of any category as a measure of dependency."""
    return analyse(spark, data_dir).category_shares


def supplier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's defects and delays between the ledger's earlier and later halves."""
    return analyse(spark, data_dir).trends


def supplier_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's five risk scores, weighted total, risk band and main risk driver."""
    return risk.select_risk_ratings(analyse(spark, data_dir).supplier_risk)


def category_concentration_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier spend concentration for each category."""
    activity = suppliers.aggregate_supplier_activity(
        suppliers.aggregate_supplier_metrics(clean_lines(spark, data_dir))
    )
    return sourcing.category_concentration(
        sourcing.category_markets(activity), DEFAULTS.risk
    )


def item_source_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's supplier count and primary supplier."""
    return sourcing.summarize_item_sourcing(
        suppliers.aggregate_supplier_metrics(clean_lines(spark, data_dir), "item")
    )
