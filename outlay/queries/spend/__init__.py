"""Spend totals, breakdowns and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import bridge, spend, suppliers
from outlay.queries.common import clean_lines


def spend_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, lines and categories by supplier ID, using the name on its first line."""
    return suppliers.spend_by_supplier(
        suppliers.build_profiles_from_lines(clean_lines(spark, data_dir))
    )


def spend_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per dimension: category, business unit, country, month and quarter."""
    spend_agg = spend.aggregate_spend(
        clean_lines(spark, data_dir), *spend.REPORTED_KEYS
    )
    return spend.spend_by_dimension(spend_agg)


def spend_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by category and item."""
    return spend.spend_by_item(
        spend.aggregate_spend(clean_lines(spark, data_dir), "category", "item")
    )


def spend_monthly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by order month and category."""
    spend_agg = spend.aggregate_spend(
        clean_lines(spark, data_dir), "order_month", "category"
    )
    return spend.spend_monthly_by_category(spend_agg)


def spend_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers, categories and business units by spend, flagging the top 80% of spend."""
    spend_agg = spend.aggregate_spend(
        clean_lines(spark, data_dir), "supplier_id", "category", "business_unit"
    )
    return spend.pareto(spend.spend_by_dimension(spend_agg, spend.PARETO_DIMENSIONS))


def supplier_spend_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier Pareto curves per year, category and unit, flagging the top 80% of spend."""
    return spend.compute_supplier_pareto_curves(clean_lines(spark, data_dir))


def spend_concentration_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier and category spend concentration KPIs as a single row."""
    return spend.compute_concentration_kpis(spend_pareto(spark, data_dir))


def spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year spend change into price, volume and item effects."""
    return bridge.compute_spend_bridge(clean_lines(spark, data_dir))
