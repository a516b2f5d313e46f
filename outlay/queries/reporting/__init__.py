"""Star schema tables and dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import (
    benchmarks,
    charts,
    savings,
    scorecard,
    sourcing,
    star,
    suppliers,
)
from outlay.plans import dashboard, export
from outlay.queries.common import (
    analyse,
    analyse_prices,
    clean_lines,
    get_or_create_run,
)


def star_schema_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the fact table and four dimensions for BI tools, and return the fact rows."""
    store = get_or_create_run(spark, data_dir, output_dir, export.NEEDED_PHASES)
    return export.export_star_schema(store)["fact_po_lines"]


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension: scores, risk, action, price position and home country."""
    analysis = analyse(spark, data_dir)
    return star.dim_supplier(analysis.lines, analysis.recommended)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension: totals and price dispersion."""
    analysis = analyse(spark, data_dir)
    reference = analysis.benchmark_reference
    premiums = analysis.item_premiums
    dispersion = benchmarks.category_price_dispersion(reference, premiums)
    return star.build_dim_category(analysis.lines, dispersion)


def dim_business_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business unit dimension: spend and supplier count."""
    return star.build_dim_business_unit(clean_lines(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension spanning the ledger's order dates."""
    return star.build_dim_date(clean_lines(spark, data_dir))


def star_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BI model's measures for every slice by year, category and business unit."""
    analysis = analyse(spark, data_dir)
    return star.star_measures(analysis.lines, analysis.supplier_risk)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard's rankings and its tier, band and action totals from a stored run."""
    store = get_or_create_run(spark, data_dir, output_dir, dashboard.REQUIRED_PHASES)
    return dashboard.dashboard_panels(store)


def savings_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the savings gap by category for the top 18 suppliers by savings potential."""
    return charts.savings_heatmap(analyse(spark, data_dir).register)


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty largest savings opportunities."""
    return charts.top_opportunities(analyse(spark, data_dir).register_for())


def lever_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lever's contribution to the total gap and the increment per capture rate."""
    return charts.lever_waterfall(
        savings.savings_by_lever(analyse(spark, data_dir).register)
    )


def spi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the supplier performance index (SPI) for ranked suppliers."""
    return charts.spi_histogram(analyse_prices(spark, data_dir).scores)


def supplier_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranked and unranked suppliers by performance index, with underlying scores and rates."""
    return charts.supplier_detail(
        scorecard.with_tier(analyse_prices(spark, data_dir).scores)
    )


def top_risk_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve highest-risk suppliers with their main risk driver and spend exposure."""
    return charts.top_risk_suppliers(analyse(spark, data_dir).supplier_risk)


def thin_sourced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with only one or two suppliers, in descending order of spend."""
    supplier_item_metrics = suppliers.aggregate_supplier_metrics(
        clean_lines(spark, data_dir), "item"
    )
    return charts.thin_sourced_items(
        sourcing.summarize_item_sourcing(supplier_item_metrics)
    )
