"""Price benchmarks and premiums over reference prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import benchmarks, suppliers
from outlay.queries.common import analyse, analyse_prices


def benchmark_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference and best-in-class prices per item and region tier."""
    return analyse(spark, data_dir).benchmark_reference


def benchmark_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a large enough peer group, joined to its reference prices."""
    return analyse_prices(spark, data_dir).benchmark_lines


def supplier_item_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price premium or discount relative to peers per supplier and item."""
    premiums, profiles = analyse_prices(spark, data_dir).prepare(
        "item_premiums", "profiles"
    )
    return benchmarks.add_supplier_names_to_premiums(premiums, profiles)


def supplier_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmarked supplier's overall premium and persistent overpricing flag."""
    analysis = analyse_prices(spark, data_dir)
    return suppliers.with_supplier_names(
        analysis.price_positions, suppliers.build_profiles_from_lines(analysis.lines)
    )


def category_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-item price dispersion for each category."""
    analysis = analyse(spark, data_dir)
    reference = analysis.benchmark_reference
    premiums = analysis.item_premiums
    return benchmarks.category_price_dispersion(reference, premiums)


def bu_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business unit's spend above reference prices."""
    return benchmarks.compute_business_unit_price_position(
        analyse_prices(spark, data_dir).benchmark_lines
    )
