"""Fitted models, supplier segments and sourcing clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.models import archetypes, lateness, price_effects, segments
from outlay.operators import markets
from outlay.queries.common import analyse, analyse_prices, clean_lines
from outlay.sources.inputs import InputFolder
from outlay.sources.store import Store


def supplier_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's price level, controlling for item mix."""
    return price_effects.estimate_supplier_price_effects(
        analyse_prices(spark, data_dir).item_premiums
    )


def sourcing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category's suppliers by shared items to form tender lots."""
    return markets.find_sourcing_clusters(clean_lines(spark, data_dir))


def supplier_archetype_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on buyer-assigned labels and predict an archetype for every registered supplier."""
    supplier_master = InputFolder(spark, data_dir).table("supplier_master")
    profiles, positions = analyse_prices(spark, data_dir).prepare(
        "profiles", "price_positions"
    )
    examples = archetypes.build_supplier_examples(supplier_master, profiles, positions)
    return archetypes.train_and_predict(examples, Store(spark, output_dir))


def late_delivery_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on pre-2025 deliveries and predict late-delivery probability for later order lines."""
    return lateness.train_and_score(
        analyse(spark, data_dir).lines, Store(spark, output_dir)
    )


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ranked suppliers into five segments with similar score profiles."""
    return segments.segment_suppliers(analyse_prices(spark, data_dir).scores)
