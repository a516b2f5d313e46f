"""The standard reports of the SQL layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.queries.common import analyse, analyse_stored_ledger
from outlay.sources.store import Store
from outlay.sql.layer import SqlLayer


def sql_layer_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all SQL reports from the stored clean ledger and return the headline report."""
    store = Store(spark, output_dir)
    failures = SqlLayer(analyse_stored_ledger(store, data_dir)).deliver(store)
    if "headline" in failures:
        raise failures["headline"]
    return store.read("sql_headline")


def sql_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's spend, share of total spend, supplier count and concentration."""
    return SqlLayer(analyse(spark, data_dir)).report("category_profile")


def sql_supplier_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the supplier Pareto curve, treating suppliers with equal spend as ties."""
    return SqlLayer(analyse(spark, data_dir)).report("supplier_pareto")


def sql_supplier_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 25 supplier-category pairs by spend above reference prices."""
    return SqlLayer(analyse(spark, data_dir)).report("supplier_premium")


def sql_compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contract compliance per category, with a grand total."""
    return SqlLayer(analyse(spark, data_dir)).report("compliance_rollup")


def sql_maverick_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the off-contract price premium per category."""
    return SqlLayer(analyse(spark, data_dir)).report("maverick_premium")


def sql_supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery, quality and compliance of the 25 largest suppliers."""
    return SqlLayer(analyse(spark, data_dir)).report("supplier_scorecard")


def sql_savings_levers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross gap and base savings of the three main levers, with no materiality threshold."""
    return SqlLayer(analyse(spark, data_dir)).report("savings_levers")
