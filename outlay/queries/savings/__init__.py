"""Savings opportunities and what-if scenarios."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import savings
from outlay.queries.common import analyse
from outlay.sources.inputs import InputFolder
from outlay.sql.layer import reconcile_savings


def savings_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the savings gap per order line and cost lever."""
    gaps = analyse(spark, data_dir).lever_gaps()
    return gaps.select(
        "po_line_id", "lever", "supplier_id", "category", "line_spend", "gap"
    )


def savings_register(
    spark: SparkSession,
    data_dir: str,
    threshold: float | None = None,
    levers: Collection[str] = savings.ALL_LEVERS,
) -> DataFrame:
    """Return material opportunities per supplier, category and lever at three capture rates."""
    return analyse(spark, data_dir).register_for(threshold, levers)


def savings_by_lever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the savings register by lever."""
    return savings.savings_by_lever(savings_register(spark, data_dir))


def payment_terms_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual value of extending payment terms and taking early-payment discounts."""
    return analyse(spark, data_dir).payment_terms


def scenario_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the conservative, base and aggressive savings programmes."""
    return analyse(spark, data_dir).programmes


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute projected savings for each scenario in `scenario_grid`."""
    return analyse(spark, data_dir).what_if(
        InputFolder(spark, data_dir).table("scenario_grid")
    )


def savings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the savings register with the SQL savings report by lever."""
    return reconcile_savings(analyse(spark, data_dir))
