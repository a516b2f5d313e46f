"""Contract compliance queries for on-contract and off-contract spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import compliance, suppliers
from outlay.queries.common import analyse, analyse_contracts


def on_contract_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price used to benchmark off-contract purchases, per item and region tier."""
    analysis = analyse(spark, data_dir).needing_only(
        "on_contract_ref_price", "reference_price"
    )
    return compliance.compute_on_contract_reference(analysis.peer_groups)


def maverick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return off-contract purchases that had an on-contract alternative, with the premium paid."""
    return analyse_contracts(spark, data_dir).maverick_lines


def supplier_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's on-contract share of spend and off-contract premium."""
    analysis = analyse_contracts(spark, data_dir)
    exposure_df = compliance.compute_maverick_exposure(analysis.maverick_lines)
    return compliance.supplier_compliance(
        suppliers.build_profiles_from_lines(analysis.lines), exposure_df
    )


def compliance_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract compliance for each category and each business unit."""
    analysis = analyse_contracts(spark, data_dir)
    exposure_df = compliance.compute_maverick_exposure(analysis.maverick_lines)
    return compliance.compliance_by_dimension(
        analysis.cells(*compliance.DIMENSION_KEYS), exposure_df
    )
