"""Jobs that write the tables for the full analysis or a single phase and return key metrics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from outlay.plans import audit
from outlay.plans.phases import run_analysis, run_phase
from outlay.queries.common import (
    analyse,
    analyse_contracts,
    analyse_prices,
    raw_ledger,
    get_or_create_run,
)
from outlay.sources.inputs import InputFolder
from outlay.sources.store import Store


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all phases and return the key metrics, one row per section and metric."""
    inputs = InputFolder(spark, data_dir)
    return run_analysis(raw_ledger(spark, data_dir), output_dir, inputs=inputs)


def spend_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the spend, Pareto and concentration tables and return the spend totals."""
    store = Store(spark, output_dir)
    run_phase("spend", replace(analyse(spark, data_dir), shared=True), store)
    return store.read("spend_totals")


def price_benchmark_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five price tables and return the overpayment summary."""
    return run_phase("benchmarking", analyse(spark, data_dir), Store(spark, output_dir))


def contract_compliance_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the compliance tables and return the gap to the policy target."""
    return run_phase(
        "compliance", analyse_contracts(spark, data_dir), Store(spark, output_dir)
    )


def supplier_scorecard_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scorecard and its weights and return the scorecard summary."""
    return run_phase(
        "scorecard", analyse_prices(spark, data_dir), Store(spark, output_dir)
    )


def supplier_risk_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three risk tables and return the risk exposure."""
    return run_phase("risk", analyse(spark, data_dir), Store(spark, output_dir))


def savings_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the savings and payment-term tables and return their totals."""
    return run_phase("savings", analyse(spark, data_dir), Store(spark, output_dir))


def recommendation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each supplier's action and reason and return the counts and financial impact."""
    return run_phase(
        "recommendations", analyse(spark, data_dir), Store(spark, output_dir)
    )


def negotiation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the negotiation ranking and targets and return the targets' coverage metrics."""
    return run_phase("negotiation", analyse(spark, data_dir), Store(spark, output_dir))


def scenario_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three programmes if their savings are correctly ordered, and return the savings."""
    return run_phase("scenarios", analyse(spark, data_dir), Store(spark, output_dir))


def result_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run reconciliation and sanity checks on the stored run, creating one if none exists."""
    return audit.audit_results(
        get_or_create_run(spark, data_dir, output_dir, audit.REQUIRED_PHASES)
    )
