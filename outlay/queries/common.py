"""Loading and setup helpers shared by most queries."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.benchmarks import BENCHMARK_METRICS, CONTRACT_METRICS
from outlay.operators.quality import LedgerValidator
from outlay.plans import phases
from outlay.plans.analysis import Analysis
from outlay.settings import DEFAULTS
from outlay.sources.inputs import InputFolder
from outlay.sources.store import Store

# Clean ledger columns required to compute peer prices and supplier performance metrics.
_PRICE_ANALYSIS_COLUMNS = (
    *(
        "row_no",
        "po_line_id",
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "item",
    ),
    *(
        "category",
        "business_unit",
        "contract_status",
        "quantity",
        "unit_price",
        "line_spend",
    ),
    *("on_time", "is_defect", "delay_days", "lead_time_days"),
)


def raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ledger from `data_dir`."""
    return InputFolder(spark, data_dir).table("po_lines")


def run_quality_checks(spark: SparkSession, data_dir: str) -> LedgerValidator:
    """Return a validator for the ledger in `data_dir`, using the default quality settings."""
    return LedgerValidator(raw_ledger(spark, data_dir), DEFAULTS.quality)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean ledger without staging it, for queries that scan it only once."""
    return run_quality_checks(spark, data_dir).clean


def analyse(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)
) -> Analysis:
    """Create an analysis of the ledger with default settings, optionally limited to `columns`."""
    inputs = InputFolder(spark, data_dir)
    return Analysis.of_raw(raw_ledger(spark, data_dir), inputs=inputs, columns=columns)


def analyse_prices(spark: SparkSession, data_dir: str) -> Analysis:
    """Create an analysis with reference prices but no contract prices or lever metrics."""
    return analyse(spark, data_dir, _PRICE_ANALYSIS_COLUMNS).needing_only(
        *BENCHMARK_METRICS
    )


def analyse_contracts(spark: SparkSession, data_dir: str) -> Analysis:
    """Create an analysis whose peer metrics are limited to on-contract prices."""
    return analyse(spark, data_dir, _PRICE_ANALYSIS_COLUMNS).needing_only(
        *CONTRACT_METRICS
    )


def analyse_stored_ledger(store: Store, data_dir: str) -> Analysis:
    """Create an analysis of the clean ledger in `store`, building it from `data_dir` if missing."""
    inputs = InputFolder(store.spark, data_dir)
    if store.has(phases.CLEANING_MANIFEST):
        return phases.stored_analysis(store, inputs=inputs)
    return phases.run_cleaning(raw_ledger(store.spark, data_dir), store, inputs=inputs)


def get_or_create_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    required_phases: Collection[str],
) -> Store:
    """Return a store with a committed run, reusing any existing run in `output_dir` unchanged.

    A new run includes all phases if `output_dir` is set, and only `required_phases` otherwise.
    """
    store = Store(spark, output_dir)
    if not store.has(phases.RUN_MANIFEST):
        phases_to_run = phases.PHASES if output_dir else required_phases
        phases.run_phases(phases_to_run, analyse_stored_ledger(store, data_dir), store)
        phases.commit_run(store)
    return store
