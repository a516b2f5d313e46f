"""Streaming jobs that process all available data and stop, resuming from `output_dir` if given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.queries.common import analyse, raw_ledger
from outlay.sources.inputs import InputFolder
from outlay.sources.store import Store
from outlay.streaming.alerts import PriceAlerts
from outlay.streaming.intake import LedgerIntake, QualityMonitor
from outlay.streaming.totals import MonthlySpend, SupplierOperations


def stream_ledger_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the first version of each incoming line and accept it or quarantine it with a reason."""
    job = LedgerIntake(Store(spark, output_dir))
    return job.catch_up(InputFolder(spark, data_dir).path("po_lines"))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily errors, warnings and pass rate for ledger loads."""
    job = QualityMonitor(Store(spark, output_dir))
    return job.catch_up(InputFolder(spark, data_dir).path("po_lines"))


def stream_monthly_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly spend and contract coverage per category from the change feed."""
    job = MonthlySpend(Store(spark, output_dir), raw_ledger(spark, data_dir))
    return job.catch_up(InputFolder(spark, data_dir).path("po_line_changes"))


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on incoming changes priced more than 10% above the existing benchmark."""
    job = PriceAlerts(Store(spark, output_dir), lambda: analyse(spark, data_dir))
    return job.catch_up(InputFolder(spark, data_dir).path("po_line_changes"))


def stream_supplier_operations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each supplier's late deliveries and defects over rolling three-month windows."""
    job = SupplierOperations(Store(spark, output_dir))
    return job.catch_up(InputFolder(spark, data_dir).path("po_lines"))
