"""Ingestion, data quality checks and cleaning for the raw ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import outliers, quality
from outlay.plans.phases import run_cleaning
from outlay.queries.common import raw_ledger, run_quality_checks
from outlay.settings import DEFAULTS
from outlay.sources.extracts import load_extracts
from outlay.sources.inputs import InputFolder
from outlay.sources.schema import cast_ledger
from outlay.sources.store import Store


def ledger_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV extracts, write the typed ledger and quarantine malformed lines."""
    return load_extracts(
        InputFolder(spark, data_dir).table("ledger_csv"), Store(spark, output_dir)
    )


def clean_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw ledger and write it with its quality report for downstream jobs."""
    return run_cleaning(raw_ledger(spark, data_dir), Store(spark, output_dir)).lines


def dq_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the twelve checks each raw row fails and whether cleaning drops it."""
    return run_quality_checks(spark, data_dir).flags


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of flagged raw rows and the cleaning action for each check."""
    return quality.quality_report(run_quality_checks(spark, data_dir).counts)


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a cleaning run with row counts and an overall quality score."""
    return quality.build_quality_summary(run_quality_checks(spark, data_dir).counts)


def dq_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows priced far enough from the item median to indicate a data entry error."""
    return outliers.find_price_outliers(
        cast_ledger(raw_ledger(spark, data_dir)), DEFAULTS.quality
    )


def iterated_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers iteratively, including those masked by more extreme outliers."""
    ledger = cast_ledger(raw_ledger(spark, data_dir))
    return outliers.iterated_price_outliers(ledger, DEFAULTS.quality)
