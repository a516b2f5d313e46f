"""Approximate queries with stated error bounds, at a fraction of the cost of exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import estimates
from outlay.queries.common import analyse, raw_ledger
from outlay.settings import DEFAULTS
from outlay.sources.schema import cast_ledger
from outlay.sources.store import Store


def approx_benchmark_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reference prices within 1% rank error and supplier counts within 5%."""
    return estimates.estimate_benchmarks(
        analyse(spark, data_dir).tiered_lines, DEFAULTS.benchmark
    )


def approx_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-item price statistics within 1% rank error and detect raw price outliers."""
    return estimates.estimate_outliers(
        cast_ledger(raw_ledger(spark, data_dir)), DEFAULTS.quality
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders, suppliers and items per period from stored monthly summaries."""
    summaries = estimates.monthly_summaries(analyse(spark, data_dir).lines)
    return estimates.roll_up_period_counts(
        Store(spark, output_dir).write("monthly_summaries", summaries)
    )
