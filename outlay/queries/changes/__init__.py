"""Queries that apply the change feed and report its impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.distributed.concurrency import run_concurrently
from outlay.distributed.staging import stage
from outlay.operators import benchmarks, changes, realization
from outlay.plans.analysis import Analysis
from outlay.plans.maintenance import StoredBenchmarks, StoredLedger
from outlay.sources.inputs import InputFolder
from outlay.sources.store import Store

# Clean ledger columns required to compute recommendations.
_RECOMMENDATION_INPUT_COLUMNS = (
    *("row_no", "supplier_id", "supplier_name", "supplier_country", "item", "category"),
    *(
        "business_unit",
        "contract_status",
        "quantity",
        "unit_price",
        "line_spend",
        "order_date",
    ),
    *("on_time", "is_defect", "delay_days", "lead_time_days"),
)


def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger, then merge inserted, updated and cancelled lines into it."""
    inputs = InputFolder(spark, data_dir)
    ledger = StoredLedger(Store(spark, output_dir))
    ledger.load(inputs.table("po_lines"))
    ledger.merge(inputs.table("po_line_changes"))
    return ledger.lines()


def benchmark_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the benchmarks, refresh them from the change feed, and return changed peer groups."""
    inputs = InputFolder(spark, data_dir)
    raw_df = inputs.table("po_lines")
    stored_benchmarks = StoredBenchmarks(Store(spark, output_dir), inputs=inputs)
    stored_benchmarks.rebuild(raw_df)
    return stored_benchmarks.refresh(
        changes.apply_change_feed(raw_df, inputs.table("po_line_changes"))
    )


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers whose action, tier or risk band differs after applying the change feed."""
    inputs = InputFolder(spark, data_dir)
    raw_df = inputs.table("po_lines")
    changes_df = inputs.table("po_line_changes")

    def compute_recommendations(ledger_df: DataFrame) -> DataFrame:
        analysis = Analysis.of_raw(
            ledger_df, inputs=inputs, columns=_RECOMMENDATION_INPUT_COLUMNS
        )
        return analysis.needing_only(*benchmarks.LEVER_METRICS).recommended

    old_df, new_df = run_concurrently(
        spark,
        lambda: compute_recommendations(raw_df),
        lambda: compute_recommendations(
            stage(changes.apply_change_feed(raw_df, changes_df))
        ),
    )
    return changes.find_changed_suppliers(old_df, new_df)


def realized_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each category's savings opportunity the feed's new purchases realized."""
    inputs = InputFolder(spark, data_dir)
    raw_df = inputs.table("po_lines")
    changes_df = inputs.table("po_line_changes")
    analysis = Analysis.of_raw(raw_df, inputs=inputs)
    baseline_df, new_purchases_df = run_concurrently(
        spark,
        lambda: analysis.priced_lines,
        lambda: realization.extract_new_purchases(
            raw_df, changes_df, analysis.settings.quality
        ),
    )
    new_priced_df = benchmarks.priced_lines(
        analysis.with_region_tier(new_purchases_df), analysis.peer_prices
    )
    return realization.realized_savings(baseline_df, new_priced_df, analysis.settings)
