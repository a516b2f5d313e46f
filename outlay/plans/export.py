"""Export a run's stored results as a star schema and as CSV files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.concurrency import run_concurrently
from outlay.operators import star
from outlay.plans.phases import CLEAN_LEDGER, get_latest_run
from outlay.sources.store import Store

log = logging.getLogger(__name__)

NEEDED_PHASES = ("benchmarking", "recommendations")
MANIFEST = "star_schema"

# Space-separated sort keys that order each export for readability; "-" means descending.
EXPORT_SORT_KEYS = {
    "clean_ledger": "row_no",
    "spend_by_supplier": "-spend supplier_id",
    "spend_by_dimension": "dimension -spend member",
    "spend_by_item": "-spend category item",
    "spend_monthly_by_category": "order_month category",
    "spend_pareto": "dimension rank",
    "category_supplier_concentration": "-supplier_hhi category",
    "benchmark_reference": "item region_tier",
    "supplier_item_premium": "-excess_spend_vs_reference supplier_id category item region_tier",
    "supplier_price_position": "-excess_spend_vs_reference supplier_id",
    "category_price_dispersion": "category",
    "bu_price_position": "-excess_spend_vs_reference business_unit",
    "supplier_compliance": "-off_contract_spend supplier_id",
    "compliance_by_dimension": "dimension -off_contract_spend member",
    "supplier_scorecard": "spi_rank -spi supplier_id",
    "supplier_risk": "-composite_risk supplier_id",
    "category_concentration_risk": "-supplier_hhi category",
    "item_source_concentration": "n_suppliers -spend item",
    "savings_register": "-savings_base supplier_id category lever",
    "savings_by_lever": "-savings_base lever",
    "payment_terms_opportunity": "lever payment_terms",
    "supplier_recommendations": "recommendation -spend supplier_id",
    "recommendation_summary": "-spend recommendation",
    "negotiation_priority": "priority_rank",
    "top_negotiation_targets": "priority_rank",
    "scenario_optimization": "cost_savings_period capture_rate scenario",
}


def export_csv(store: Store, name: str) -> str:
    """Export a stored table to CSV, globally sorted by its `EXPORT_SORT_KEYS` entry, if any."""
    df = store.read(name)
    if sort_cols := [
        F.expr(key).asc_nulls_last() for key in EXPORT_SORT_KEYS.get(name, "").split()
    ]:
        df = df.orderBy(*sort_cols)
    return store.write_csv(f"{name}_csv", df)


def export_star_schema(store: Store) -> dict[str, DataFrame]:
    """Write the fact table and four dimensions as Parquet and as CSV, and return them.

    The `star_schema` manifest is written last and points BI tools to a consistent set of paths.
    """
    run = get_latest_run(store)
    lines_df = run.read(CLEAN_LEDGER)
    tables = store.write_all(
        fact_po_lines=lambda: star.fact_po_lines(lines_df),
        dim_supplier=lambda: star.dim_supplier(
            lines_df, run.read("supplier_recommendations")
        ),
        dim_category=lambda: star.build_dim_category(
            lines_df, run.read("category_price_dispersion")
        ),
        dim_business_unit=lambda: star.build_dim_business_unit(lines_df),
        dim_date=lambda: star.build_dim_date(lines_df),
    )
    csv_tasks = [
        partial(store.write_csv, f"{name}_csv", df) for name, df in tables.items()
    ]
    manifest = {
        name: {"parquet": store.location(name), "csv": csv_path}
        for name, csv_path in zip(tables, run_concurrently(store.spark, *csv_tasks))
    }
    store.write_document(MANIFEST, manifest)
    log.info("exported the star schema: %s", manifest)
    return tables
