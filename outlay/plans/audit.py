"""Reconciliation and sanity checks on the stored results of a run."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame

from outlay.functions.formulas import money_sum, named_exprs, is_in
from outlay.functions.literals import literal, create_literal_df
from outlay.operators.quality import ROW_ERRORS
from outlay.operators.recommendations import traits
from outlay.operators.spend import SPEND
from outlay.plans.phases import CLEAN_LEDGER, QUALITY_REPORT, get_latest_run
from outlay.settings import DEFAULTS, Settings
from outlay.sources.schema import CONTRACT_LABELS
from outlay.sources.store import Snapshot, Store

log = logging.getLogger(__name__)

REQUIRED_PHASES = ("spend", "benchmarking", "savings", "recommendations", "scenarios")

# Thresholds a run must meet to pass the audit.
MIN_QUALITY_SCORE = 95
TOTAL_TOLERANCE = 1e-6
MIN_BENCHMARK_COVERAGE = 0.5
MAX_SAVINGS_PERCENT = 25


def audit_results(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Return `checked` and `violations` row counts per check. Violations never fail the job."""
    run = get_latest_run(store)
    lines_df = run.read(CLEAN_LEDGER)
    total_spend = literal(lines_df.agg(*named_exprs(spend=SPEND)).first().spend)
    matches_total = f"abs(spend - {total_spend}) <= {TOTAL_TOLERANCE}D * {total_spend}"

    def sum_spend(breakdown_df: DataFrame) -> DataFrame:
        return breakdown_df.agg(*named_exprs(spend=money_sum("spend")))

    checks = {
        "clean_lines": (
            lines_df,
            f"{is_in('contract_status', CONTRACT_LABELS)}"
            f" AND NOT ({' OR '.join(ROW_ERRORS.values())})",
        ),
        "dq_score": (_read_quality_score(run), f"dq_score >= {MIN_QUALITY_SCORE}"),
        "supplier_total": (sum_spend(run.read("spend_by_supplier")), matches_total),
        "category_total": (
            sum_spend(run.read("spend_by_dimension").filter("dimension = 'category'")),
            matches_total,
        ),
        "coverage": (
            run.read("benchmarking_kpis"),
            f"benchmarkable_spend_share >= {MIN_BENCHMARK_COVERAGE}D",
        ),
        "register": (
            run.read("savings_register"),
            "savings_aggressive BETWEEN 0 AND current_spend",
        ),
        "scenarios": (
            run.read("scenario_optimization"),
            f"savings_pct_of_spend > 0 AND savings_pct_of_spend < {MAX_SAVINGS_PERCENT}",
        ),
        "replace": (
            run.read("supplier_recommendations")
            .filter("recommendation = 'REPLACE'")
            .select(*named_exprs(**_get_replacement_conditions(settings))),
            "risky OR (poor_quality AND poor_delivery AND dear)",
        ),
    }
    check_results = [
        df.agg(
            *named_exprs(
                check_name=f"'{name}'",
                checked="count(*)",
                violations=f"count_if(({condition}) IS NOT TRUE)",
            )
        )
        for name, (df, condition) in checks.items()
    ]
    return reduce(DataFrame.unionByName, check_results)


def _get_replacement_conditions(settings: Settings) -> dict[str, str]:
    conditions = traits(settings)
    return {
        name: conditions[name]
        for name in ("risky", "poor_quality", "poor_delivery", "dear")
    }


def _read_quality_score(run: Snapshot) -> DataFrame:
    """Read the data quality score. A missing report yields null, which fails the check."""
    if run.has(QUALITY_REPORT):
        score = run.read_document(QUALITY_REPORT)["dq_score"]
    else:
        score = None
        log.warning("%s holds no quality report", run.store.root)
    return create_literal_df(run.store.spark, [(score,)], {"dq_score": "double"})
