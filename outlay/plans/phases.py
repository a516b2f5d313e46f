"""The phases of an analysis run. Each writes its tables and returns a single row of KPIs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from outlay.distributed.concurrency import run_concurrently
from outlay.distributed.staging import MetricsObserver, stage
from outlay.functions.literals import create_literal_df
from outlay.functions.summaries import cross_join_summaries
from outlay.operators import (
    benchmarks,
    compliance,
    negotiation,
    quality,
    recommendations,
    risk,
    savings,
    scenarios,
    scorecard,
    sourcing,
    spend,
    suppliers,
)
from outlay.plans.analysis import Analysis
from outlay.settings import DEFAULTS, Settings, SettingsError
from outlay.sources.inputs import InputFolder
from outlay.sources.store import MissingResultError, Snapshot, Store

log = logging.getLogger(__name__)

CLEAN_LEDGER = "clean_ledger"
QUALITY_REPORT = "quality_report"
QUALITY_KPIS = "data_quality_kpis"
KPI_DOCUMENT = "kpis"
# Manifests are written last and list the output versions of a cleaning step or a run.
CLEANING_MANIFEST = "cleaning_manifest"
RUN_MANIFEST = "run_manifest"

SAVINGS_DISCLAIMER = (
    "Savings are modelled opportunities, not money that has been saved."
)


def run_cleaning(
    raw_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    inputs: InputFolder | None = None,
) -> Analysis:
    """Write the clean ledger and quality report, and return an analysis of the stored ledger."""
    validator = quality.LedgerValidator(raw_df, settings.quality)
    observer = MetricsObserver(**quality.FLAG_COUNTS)
    valid_df = quality.to_clean_lines(
        observer.attach(validator.judged).filter("NOT removed")
    )
    lines_df, amendment_count = run_concurrently(
        store.spark,
        lambda: store.write(CLEAN_LEDGER, valid_df, partition_by=["order_year"]),
        validator.amendments.count,
    )
    counts = observer.read(otherwise_from=validator.judged)
    counts[quality.EXACT_DUPLICATE_CHECK] = (
        counts["duplicate_po_line_id"] - amendment_count
    )
    counts_df = create_literal_df(
        store.spark, [counts.values()], dict.fromkeys(counts, "bigint")
    )
    _write_quality_report(counts_df, store)
    output_names = (CLEAN_LEDGER, QUALITY_KPIS, QUALITY_REPORT)
    store.write_document(
        CLEANING_MANIFEST, {name: store.written[name] for name in output_names}
    )
    return Analysis(lines_df, settings, inputs, validator.largest_item)


def _write_quality_report(counts_df: DataFrame, store: Store) -> None:
    summary, checks = run_concurrently(
        store.spark,
        lambda: store.write(QUALITY_KPIS, quality.build_quality_summary(counts_df))
        .first()
        .asDict(),
        lambda: [
            check.asDict() for check in quality.quality_report(counts_df).collect()
        ],
    )
    store.write_document(QUALITY_REPORT, {**summary, "checks": checks})
    log.info("cleaned the ledger: %s", summary)


def stored_analysis(
    store: Store, settings: Settings = DEFAULTS, inputs: InputFolder | None = None
) -> Analysis:
    """Return an analysis of the latest clean ledger in `store`."""
    if not store.has(CLEANING_MANIFEST):
        raise MissingResultError(
            f"{store.root} holds no {CLEAN_LEDGER}; clean a ledger first"
        )
    return Analysis(
        store.snapshot(CLEANING_MANIFEST).read(CLEAN_LEDGER), settings, inputs
    )


def get_latest_run(store: Store) -> Snapshot:
    """Return a snapshot of the latest committed run: a clean ledger and its derived results."""
    if not store.has(RUN_MANIFEST):
        raise MissingResultError(
            f"{store.root} holds no finished run; run the analysis first"
        )
    return store.snapshot(RUN_MANIFEST)


def commit_run(store: Store) -> None:
    """Commit the store's writes as the latest run, keeping earlier results for the same ledger."""
    cleaning_manifest = store.read_document(CLEANING_MANIFEST)
    previous_run = store.read_document(RUN_MANIFEST) if store.has(RUN_MANIFEST) else {}
    folders = (
        (previous_run if cleaning_manifest.items() <= previous_run.items() else {})
        | store.written
        | cleaning_manifest
    )
    manifest_names = (CLEANING_MANIFEST, RUN_MANIFEST)
    store.write_document(
        RUN_MANIFEST,
        {name: folders[name] for name in sorted(folders) if name not in manifest_names},
    )


def _spend(analysis: Analysis, store: Store) -> DataFrame:
    cube_df, supplier_items_df = analysis.prepare("cube", "offers")
    tables = store.write_all(
        spend_by_supplier=lambda: suppliers.spend_by_supplier(analysis.profiles),
        spend_by_dimension=lambda: spend.spend_by_dimension(cube_df),
        spend_by_item=lambda: spend.spend_by_item(supplier_items_df),
        spend_monthly_by_category=lambda: spend.spend_monthly_by_category(cube_df),
        spend_pareto=lambda: analysis.pareto,
        spend_totals=lambda: spend.compute_spend_kpis(
            analysis.lines, cube_df, supplier_items_df
        ),
        category_supplier_concentration=lambda: analysis.category_concentration.select(
            "category", "supplier_hhi", "n_suppliers"
        ),
    )
    return cross_join_summaries(
        tables["spend_totals"], spend.compute_concentration_kpis(tables["spend_pareto"])
    )


def _run_benchmarking(analysis: Analysis, store: Store) -> DataFrame:
    item_premiums_df, profiles_df, ledger_stats = analysis.prepare(
        "item_premiums", "profiles", "span"
    )
    reference_df, premiums_df, _ = store.write_all(
        benchmark_reference=lambda: analysis.benchmark_reference,
        supplier_item_premium=lambda: benchmarks.add_supplier_names_to_premiums(
            item_premiums_df, profiles_df
        ),
        bu_price_position=lambda: benchmarks.compute_business_unit_price_position(
            analysis.benchmarked_purchases
        ),
    ).values()
    positions_df, _ = store.write_all(
        supplier_price_position=lambda: suppliers.with_supplier_names(
            benchmarks.price_positions(premiums_df, analysis.settings.benchmark),
            profiles_df,
        ),
        category_price_dispersion=lambda: benchmarks.category_price_dispersion(
            reference_df, premiums_df
        ),
    ).values()
    return benchmarks.compute_benchmark_kpis(
        reference_df, premiums_df, positions_df, ledger_stats.spend
    )


def _run_compliance(analysis: Analysis, store: Store) -> DataFrame:
    purchases_df, profiles_df = analysis.prepare("purchases", "profiles")
    spend_df = analysis.cells(*compliance.DIMENSION_KEYS)
    exposure_df = stage(
        compliance.compute_maverick_exposure(compliance.maverick_lines(purchases_df))
    )
    supplier_compliance_df, _ = store.write_all(
        supplier_compliance=lambda: compliance.supplier_compliance(
            profiles_df, exposure_df
        ),
        compliance_by_dimension=lambda: compliance.compliance_by_dimension(
            spend_df, exposure_df
        ),
    ).values()
    return compliance.compliance_kpis(
        spend_df, supplier_compliance_df, exposure_df, analysis.settings.compliance
    )


def _run_scorecard(analysis: Analysis, store: Store) -> DataFrame:
    scorecard_df = store.write(
        "supplier_scorecard", scorecard.scorecard(analysis.scores)
    )
    weights = asdict(analysis.settings.scorecard.weights)
    store.write_document("scorecard_weights", weights)
    log.info("scored suppliers with the weights %s", weights)
    return scorecard.compute_scorecard_kpis(scorecard_df)


def _risk(analysis: Analysis, store: Store) -> DataFrame:
    supplier_risk_df, category_risk_df, item_sourcing_df = store.write_all(
        supplier_risk=lambda: analysis.supplier_risk,
        category_concentration_risk=lambda: analysis.category_concentration,
        item_source_concentration=lambda: sourcing.summarize_item_sourcing(
            analysis.offers
        ),
    ).values()
    return risk.compute_risk_kpis(
        supplier_risk_df, category_risk_df, item_sourcing_df, analysis.settings.risk
    )


def _run_savings(analysis: Analysis, store: Store) -> DataFrame:
    register_df, payment_terms_df, _ = store.write_all(
        savings_register=lambda: analysis.register,
        payment_terms_opportunity=lambda: analysis.payment_terms,
        savings_by_lever=lambda: savings.savings_by_lever(analysis.register),
    ).values()
    return savings.compute_savings_kpis(register_df, payment_terms_df, analysis.span)


def _run_recommendations(analysis: Analysis, store: Store) -> DataFrame:
    recommendations_df, _ = store.write_all(
        supplier_recommendations=lambda: analysis.recommended,
        recommendation_summary=lambda: recommendations.recommendation_summary(
            analysis.recommended
        ),
    ).values()
    return recommendations.compute_recommendation_kpis(recommendations_df)


def _run_negotiation(analysis: Analysis, store: Store) -> DataFrame:
    settings = analysis.settings.negotiation
    targets_df, _ = store.write_all(
        top_negotiation_targets=lambda: negotiation.select_top_targets(
            analysis.priority_scores, settings
        ),
        negotiation_priority=lambda: negotiation.rank_by_priority(
            analysis.priority_scores
        ),
    ).values()
    return negotiation.compute_negotiation_kpis(
        targets_df, analysis.span.spend, settings
    )


def _run_scenarios(analysis: Analysis, store: Store) -> DataFrame:
    programmes_df = stage(analysis.programmes)
    kpis = scenarios.compute_scenario_kpis(programmes_df).first()
    if not kpis.conservative_period <= kpis.base_period <= kpis.aggressive_period:
        raise SettingsError(
            f"the programmes' savings are out of order: {kpis.asDict()}"
        )
    return scenarios.compute_scenario_kpis(
        store.write("scenario_optimization", programmes_df)
    )


PHASES: Mapping[str, Callable[[Analysis, Store], DataFrame]] = {
    "spend": _spend,
    "benchmarking": _run_benchmarking,
    "compliance": _run_compliance,
    "scorecard": _run_scorecard,
    "risk": _risk,
    "savings": _run_savings,
    "recommendations": _run_recommendations,
    "negotiation": _run_negotiation,
    "scenarios": _run_scenarios,
}


def run_phase(phase: str, analysis: Analysis, store: Store) -> DataFrame:
    """Write one phase's tables, then write its KPIs to `<phase>_kpis` and return them."""
    kpis = store.write(f"{phase}_kpis", PHASES[phase](analysis, store))
    log.info("stored the %s tables in %s", phase, store.root)
    return kpis


def run_phases(
    phases: Collection[str], analysis: Analysis, store: Store
) -> dict[str, DataFrame]:
    """Run phases concurrently, computing their shared dependencies only once."""
    analysis = replace(analysis, shared=len(phases) > 1)
    tasks = [partial(run_phase, phase, analysis, store) for phase in phases]
    return dict(zip(phases, run_concurrently(store.spark, *tasks)))


def run_analysis(
    raw_df: DataFrame,
    output_dir: str | None,
    settings: Settings = DEFAULTS,
    inputs: InputFolder | None = None,
) -> DataFrame:
    """Run every phase on a raw ledger and return all KPIs as `section, metric, value` rows.

    The manifest is written last; until then, `get_latest_run` returns the complete previous run.
    Rerunning replaces every result, whether or not the previous run finished.
    """
    store = Store(raw_df.sparkSession, output_dir)
    analysis = run_cleaning(raw_df, store, settings, inputs)
    sections = {"data_quality": store.read(QUALITY_KPIS)}
    sections |= run_phases(PHASES, analysis, store)

    metrics_df = reduce(
        DataFrame.unionByName, map(_unpivot_kpis, sections, sections.values())
    )
    consolidated_df, *kpi_rows = run_concurrently(
        store.spark,
        lambda: store.write("consolidated_kpis", metrics_df),
        *(kpis.first for kpis in sections.values()),
    )
    document = {section: row.asDict() for section, row in zip(sections, kpi_rows)}
    document["data_quality"] = store.read_document(QUALITY_REPORT)
    store.write_document(
        KPI_DOCUMENT,
        {"note": SAVINGS_DISCLAIMER, "settings": asdict(settings), **document},
    )
    commit_run(store)
    return consolidated_df


def _unpivot_kpis(section: str, kpis: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in kpis.columns)
    return kpis.selectExpr(
        f"'{section}' AS section",
        f"stack({len(kpis.columns)}, {stack_args}) AS (metric, value)",
    )
