"""End-to-end job tests against stored results, mostly run through the CLI."""

import csv
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from outlay import cli
from outlay.plans import audit, dashboard, export, phases
from outlay.plans.analysis import Analysis
from outlay.queries import reporting, runs, sql_reports
from outlay.settings import DEFAULTS, SettingsError
from outlay.sources.schema import LEDGER_COLUMNS
from outlay.sources.store import MissingResultError, Store
from outlay.sql.layer import REPORTS, SqlLayer
from outlay.streaming.intake import QualityMonitor
from tests.ledgers import make_change, make_dataframe, ledger, write_input_folder
from tests.support import assert_same_rows, get_sample_dir

RESULT_TABLES = """
    clean_ledger quality_report kpis consolidated_kpis spend_by_supplier spend_by_dimension
    spend_by_item spend_monthly_by_category spend_pareto category_supplier_concentration
    benchmark_reference supplier_item_premium supplier_price_position category_price_dispersion
    bu_price_position supplier_compliance compliance_by_dimension supplier_scorecard
    scorecard_weights supplier_risk category_concentration_risk item_source_concentration
    savings_register savings_by_lever payment_terms_opportunity supplier_recommendations
    recommendation_summary negotiation_priority top_negotiation_targets scenario_optimization
""".split()


def command(store, *args):
    return cli.main(
        [*args, "--data", get_sample_dir("sf0.001"), "--output", store.root]
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("run")))
    assert command(store, "run") == 0
    return store


def copy_finished_run(source_store, target_store, without=()):
    shutil.copytree(
        source_store.root, target_store.root, ignore=shutil.ignore_patterns(*without)
    )
    return target_store


def test_run_writes_all_result_tables(finished):
    assert set(RESULT_TABLES) <= set(finished.names())


def test_kpis_are_consistent(finished):
    kpis = finished.read_document(phases.KPI_DOCUMENT)
    n_suppliers = kpis["spend"]["supplier_count"]
    assert (
        len({kpis[part]["total_spend"] for part in ("spend", "compliance", "savings")})
        == 1
    )
    assert (
        sum(n for name, n in kpis["risk"].items() if name.endswith("_suppliers"))
        == n_suppliers
    )
    recommendation_kpis = kpis["recommendations"]
    assert (
        sum(n for name, n in recommendation_kpis.items() if name.startswith("n_"))
        == n_suppliers
    )
    assert len(kpis["data_quality"]["checks"]) == 12
    assert "modelled" in kpis["note"]
    for section, metric, value in finished.read("consolidated_kpis").collect():
        assert kpis[section][metric] == value


def test_rerun_on_repartitioned_input_replaces_partial_outputs(spark, finished, store):
    copy_finished_run(finished, store, without=["kpis", "savings_*"])
    (Path(urlparse(store.location("supplier_risk")).path) / "_SUCCESS").unlink()
    raw_df = spark.read.parquet(
        f"{get_sample_dir('sf0.001')}/po_lines.parquet"
    ).repartition(5, "item")

    rerun_df = phases.run_analysis(raw_df, store.root)
    assert_same_rows(rerun_df.collect(), finished.read("consolidated_kpis").collect())
    for name in ("supplier_risk", "savings_register", "negotiation_priority"):
        assert_same_rows(store.read(name).collect(), finished.read(name).collect())


def test_negotiation_targets_match_top_of_stored_ranking(finished):
    ranking_df = finished.read("negotiation_priority").filter("priority_rank <= 10")
    targets_df = finished.read("top_negotiation_targets")
    assert_same_rows(
        targets_df.select(
            "priority_rank", "supplier_id", "recommended_action"
        ).collect(),
        ranking_df.select("priority_rank", "supplier_id", "recommendation").collect(),
    )


def test_phase_uses_settings_file(finished, store, tmp_path):
    (tmp_path / "policy.toml").write_text("[compliance]\ntarget_rate = 0.1\n")
    copy_finished_run(finished, store)
    assert (
        command(
            store, "phase", "compliance", "--settings", str(tmp_path / "policy.toml")
        )
        == 0
    )
    kpis = store.read("compliance_kpis").first()
    assert (kpis.compliance_target, kpis.gap_to_target_spend) == (0.1, 0)


def test_out_of_order_programmes_fail_before_writing(finished, store):
    settings = DEFAULTS.override({"programmes": {"aggressive": {"levers": []}}})
    analysis = Analysis(finished.read(phases.CLEAN_LEDGER), settings)
    with pytest.raises(SettingsError, match="out of order"):
        phases.run_phase("scenarios", analysis, store)
    assert store.names() == []


def test_star_schema_keys_match_and_csv_round_trips(finished, store):
    copy_finished_run(finished, store)
    assert command(store, "star") == command(store, "star") == 0
    fact_df = store.read("fact_po_lines")
    for key in ("supplier_id", "category", "business_unit", "date_key"):
        dim_df = store.read(f"dim_{key.removesuffix('_id').removesuffix('_key')}")
        assert fact_df.join(dim_df, key).count() == fact_df.dropna(subset=key).count()

    names = {}
    for part_file in Path(
        store.read_document("star_schema")["dim_supplier"]["csv"]
    ).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            names |= {
                row["supplier_id"]: row["supplier_name"]
                for row in csv.DictReader(csv_file)
            }
    stored_df = store.read("dim_supplier").select("supplier_id", "supplier_name")
    assert names == dict(stored_df.collect())


def test_dashboard_requires_analysis_run(spark, store, capsys):
    store.write("raw_ledger", make_dataframe(spark, ledger({})))
    with pytest.raises(MissingResultError, match="run the analysis first"):
        dashboard.dashboard_panels(store)
    assert command(store, "refresh-dashboard") == 2
    assert "run the analysis first" in capsys.readouterr().err


def test_missing_table_produces_empty_panel(finished, store):
    copy_finished_run(finished, store, without=["supplier_risk", "savings_by_lever"])
    refreshed = dashboard.refresh_dashboard(store)
    panels = {row.panel for row in refreshed["dashboard_panels"].collect()}
    assert panels == set(dashboard.PANELS) - {"top_risk", "risk_bands"}
    assert set(dashboard.CHARTS) - set(refreshed) == {
        "lever_waterfall",
        "top_risk_suppliers",
    }


def test_audit_reports_tampered_results_without_modifying_store(spark, finished, store):
    def get_violations(audit_df):
        return {row.check_name: row.violations for row in audit_df.collect()}

    copy_finished_run(finished, store, without=["quality_report"])
    truncated_df = finished.read("spend_by_supplier").limit(3)
    truncated_df.write.mode("overwrite").parquet(store.location("spend_by_supplier"))
    versions_before = store.versions("*")
    baseline = get_violations(audit.audit_results(finished))
    actual = get_violations(
        runs.result_audit(spark, get_sample_dir("sf0.001"), store.root)
    )
    assert baseline["dq_score"] == baseline["supplier_total"] == 0
    assert actual == baseline | {"dq_score": 1, "supplier_total": 1}
    assert store.versions("*") == versions_before


def test_interrupted_rerun_leaves_previous_run_intact(spark, finished, store):
    copy_finished_run(finished, store)
    phases.run_cleaning(
        make_dataframe(spark, ledger({"supplier_id": "newcomer"})), store
    )
    fact_df = reporting.star_schema_export(spark, "unused", store.root)
    assert fact_df.count() == finished.read(phases.CLEAN_LEDGER).count()
    assert fact_df.join(store.read("dim_supplier"), "supplier_id", "anti").isEmpty()

    assert sql_reports.sql_layer_run(spark, "unused", store.root).first().po_lines == 1
    assert command(store, "phase", "spend") == 0
    run = phases.get_latest_run(store)
    assert run.read("spend_by_supplier").count() == 1 and not run.has("supplier_risk")


def test_clean_reads_merged_or_accepted_ledger(store, tmp_path):
    feed = [make_change(1, "L1", cancelled=True), make_change(2, "new")]
    rows = ledger({}, {}, {"quantity": 0.0})
    path_args = [
        "--data",
        write_input_folder(tmp_path, po_lines=rows, po_line_changes=feed),
    ]
    path_args += ["--output", store.root]

    def clean_and_get_ids(*options):
        assert cli.main(["clean", *options, *path_args]) == 0
        return sorted(
            line.po_line_id for line in store.read(phases.CLEAN_LEDGER).collect()
        )

    assert (
        cli.main(["merge", *path_args])
        == cli.main(["stream", "intake", *path_args])
        == 0
    )
    assert clean_and_get_ids() == ["L2", "new"]
    assert clean_and_get_ids("--ledger", "accepted") == ["L1", "L2"]


def test_exported_tables_are_sorted(finished, store):
    copy_finished_run(finished, store)
    assert command(store, "export-csv", *export.EXPORT_SORT_KEYS) == 0
    ranks = []
    for part_file in sorted(
        Path(store.location("negotiation_priority_csv")).glob("*.csv")
    ):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            ranks += [int(row["priority_rank"]) for row in csv.DictReader(csv_file)]
    assert ranks == list(range(1, store.read("negotiation_priority").count() + 1))


def test_single_query_writes_result_and_report(store):
    assert command(store, "query", "scorecard_weight_sweep") == 0
    evaluated = {
        row.weight_set for row in store.read("scorecard_weight_sweep_result").collect()
    }
    rejected = {row.weight_set for row in store.read("refused_weight_sets").collect()}
    assert evaluated and rejected and not evaluated & rejected


def test_exported_csv_round_trips_through_load_csv(finished, store):
    store.write("extract", finished.read(phases.CLEAN_LEDGER).select(*LEDGER_COLUMNS))
    assert command(store, "export-csv", "extract") == 0
    assert command(store, "load-csv", store.location("extract_csv")) == 0
    assert store.read("rejected_lines").isEmpty()
    loaded_df = store.read("raw_ledger").select(*LEDGER_COLUMNS)
    assert_same_rows(loaded_df.collect(), store.read("extract").collect())


def test_restarted_stream_does_not_reprocess_rows(finished, store):
    assert (
        command(store, "stream", "quality") == command(store, "stream", "quality") == 0
    )
    row_count = sum(day.raw_rows for day in QualityMonitor(store).result().collect())
    assert row_count == finished.read_document(phases.QUALITY_REPORT)["raw_rows"]


def test_sql_layers_in_same_session_are_isolated(finished):
    ledger_df = finished.read(phases.CLEAN_LEDGER)
    full_layer = SqlLayer(Analysis(ledger_df))
    empty_layer = SqlLayer(Analysis(ledger_df.limit(0)))
    assert full_layer.report("headline").first().po_lines == ledger_df.count()
    assert empty_layer.report("headline").first().po_lines == 0


def test_sql_command_exposes_all_three_views(finished, capsys):
    statement = """
        SELECT 'tiers agree' AS verdict
        FROM pos JOIN region_tier USING (supplier_country) JOIN pos_ext USING (row_no, region_tier)
        HAVING count(*) = (SELECT count(supplier_country) FROM pos)
    """
    assert command(finished, "sql", statement) == 0
    assert "tiers agree" in capsys.readouterr().out


def test_failed_report_is_listed_and_does_not_block_others(finished, store):
    layer = SqlLayer(Analysis(finished.read(phases.CLEAN_LEDGER).drop("delay_days")))
    assert list(layer.deliver(store)) == ["supplier_scorecard"]
    assert set(store.names()) == {f"sql_{name}" for name in REPORTS} - {
        "sql_supplier_scorecard"
    }
