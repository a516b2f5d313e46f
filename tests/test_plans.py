"""Test the physical plan properties that keep jobs efficient at scale."""

import random
import re

import pytest

from outlay.distributed import staging
from outlay.distributed.limits import MAX_BROADCAST_BYTES_KEY
from outlay.distributed.lookup import Lookup
from outlay.models.price_effects import estimate_supplier_price_effects
from outlay.operators.benchmarks import CONTRACT_METRICS, LEVER_METRICS
from outlay.operators.changes import apply_change_feed
from outlay.operators.quality import LedgerValidator
from outlay.operators.scenarios import Scenario, build_scenario_table
from outlay.queries.changes import benchmark_refresh
from outlay.queries.common import analyse
from outlay.queries.quality import clean_ledger, dq_report
from outlay.queries.runs import full_analysis_run
from outlay.queries.spend import spend_by_item
from outlay.settings import DEFAULTS
from outlay.sources.extracts import read_extract_lines
from outlay.sources.inputs import InputFolder
from tests.ledgers import make_change, ledger, write_input_folder
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_same_rows,
    configured,
    get_sample_dir,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def analysis(spark):
    return analyse(spark, get_sample_dir("sf0.001"))


@pytest.fixture
def executed(spark, monkeypatch):
    """Record the physical plan of every Parquet write, collect and count run by the test."""
    plans, empty_df = [], spark.range(0)

    def wrap_action(action, get_df):
        def wrapper(self, *args):
            execution = get_df(self)._jdf.queryExecution()
            plans.append(
                spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            )
            return action(self, *args)

        return wrapper

    for cls, action, get_df in (
        (type(empty_df.write), "parquet", lambda writer: writer._df),
        (type(empty_df), "collect", lambda df: df),
        (type(empty_df), "count", lambda df: df.groupBy().count()),
    ):
        monkeypatch.setattr(cls, action, wrap_action(getattr(cls, action), get_df))
    return plans


@pytest.fixture
def shuffled_bytes(spark):
    """Return a callable that reports the shuffle bytes written since the test started."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline = get_total_shuffle_bytes()
    return lambda: get_total_shuffle_bytes() - baseline


@pytest.fixture(scope="module")
def bulky(spark, tmp_path_factory):
    """Write 1,000 ledger lines with 4 MB of random, incompressible order IDs, and two changes."""
    rng = random.Random(3)
    lines = ledger(*({"po_id": rng.randbytes(2000).hex()} for _ in range(1000)))
    feed = [make_change(1, "L1", cancelled=True), make_change(2, "L2", quantity=5.0)]
    data_dir = write_input_folder(
        tmp_path_factory.mktemp("bulky"), po_lines=lines, po_line_changes=feed
    )
    return InputFolder(spark, data_dir)


def get_ledger_scan_columns(plan):
    """Return the set of columns read by each raw ledger scan in the plan."""
    schemas = re.findall(
        r"po_lines\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("query", [clean_ledger, dq_report])
def test_cleaning_scans_raw_ledger_at_most_five_times(spark, executed, query):
    query(spark, get_sample_dir("sf0.001")).collect()
    assert 3 <= len(get_ledger_scan_columns("".join(executed))) <= 5


def test_spend_breakdown_prunes_columns_at_scale(spark, executed):
    with configured(spark, LARGE_SCALE_CONFIG):
        spend_by_item(spark, get_sample_dir("sf0.001")).collect()
    query_cols = {"row_no", "item", "category", "quantity", "unit_price"}
    validation_cols = {
        "po_line_id",
        "supplier_id",
        "supplier_name",
        "order_date",
        "delivery_date",
    }
    assert (
        set().union(*get_ledger_scan_columns("".join(executed)))
        == query_cols | validation_cols
    )
    assert "category" not in set().union(
        *get_ledger_scan_columns("".join(executed[:-1]))
    )


def test_full_run_shares_clean_ledger_scans(spark, executed):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        full_analysis_run(spark, get_sample_dir("sf0.001"))
    assert 1 <= len(re.findall(r"Location: .*/clean_ledger/", "".join(executed))) <= 12


def test_year_filter_prunes_ledger_partitions(spark, plan_of):
    plan = plan_of(
        clean_ledger(spark, get_sample_dir("sf0.001")).filter("order_year = 2024")
    )
    assert re.search(r"PartitionFilters: .*order_year#\d+ = 2024", plan)


def test_extract_line_numbering_does_not_shuffle_raw_text(spark, executed, tmp_path):
    (tmp_path / "a.csv").write_text("one\ntwo\n")
    assert len(read_extract_lines(spark, str(tmp_path)).collect()) == 2
    assert not re.search(r"\) Exchange\nInput .*raw_line", "".join(executed))


def test_scenarios_share_single_scan(spark, analysis, plan_of):
    scenarios = [
        Scenario(f"s{step}", 0.5, step / 100, ["price", "demand"]) for step in range(40)
    ]
    assert (
        len(
            get_ledger_scan_columns(
                plan_of(analysis.what_if(build_scenario_table(spark, scenarios)))
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "figures", [CONTRACT_METRICS, (*LEVER_METRICS, "item_category")]
)
def test_peer_metrics_share_single_scan(analysis, plan_of, monkeypatch, figures):
    plans, stage = [], staging.stage
    monkeypatch.setattr(
        staging, "stage", lambda df: plans.append(plan_of(df)) or stage(df)
    )
    assert not analysis.needing_only(*figures).peer_groups.is_empty
    assert [len(get_ledger_scan_columns(plan)) for plan in plans] == [1]
    assert ("supplier_id" in get_ledger_scan_columns(plans[0])[0]) == (
        "n_suppliers" in figures
    )


@pytest.mark.parametrize("frequency", ["count", None])
def test_large_lookup_broadcasts_only_bounded_hot_key_list(spark, plan_of, frequency):
    fact_df = spark.range(3000).selectExpr(
        "id AS row_no", "IF(id < 1000, 0, id) AS key"
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        joined_df = Lookup.build(
            fact_df.groupBy("key").count(), ["key"], frequency
        ).attach(fact_df)
        plan = plan_of(joined_df)
        assert joined_df.count() == 3000
    broadcasts = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert broadcasts
    assert all(
        re.findall(r"(\w+)#", columns) == ["_key_hash", "_salts"]
        for columns in broadcasts
    )


def test_extra_price_effect_iterations_add_no_broadcasts(analysis, executed):
    premiums_df = staging.stage(analysis.item_premiums)
    job_counts = []
    broadcast_counts = []
    for tolerance in (float("inf"), 0.1):
        executed.clear()
        estimate_supplier_price_effects(premiums_df, tolerance)
        job_counts.append(len(executed))
        broadcast_counts.append("".join(executed).count(") BroadcastExchange"))
    assert job_counts[1] > job_counts[0]
    assert broadcast_counts[1] == broadcast_counts[0]


def test_merge_and_clean_shuffle_few_full_rows_at_scale(spark, bulky, shuffled_bytes):
    with configured(spark, LARGE_SCALE_CONFIG):
        merged_df = staging.stage(
            apply_change_feed(bulky.table("po_lines"), bulky.table("po_line_changes"))
        )
        validator = LedgerValidator(merged_df, DEFAULTS.quality)
        assert (
            len(validator.clean.collect()) == validator.clean_for_reuse().count() == 999
        )
    assert 0 < shuffled_bytes() < 1_000_000


@pytest.mark.parametrize("how", ["left", "anti"])
def test_rows_bypassing_lookup_are_not_dropped_or_duplicated(spark, how):
    lookup_df = spark.range(0, 5000, 10).selectExpr(
        "nullif(id, 0) AS key", "-id AS figure"
    )
    fact_df = spark.range(10_000).selectExpr(
        "id AS row_no", "nullif(id % 5000, 0) AS key"
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        joined_df = Lookup.build(lookup_df, ["key"]).attach_to_few(fact_df, how)
        assert_same_rows(
            joined_df.collect(), fact_df.join(lookup_df, "key", how).collect()
        )


def test_benchmark_refresh_filters_items_without_shuffling_full_rows(
    spark, bulky, shuffled_bytes
):
    with configured(spark, LARGE_SCALE_CONFIG):
        (change,) = benchmark_refresh(spark, bulky.root).collect()
    assert (change.status, change.old_n_txns, change.new_n_txns) == (
        "changed",
        1000,
        999,
    )
    assert 0 < shuffled_bytes() < 1_000_000


def test_totals_shuffle_large_ledger_once_without_descriptive_columns(
    spark, analysis, executed
):
    fresh_analysis = analysis.needing_only(*LEVER_METRICS)
    with configured(spark, LARGE_SCALE_CONFIG):
        fresh_analysis.prepare("scores", "register", "programmes")
    shuffles = re.findall(r"\) Exchange\nInput .*line_spend#.*", "".join(executed))
    assert len(shuffles) == 1
    assert not re.search("po_line_id|supplier_name|row_no", shuffles[0])


def test_lookup_uses_shuffled_hash_join_when_partitions_fit(spark, plan_of):
    fact_df = spark.range(3000).selectExpr(
        "id AS row_no", "IF(id < 1000, 0, id) AS key"
    )
    key_counts_df = fact_df.groupBy("key").count()
    with configured(spark, LARGE_SCALE_CONFIG | {MAX_BROADCAST_BYTES_KEY: "20000"}):
        joined_df = Lookup.build(key_counts_df, ["key"], "count").attach(fact_df)
        assert "ShuffledHashJoin" in plan_of(joined_df)
        assert_same_rows(
            joined_df.collect(), fact_df.join(key_counts_df, "key").collect()
        )


@pytest.mark.parametrize("limit", [0, 1000, 10_000])
def test_hot_key_rows_are_not_shuffled(spark, shuffled_bytes, limit):
    fact_df = spark.range(10_000).selectExpr(
        "id AS row_no",
        "nullif(IF(id < 100, id, -1), 7) AS key",
        "sha2(string(id), 512) AS load",
    )
    lookup_df = (
        fact_df.groupBy("key").count().selectExpr("*", "repeat('x', 1000) AS note")
    )
    with configured(spark, LARGE_SCALE_CONFIG | {MAX_BROADCAST_BYTES_KEY: str(limit)}):
        lookup = Lookup.build(lookup_df, ["key"], "count")
        joined_rows = lookup.attach_by_frequency(fact_df, ["count"]).collect()
    assert (shuffled_bytes() < 300_000) == (limit > 0)
    assert_same_rows(joined_rows, fact_df.join(lookup_df.drop("note"), "key").collect())
