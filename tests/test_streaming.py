"""Test that streaming jobs match batch results regardless of batching, input order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from outlay.distributed import lookup
from outlay.plans.analysis import Analysis
from outlay.queries.common import analyse, raw_ledger
from outlay.queries.definitions import build_sql_definition
from outlay.sources.keyed import KeyedTable
from outlay.sources.store import Store
from outlay.streaming.alerts import PriceAlerts
from outlay.streaming.intake import LedgerIntake, QualityMonitor
from outlay.streaming.totals import MonthlySpend, SupplierOperations
from tests.ledgers import (
    make_arrow_table,
    generate_dirty_tables,
    make_change,
    make_dataframe,
    ledger,
)
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_matches_sql,
    configured,
    load_duckdb,
)

# SQL definition name -> (source table, job factory, last table written in each micro-batch).
JOBS = {
    "stream_ledger_intake": (
        "po_lines",
        lambda store, _: LedgerIntake(store),
        "quarantined_lines",
    ),
    "stream_quality_monitor": (
        "po_lines",
        lambda store, _: QualityMonitor(store),
        "daily_quality",
    ),
    "stream_supplier_operations": (
        "po_lines",
        lambda store, _: SupplierOperations(store),
        "supplier_periods",
    ),
    "stream_monthly_spend": (
        "po_line_changes",
        lambda store, data_dir: MonthlySpend(store, raw_ledger(store.spark, data_dir)),
        "monthly_spend",
    ),
    "stream_price_alerts": (
        "po_line_changes",
        lambda store, data_dir: PriceAlerts(
            store, lambda: analyse(store.spark, data_dir)
        ),
        "price_alerts",
    ),
}


def write_feed_file(input_dir, table, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes_after_crash(
    spark, store, tmp_path, awkward_dir, monkeypatch, name
):
    source_table, create_job, last_output_table = JOBS[name]
    rows = generate_dirty_tables()[source_table]
    random.Random(2).shuffle(rows)
    input_dir = tmp_path / "inbox"
    original_upsert = KeyedTable.upsert

    def run_job():
        job = create_job(Store(spark, store.root), awkward_dir)
        return job.catch_up(str(input_dir), files_per_batch=1)

    def fail_before_last_write(keyed_table, *args, **kwargs):
        if keyed_table.name == last_output_table:
            raise ConnectionError("stopped on purpose")
        original_upsert(keyed_table, *args, **kwargs)

    write_feed_file(input_dir, source_table, rows[0::3])
    run_job()
    write_feed_file(input_dir, source_table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_before_last_write)
        run_job()
    write_feed_file(input_dir, source_table, rows[2::3])
    assert_matches_sql(
        run_job(), load_duckdb(awkward_dir).sql(build_sql_definition(name))
    )


def test_late_first_version_moves_line_between_accepted_and_quarantined(
    store, tmp_path
):
    invalid_original, valid_original, valid_duplicate, invalid_duplicate = ledger(
        {"quantity": 0.0},
        {},
        {"po_line_id": "L1"},
        {"po_line_id": "L2", "unit_price": None},
    )
    job = LedgerIntake(store)
    input_dir = tmp_path / "inbox"
    for rows, expected_accepted, expected_quarantined in (
        ([valid_duplicate, invalid_duplicate], "L1", ("L2", "missing_unit_price")),
        ([invalid_original, valid_original], "L2", ("L1", "nonpositive_quantity")),
    ):
        write_feed_file(input_dir, "po_lines", rows)
        job.catch_up(str(input_dir))
        assert job.accepted.read().select("po_line_id").collect() == [
            (expected_accepted,)
        ]
        assert job.quarantined.read().select("po_line_id", "status").collect() == [
            expected_quarantined
        ]


def test_monthly_total_is_deleted_when_no_lines_remain(spark, store, tmp_path):
    job = MonthlySpend(store, make_dataframe(spark, ledger({}, {"category": "tools"})))
    changes = [
        make_change(1, "L1", order_date="2021-07-15"),
        make_change(2, "L2", cancelled=True),
    ]
    write_feed_file(tmp_path / "inbox", "po_line_changes", changes)
    totals_df = job.catch_up(str(tmp_path / "inbox"))
    assert totals_df.collect() == [("2021-07", "fasteners", 1, 1000.0, 1000.0)]


def test_delivery_on_max_date_counts_in_three_periods(store, tmp_path):
    write_feed_file(
        tmp_path / "inbox", "po_lines", ledger({"delivery_date": "9999-12-31"})
    )
    periods = SupplierOperations(store).catch_up(str(tmp_path / "inbox")).collect()
    assert {period.end_month for period in periods} == {
        "9999-12",
        "10000-01",
        "10000-02",
    }


def test_price_alerts_reuse_stored_benchmarks_and_salt_hot_keys_in_feed(
    spark, store, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    original_hot_keys = lookup._hot_keys
    salt_counts = []
    baseline_df = make_dataframe(spark, ledger(*[{}] * 19, {"supplier_id": "S2"}))
    write_feed_file(
        input_dir, "po_line_changes", [make_change(0, "L1", unit_price=120.0)]
    )
    PriceAlerts(store, lambda: Analysis.of_raw(baseline_df)).catch_up(str(input_dir))

    def record_salt_counts(key_sizes_df):
        hot_keys_df = original_hot_keys(key_sizes_df)
        salt_counts.extend(row._salts for row in hot_keys_df.collect())
        return hot_keys_df

    monkeypatch.setattr(lookup, "_hot_keys", record_salt_counts)
    write_feed_file(
        input_dir,
        "po_line_changes",
        [make_change(n, "L1", unit_price=120.0) for n in range(100)],
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        alerts_df = PriceAlerts(store, pytest.fail).catch_up(str(input_dir))
    assert alerts_df.select("reference_price").collect() == [(100.0,)] * 100
    assert salt_counts == [4]
