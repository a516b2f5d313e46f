import pyarrow.parquet as pq
import pytest

from outlay.operators.changes import apply_change_feed
from outlay.plans.maintenance import StoredBenchmarks, StoredLedger
from outlay.queries.changes import benchmark_refresh, recommendation_changes
from outlay.queries.definitions import build_sql_definition
from outlay.sources.inputs import InputFolder
from outlay.sources.schema import cast_ledger
from tests.ledgers import make_change, make_dataframe, ledger, write_input_folder
from tests.support import assert_matches_sql, assert_same_rows, load_duckdb


@pytest.fixture(scope="module")
def changed_dir(awkward_dir, tmp_path_factory):
    """Return an input directory with the edge-case ledger and its change feed merged in SQL."""
    data_dir = write_input_folder(tmp_path_factory.mktemp("changed"))
    merged = load_duckdb(awkward_dir).sql(f"""
        SELECT row_number() OVER () AS row_no, * EXCLUDE (origin, change_no),
            TIMESTAMP '2026-04-01' AS loaded_at
        FROM ({build_sql_definition("ledger_upsert")})
    """)
    pq.write_table(merged.to_arrow_table(), f"{data_dir}/po_lines.parquet")
    return data_dir


def fetch_rows_by_key(data_dir, query, num_key_columns=1):
    rows = load_duckdb(data_dir).sql(query).fetchall()
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def interleave_values(old, new, width):
    return [
        value
        for pair in zip(old or [None] * width, new or [None] * width)
        for value in pair
    ]


def test_merge_is_idempotent_and_independent_of_batch_order(spark, store, awkward_dir):
    inputs = InputFolder(spark, awkward_dir)
    changes_df = inputs.table("po_line_changes")
    stored_ledger = StoredLedger(store)
    stored_ledger.load(inputs.table("po_lines"))
    for batch_filter in ("change_no >= 200", "change_no < 90", "change_no < 250"):
        stored_ledger.merge(changes_df.filter(batch_filter))
    assert_matches_sql(
        stored_ledger.lines(),
        load_duckdb(awkward_dir).sql(build_sql_definition("ledger_upsert")),
    )


def test_stale_change_does_not_restore_cancelled_line(spark, store):
    stored_ledger = StoredLedger(store)
    stored_ledger.load(make_dataframe(spark, ledger({}, {})))
    for batch in (
        [make_change(5, "L1", cancelled=True), make_change(6, "new", cancelled=True)],
        [make_change(3, "L1"), make_change(4, "new")],
    ):
        stored_ledger.merge(make_dataframe(spark, batch, "po_line_changes"))
        stored_ledger.table.compact()
    assert [line.po_line_id for line in stored_ledger.lines().collect()] == ["L2"]

    stored_ledger.merge(
        make_dataframe(
            spark, [make_change(7, "L1"), make_change(8, "new")], "po_line_changes"
        )
    )
    origins = dict(stored_ledger.lines().select("po_line_id", "origin").collect())
    assert origins == {"L1": "updated", "L2": "ledger", "new": "inserted"}


def test_typed_ledger_accepts_changes_with_invalid_dates(spark):
    typed_df = cast_ledger(make_dataframe(spark, ledger({}, {})))
    changes_df = make_dataframe(
        spark,
        [make_change(9, "L2", order_date="TBD"), make_change(7, "new")],
        "po_line_changes",
    )
    merged_df = apply_change_feed(typed_df, changes_df).select(
        "row_no", "po_line_id", "order_date"
    )
    assert sorted(merged_df.collect()) == [
        (1, "L1", "2024-03-01"),
        (2, "L2", "TBD"),
        (10, "new", "2024-03-01"),
    ]


def test_incremental_benchmark_refresh_matches_full_rebuild(
    spark, store, awkward_dir, changed_dir
):
    benchmarks_sql = f"""
        SELECT item, region_tier, round(reference_price, 7), round(competitive_price, 7), n_txns,
            benchmarkable, n_suppliers
        FROM ({build_sql_definition("benchmark_reference")})
    """
    old = fetch_rows_by_key(awkward_dir, benchmarks_sql, 2)
    new = fetch_rows_by_key(changed_dir, benchmarks_sql, 2)
    expected = [
        (
            *group,
            (
                "added"
                if group not in old
                else "dropped" if group not in new else "changed"
            ),
            *interleave_values(old.get(group), new.get(group), 5)[:-2],
        )
        for group in old | new
        if old.get(group) != new.get(group)
    ]
    assert {row[2] for row in expected} == {"added", "dropped", "changed"}
    assert_same_rows(
        benchmark_refresh(spark, awkward_dir, store.root).collect(), expected
    )

    inputs = InputFolder(spark, awkward_dir)
    benchmarks = StoredBenchmarks(store, inputs=inputs)
    merged_df = apply_change_feed(
        inputs.table("po_lines"), inputs.table("po_line_changes")
    )
    assert (
        benchmarks.touched_items(merged_df).isEmpty()
        and benchmarks.refresh(merged_df).isEmpty()
    )
    # An item's category depends on row order, which the SQL merge does not preserve.
    rebuild_sql = f"SELECT * EXCLUDE (category) FROM ({build_sql_definition('benchmark_reference')})"
    assert_matches_sql(
        benchmarks.read().drop("category"), load_duckdb(changed_dir).sql(rebuild_sql)
    )


def test_empty_change_feed_leaves_benchmarks_unchanged(spark, tmp_path):
    assert benchmark_refresh(
        spark, write_input_folder(tmp_path, po_lines=ledger({}, {}))
    ).isEmpty()


def test_recommendation_changes_match_diff_of_full_analyses(
    spark, awkward_dir, changed_dir
):
    recommendations_sql = f"""
        SELECT supplier_id, recommendation, performance_tier, risk_band, spend
        FROM ({build_sql_definition("dim_supplier")})
    """
    old = fetch_rows_by_key(awkward_dir, recommendations_sql)
    new = fetch_rows_by_key(changed_dir, recommendations_sql)
    expected = [
        (*supplier, *interleave_values(old.get(supplier), new.get(supplier), 4))
        for supplier in old | new
        if old.get(supplier, ())[:3] != new.get(supplier, ())[:3]
    ]
    assert expected
    assert_same_rows(recommendation_changes(spark, awkward_dir).collect(), expected)
