"""Check that results stay correct for extreme amounts, row numbers and settings table sizes."""

from __future__ import annotations

import math

import pytest

from outlay.models import archetypes
from outlay.operators.changes import MAX_ROW_NO, apply_change_feed
from outlay.queries import savings, spend, sql_reports, streams, suppliers
from tests.ledgers import make_change, make_dataframe, ledger, write_input_folder


def worth(*amounts, **overrides):
    """Build one line per amount, all with the same unit price so that none is an outlier."""
    return [{"quantity": amount, "unit_price": 1.0, **overrides} for amount in amounts]


@pytest.mark.parametrize("order", [1, -1])
def test_sum_with_large_amount_preserves_cents(spark, tmp_path, order):
    data_dir = write_input_folder(
        tmp_path, po_lines=ledger(*worth(2e14, *[0.01] * 1000)[::order])
    )
    assert spend.spend_by_supplier(spark, data_dir).first().spend == 200_000_000_000_010
    report = sql_reports.sql_compliance_rollup(spark, data_dir).collect()
    assert [row.total_spend for row in report] == [200_000_000_000_010] * 2


def test_subtotals_preserve_cents_beyond_double_precision(spark, tmp_path):
    rows = [
        row for unit in range(8) for row in worth(1e15, 0.06, business_unit=str(unit))
    ]
    data_dir = write_input_folder(tmp_path, po_lines=ledger(*rows, *worth(0.1)))
    totals_df = spend.spend_by_dimension(spark, data_dir)
    assert totals_df.filter("dimension = 'category'").first().spend == 8e15 + 1


def test_extreme_amounts_are_summed_without_failing(spark, tmp_path):
    rows = [
        *worth(1e20, 1e20, item="a"),
        *worth(1e300, 1.0, item="b"),
        *worth(math.inf, item="c"),
    ]
    totals_df = spend.spend_by_item(
        spark, write_input_folder(tmp_path, po_lines=ledger(*rows))
    )
    assert dict(totals_df.select("item", "spend").collect()) == {
        "a": 2e20,
        "b": 1e300,
        "c": math.inf,
    }


def test_stream_retracts_large_amounts_exactly(spark, tmp_path):
    rows = ledger(*worth(1000.01, 4006381333931.0 * 5000, 1e30, math.inf))
    changes = [
        make_change(change_no, f"L{change_no}", cancelled=True)
        for change_no in (2, 3, 4)
    ]
    data_dir = write_input_folder(tmp_path, po_lines=rows, po_line_changes=changes)
    totals = streams.stream_monthly_spend(spark, data_dir).collect()
    assert totals == [("2024-03", "fasteners", 1, 1000.01, 1000.01)]


def test_sql_reports_round_half_up(spark, tmp_path):
    rows = [
        *worth(0.25, 0.25, category="a"),
        *worth(2.5, category="b"),
        *worth(2.49, category="c"),
    ]
    report_df = sql_reports.sql_category_profile(
        spark, write_input_folder(tmp_path, po_lines=ledger(*rows))
    )
    assert dict(report_df.select("category", "spend").collect()) == {
        "a": 1,
        "b": 3,
        "c": 2,
    }


def test_price_gap_is_evaluated_in_double_precision(spark, tmp_path):
    # The midpoint of the two contract prices is 40.239999999999995, just below the third price.
    off_contract = {"unit_price": 40.24, "contract_status": "Off-Contract"}
    rows = ledger({"unit_price": 40.23}, {"unit_price": 40.25}, off_contract)
    (gap,) = savings.savings_line_gaps(
        spark, write_input_folder(tmp_path, po_lines=rows)
    ).collect()
    assert gap.po_line_id == "L3" and 0 < gap.gap < 1e-12


def test_sweeps_support_large_parameter_grids(spark, tmp_path):
    expensive_line = {"supplier_id": "S2", "unit_price": 150.0, "quantity": 1000.0}
    data_dir = write_input_folder(
        tmp_path,
        po_lines=ledger(*[{"quantity": 1000.0}] * 19, expensive_line),
        scenario_grid=[(f"s{n}", 1.0, n / 8192, ["price"]) for n in range(10_001)],
        weight_sets=[(f"w{n}", 0.2, 0.2, 0.2, 0.2, 0.2) for n in range(10_001)],
    )
    savings_df = savings.scenario_sweep(spark, data_dir).select(
        "scenario", "cost_savings_period"
    )
    assert dict(savings_df.collect()) == {
        f"s{n}": 50_000 * (n < 4096) for n in range(10_001)
    }
    assert suppliers.scorecard_weight_sweep(spark, data_dir).count() == 10_001


def test_model_supports_many_archetypes(spark):
    features = [
        f"sin(id % 101 * {n + 1}) AS {name}"
        for n, name in enumerate(archetypes.FEATURES)
    ]
    training_df = spark.range(303).selectExpr(
        "string(id % 101) AS archetype", *features
    )
    assert len(archetypes.ArchetypeModel.fit(training_df).archetypes) == 101


@pytest.mark.parametrize(
    "last_row_no, first_change_no", [(MAX_ROW_NO, 5), (2, -(2**63))]
)
def test_inserts_are_appended_without_row_number_overflow(
    spark, last_row_no, first_change_no
):
    raw_df = make_dataframe(spark, ledger({}, {"row_no": last_row_no}))
    changes_df = make_dataframe(
        spark,
        [make_change(9, "later"), make_change(first_change_no, "new")],
        "po_line_changes",
    )
    merged = (
        apply_change_feed(raw_df, changes_df).select("row_no", "po_line_id").collect()
    )
    assert sorted(merged) == [(1, "L1"), (2, "L2"), (3, "new"), (4, "later")]
