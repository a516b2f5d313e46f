"""Check the spend bridge, replacement options and realized savings against hand-computed values."""

import pytest

from outlay.operators.replacement import find_replacement_options
from outlay.queries.changes import realized_savings
from outlay.queries.spend import spend_bridge
from tests.ledgers import make_change, ledger, write_input_folder
from tests.support import assert_same_rows


def make_purchase(item, year, quantity, price):
    dates = {
        "order_date": f"{year}-03-01",
        "promised_date": None,
        "delivery_date": None,
    }
    return {"item": item, "quantity": quantity, "unit_price": price, **dates}


def test_spend_bridge_reconciles_year_over_year_change(spark, tmp_path):
    lines = ledger(
        make_purchase("bolt", 2023, 10.0, 100.0),
        make_purchase("bolt", 2024, 15.0, 110.0),
        make_purchase("nut", 2023, 4.0, 50.0),
        make_purchase("rivet", 2024, 3.0, 100.0),
        make_purchase(None, 2023, 1.0, 70.0),
        make_purchase(None, 2024, 1.0, 30.0),
        make_purchase("undated", "TBD", 1.0, 9.0),
        make_purchase("ancient", 2004, 1.0, 9.0),
    )
    result_df = spend_bridge(spark, write_input_folder(tmp_path, po_lines=lines))
    assert_same_rows(
        result_df.collect(),
        [
            (
                "fasteners",
                2024,
                1270.0,
                150.0,
                500.0,
                300.0,
                -200.0,
                -40.0,
                1980.0,
                110.0,
            )
        ],
    )


@pytest.mark.usefixtures("any_size")
def test_replacement_is_cheapest_eligible_supplier_in_same_tier(spark):
    recommendations_df = spark.createDataFrame(
        [
            ("out", "REPLACE", "MEDIUM"),
            ("risky", "MONITOR", "HIGH"),
            ("a", "NEGOTIATE", "MEDIUM"),
            ("b", "RETAIN", "LOW"),
        ],
        "supplier_id string, recommendation string, risk_band string",
    )
    tiered_lines_df = spark.createDataFrame(
        [
            ("out", "bolt", "HighCost", 4.0, 480.0),
            ("out", "bolt", "HighCost", 6.0, 720.0),
            ("out", "nut", "HighCost", 2.0, 10.0),
            ("out", None, "HighCost", 1.0, 1.0),
            ("risky", "bolt", "HighCost", 1.0, 50.0),
            ("b", "bolt", "HighCost", 3.0, 300.0),
            ("a", "bolt", "HighCost", 7.0, 700.0),
            ("a", "nut", "LowCost", 1.0, 1.0),
        ],
        "supplier_id string, item string, region_tier string, quantity double, line_spend double",
    )
    assert_same_rows(
        find_replacement_options(tiered_lines_df, recommendations_df).collect(),
        [
            ("out", "bolt", "HighCost", 10.0, 1200.0, 120.0, 2, "a", 100.0, -200.0),
            ("out", "nut", "HighCost", 2.0, 10.0, 5.0, 0, None, None, None),
        ],
    )


def test_only_valid_new_lines_count_towards_realized_savings(spark, tmp_path):
    off_contract = {"contract_status": "Off-Contract"}
    changes = [
        make_change(1, "N1"),
        make_change(1, "N1"),
        make_change(3, "N2", unit_price=105.0, **off_contract),
        make_change(2, "N2", unit_price=150.0, **off_contract),
        make_change(4, "L2", unit_price=130.0, **off_contract),
        make_change(5, "withdrawn", unit_price=130.0, cancelled=True, **off_contract),
        make_change(6, "mistyped", unit_price=10500.0, **off_contract),
        make_change(7, "faulty", quantity=0.0),
        make_change(8, "unknown item", item="rivet"),
    ]
    lines = ledger({}, {"unit_price": 120.0, **off_contract})
    result_df = realized_savings(
        spark, write_input_folder(tmp_path, po_lines=lines, po_line_changes=changes)
    )
    assert_same_rows(
        result_df.collect(),
        [
            (
                "fasteners",
                "contract_compliance",
                2200.0,
                200.0,
                2050.0,
                *expected_outcome(2050 / 11, 50.0),
            )
        ],
    )


def expected_outcome(expected_gap, remaining_gap):
    return (
        expected_gap,
        remaining_gap,
        expected_gap - remaining_gap,
        1 - remaining_gap / expected_gap,
    )
