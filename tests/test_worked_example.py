"""Test unpatched queries against hand-calculated results for a synthetic ledger.

The ledger has twenty lines of 1,000 bolts each and spans exactly four years. The overall and
on-contract median prices are both 100, and the lower quartile is 90.

| Supplier | Lines | Price | Spend   | Unit   | Terms      | Notes                 |
| A        | 6     | 90    | 540,000 | plant  | 2_10_NET30 | ordered in 2020       |
| B        | 8     | 100   | 800,000 | lab    | NET30      | one line is defective |
| C        | 6     | 120   | 720,000 | office | NET60      | two are off contract  |
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from outlay.queries.catalog import discover_queries
from tests.ledgers import ledger, write_input_folder
from tests.support import assert_same_rows

PRICE = "price_negotiation"
COMPLIANCE = "contract_compliance"
CONSOLIDATION = "supplier_consolidation"
DEMAND = "demand_aggregation"
# A 30-day payment extension at 9 percent on annual spend of 135,000 (A) and 200,000 (B),
# plus half of A's 2 percent early payment discount.
PAYMENT_VALUE = 998.630137 + 1479.452055 + 1350

EXPECTED_RESULTS = {
    "savings_register": (
        "supplier_id lever current_spend gross_gap savings_base",
        [
            ("C", PRICE, 480_000.0, 4 * 20_000.0, 40_000.0),
            ("C", COMPLIANCE, 240_000.0, 2 * 20_000.0, 20_000.0),
            ("B", CONSOLIDATION, 800_000.0, 8 * 10_000 * 0.6, 24_000.0),
            ("C", CONSOLIDATION, 720_000.0, 6 * 10_000 * 0.6, 18_000.0),
            ("A", DEMAND, 540_000.0, 8_100.0, 4_050.0),
            ("B", DEMAND, 800_000.0, 12_000.0, 6_000.0),
        ],
    ),
    "payment_terms_opportunity": (
        "lever payment_terms annual_spend working_capital_released annual_value",
        [
            ("dpo_extension", "2_10_NET30", 135_000.0, 11_095.890411, 998.630137),
            ("dpo_extension", "NET30", 200_000.0, 16_438.356164, 1479.452055),
            ("early_pay_discount", "2_10_NET30", 135_000.0, 0.0, 1350.0),
        ],
    ),
    "scenario_optimization": (
        "scenario addressable_spend cost_savings_period total_annual_value savings_pct_of_spend",
        [
            ("CONSERVATIVE", 720_000.0, 30_000.0, 7_500.0, 1.46),
            ("BASE", 2_240_000.0, 102_000.0, 25_500.0, 4.95),
            ("AGGRESSIVE", 2_240_000.0, 153_000.0, 38_250 + PAYMENT_VALUE, 7.43),
        ],
    ),
    "scenario_sweep": (
        "scenario cost_savings_period payment_terms_annual suppliers_affected",
        [
            ("all", 224_100 * 0.6, PAYMENT_VALUE, 3),
            ("strict", 0.0, 0.0, 0),
            ("buyer's pick", 100_100 * 0.5, 0.0, 3),
            ("nothing", 0.0, 0.0, 0),
        ],
    ),
    # B: 40 x 25,950 / 73,950 + 25 + 20 x 24.29 / 26.43. C: 40 + 25 x 180 / 260 + 20 + 15.
    "negotiation_priority": (
        "supplier_id performance_gap priority_score priority_rank",
        [("C", 26.43, 92.31, 1), ("B", 24.29, 57.42, 2), ("A", 0.0, 0.0, 3)],
    ),
    "scorecard_weight_sweep": (
        "supplier_id spi spi_rank performance_tier rank_gain",
        [("A", 100.0, 1, "A", 0), ("C", 83.33, 2, "B", 1), ("B", 50.0, 3, "D", -1)],
    ),
    "savings_reconciliation": (
        "lever line_gap register_gap sql_gap country_effect",
        [
            (PRICE, 80_000.0, 80_000.0, 80_000.0, 0.0),
            (COMPLIANCE, 40_000.0, 40_000.0, 40_000.0, 0.0),
            (CONSOLIDATION, 84_000.0, 84_000.0, 84_000.0, 0.0),
            (DEMAND, 20_100.0, 20_100.0, None, None),
        ],
    ),
    "savings_heatmap": (
        "supplier_name supplier_rank gross_gap",
        [("C", 1, 156_000.0), ("B", 2, 60_000.0), ("A", 3, 8_100.0)],
    ),
    "lever_waterfall": (
        "position gross_gap running_gap step_conservative step_base step_aggressive",
        [
            (1, 84_000.0, 84_000.0, *[21_000.0] * 3),
            (2, 80_000.0, 164_000.0, *[20_000.0] * 3),
            (3, 40_000.0, 204_000.0, *[10_000.0] * 3),
            (4, 20_100.0, 224_100.0, *[5_025.0] * 3),
            (5, 224_100.0, 224_100.0, *[56_025.0] * 3),
        ],
    ),
    # The ledger has one category, so each slice appears twice: for that category and in the rollup.
    "star_measures": (
        "order_year business_unit total_spend compliance_rate defect_rate supplier_count",
        2
        * [
            *[(year, "plant", 540_000.0, 1.0, 0.0, 1) for year in (2020, None)],
            *[(year, "lab", 800_000.0, 1.0, 1 / 8, 1) for year in (2024, None)],
            *[(year, "office", 720_000.0, 4 / 6, 0.0, 1) for year in (2024, None)],
            (2020, None, 540_000.0, 1.0, 0.0, 1),
            (2024, None, 1_520_000.0, 128 / 152, 1 / 14, 2),
            (None, None, 2_060_000.0, 182 / 206, 1 / 20, 3),
        ],
    ),
    "supplier_spend_curves": (
        "member supplier_id rank cum_share",
        [
            *[
                (member, supplier_id, 1, 1.0)
                for member, supplier_id in zip(("plant", "lab", "office"), "ABC")
            ],
            *[("2020", "A", 1, 1.0), ("2024", "B", 1, 80 / 152), ("2024", "C", 2, 1.0)],
            ("fasteners", "B", 1, 80 / 206),
            ("fasteners", "C", 2, 152 / 206),
            ("fasteners", "A", 3, 1.0),
        ],
    ),
}


def lines(supplier, unit_price, business_unit, payment_terms, count, **overrides):
    base_fields = {
        "supplier_id": supplier,
        "supplier_name": supplier,
        "quantity": 1000.0,
    }
    purchase_fields = {
        "unit_price": unit_price,
        "business_unit": business_unit,
        "payment_terms": payment_terms,
    }
    return [
        {**base_fields, **purchase_fields, "order_date": "2024-01-01", **overrides}
    ] * count


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = ledger(
        *lines("A", 90.0, "plant", "2_10_NET30", 6, order_date="2020-01-01"),
        *lines("B", 100.0, "lab", "NET30", 7),
        *lines("B", 100.0, "lab", "NET30", 1, quality_outcome="MAJOR_DEFECT"),
        *lines("C", 120.0, "office", "NET60", 4),
        *lines("C", 120.0, "office", "NET60", 2, contract_status="Off-Contract"),
    )
    weights = [("quality and compliance", 0.0, 0.0, 0.5, 0.5, 0.0)]
    input_dir = write_input_folder(
        tmp_path_factory.mktemp("worked"), po_lines=rows, weight_sets=weights
    )

    def run_query(name):
        return (
            discover_queries()[name](spark, input_dir)
            .select(*EXPECTED_RESULTS[name][0].split())
            .collect()
        )

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_results(results, name):
    assert_same_rows(results[name].result(), EXPECTED_RESULTS[name][1])
