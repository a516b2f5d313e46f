from collections import defaultdict
from operator import itemgetter
from statistics import median

import pytest

from outlay.operators import outliers
from outlay.operators.quality import CHECKS, LedgerValidator
from outlay.queries.quality import iterated_price_outliers
from outlay.settings import QualityRules
from outlay.sources.schema import SchemaError, cast_ledger
from tests.ledgers import make_dataframe, ledger
from tests.support import assert_same_rows, load_duckdb, get_sample_dir

QUALITY_CHECK_CASES = [
    ({}, set()),
    ({"po_line_id": "L1"}, {"duplicate_po_line_id", "exact_duplicate_rows"}),
    ({"po_line_id": "L1", "quantity": 11.0}, {"duplicate_po_line_id"}),
    ({"supplier_name": None}, {"missing_supplier"}),
    ({"po_line_id": "L4"}, {"duplicate_po_line_id"}),
    ({"unit_price": float("nan")}, {"missing_unit_price"}),
    ({"quantity": None}, {"nonpositive_quantity"}),
    ({"unit_price": 0.0}, {"nonpositive_unit_price"}),
    ({"delivery_date": "2024-02-29"}, {"delivery_before_order"}),
    ({"delivery_date": "2024-03-01"}, set()),
    ({"order_date": "2024-02-30"}, {"missing_or_unparseable_date"}),
    ({"delivery_date": "2024-07-09"}, set()),
    ({"delivery_date": "2024-07-10"}, {"delivery_slip_gt_120d"}),
    ({"unit_price": 400.0}, set()),
    ({"unit_price": 400.01}, {"extreme_unit_price_outlier"}),
    ({"unit_price": 1e6, "item": None}, set()),
    ({"contract_status": "ON CONTRACT"}, {"invalid_contract_status"}),
    ({"quality_outcome": None}, {"invalid_quality_label"}),
]


@pytest.fixture(scope="module")
def screening(spark):
    return LedgerValidator(
        make_dataframe(spark, ledger(*(row for row, _ in QUALITY_CHECK_CASES))),
        QualityRules(),
    )


def test_each_row_sets_only_expected_quality_flags(screening):
    actual_flags = [
        {check.name for check in CHECKS if row[check.name]}
        for row in screening.flags.orderBy("row_no").collect()
    ]
    assert actual_flags == [flags for _, flags in QUALITY_CHECK_CASES]


def test_errors_remove_rows_and_warnings_do_not(screening):
    errors = {check.name for check in CHECKS if check.severity == "error"}
    valid_row_nos = {
        row_no
        for row_no, (_, flags) in enumerate(QUALITY_CHECK_CASES, start=1)
        if not flags & errors
    }
    clean_rows = {line.row_no: line for line in screening.clean.collect()}
    assert set(clean_rows) == valid_row_nos
    assert clean_rows[17].contract_status == "Off-Contract"
    assert (clean_rows[11].order_month, clean_rows[11].lead_time_days) == (None, None)
    assert (clean_rows[13].on_time, clean_rows[13].delay_days) == (False, 121)
    assert (clean_rows[1].order_month, clean_rows[1].order_quarter) == (
        "2024-03",
        "2024Q1",
    )


def test_line_spend_is_recomputed_with_half_even_rounding(spark):
    rows = ledger(*({"quantity": 1.0, "unit_price": price} for price in (0.125, 0.375)))
    clean_df = LedgerValidator(make_dataframe(spark, rows), QualityRules()).clean
    assert sorted(line.line_spend for line in clean_df.collect()) == [0.12, 0.38]


def test_schema_error_lists_all_mismatches(spark):
    raw_df = make_dataframe(spark, ledger({})).drop("item")
    with pytest.raises(SchemaError, match="item is missing; quantity is string"):
        cast_ledger(raw_df.withColumn("quantity", raw_df.quantity.cast("string")))


def brute_force_iterated_outliers(rows):
    """Find outliers iteratively by brute force in (row_no, po_line_id, item, unit_price) rows."""
    by_item, outlier_rows = defaultdict(list), []
    for row in rows:
        if row[2] is not None and row[3] is not None:
            by_item[row[2]].append(row)
    for remaining in by_item.values():
        for iteration in range(1, len(remaining) + 1):
            median_price = median(row[3] for row in remaining)
            mad = median(abs(row[3] - median_price) for row in remaining)
            new_outliers = [
                row
                for row in remaining
                if row[3] > max(0, 4 * median_price)
                or (
                    row[3] > 0 and mad and 0.6745 * abs(row[3] - median_price) / mad > 8
                )
            ]
            outlier_rows += [
                (*row, iteration, median_price, mad) for row in new_outliers
            ]
            remaining = [row for row in remaining if row not in new_outliers]
            if not new_outliers or not remaining:
                break
    return outlier_rows


def test_iterated_outliers_match_brute_force_on_sample_ledger(spark):
    data_dir = get_sample_dir("sf0.01")
    rows = load_duckdb(data_dir).sql(
        "SELECT row_no, po_line_id, item, unit_price FROM po_lines"
    )
    assert_same_rows(
        iterated_price_outliers(spark, data_dir).collect(),
        brute_force_iterated_outliers(rows.fetchall()),
    )


@pytest.mark.usefixtures("any_size")
def test_detects_outliers_masked_by_extreme_values(spark):
    prices = {
        "ladder": [1.5**step for step in range(30)],
        "low slip": [100.0, 101.0, 99.0, 102.0, 1.0, 0.0, None],
        "mostly refunds": [-5.0, -5.0, -4.0, 3.0],
    }
    rows = ledger(
        *(
            {"item": item, "unit_price": price}
            for item in prices
            for price in prices[item]
        )
    )
    outliers_df = outliers.iterated_price_outliers(
        cast_ledger(make_dataframe(spark, rows)), QualityRules()
    )
    expected = brute_force_iterated_outliers(
        map(itemgetter("row_no", "po_line_id", "item", "unit_price"), rows)
    )
    assert max(row[4] for row in expected) >= 3
    assert_same_rows(outliers_df.collect(), expected)


def test_empty_ledger_has_no_outliers(spark, empty_dir):
    assert iterated_price_outliers(spark, empty_dir).collect() == []
