"""Check that approximate queries stay within their documented error bounds."""

import math

import pytest

from outlay.queries import estimates
from outlay.queries.definitions import build_sql_definition
from tests.support import load_duckdb, get_sample_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_dir("sf0.1")


def is_within_rank_tolerance(estimate, values, fraction):
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor((fraction - 0.01) * count), 1)
    max_rank = min(math.ceil((fraction + 0.01) * count + 1), count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def near_in_count(estimate, count):
    return abs(estimate - count) <= max(2, 0.05 * count)


def test_benchmark_estimates(spark, data_dir):
    exact = load_duckdb(data_dir).sql(f"""
        SELECT item, region_tier, list(unit_price), count(DISTINCT supplier_id)
        FROM ({build_sql_definition("tiered_lines")}) GROUP BY ALL
    """)
    exact_by_group = {
        (item, tier): aggregates for item, tier, *aggregates in exact.fetchall()
    }
    result = estimates.approx_benchmark_reference(spark, data_dir).collect()
    assert len(result) == len(exact_by_group)
    for row in result:
        prices, supplier_count = exact_by_group[row.item, row.region_tier]
        assert is_within_rank_tolerance(row.reference_price, prices, 0.5)
        assert is_within_rank_tolerance(row.competitive_price, prices, 0.25)
        assert row.competitive_price <= row.reference_price
        assert near_in_count(row.n_suppliers, supplier_count)
        assert row.n_txns == len(prices)
        assert row.benchmarkable == (len(prices) >= 20 and supplier_count >= 2)


def test_outlier_estimates(spark, data_dir):
    exact = load_duckdb(data_dir).sql("""
        SELECT item, list(unit_price) FROM po_lines
        WHERE item IS NOT NULL AND NOT isnan(unit_price) GROUP BY item
    """)
    prices_by_item = dict(exact.fetchall())
    result = estimates.approx_price_outliers(spark, data_dir).collect()
    assert len(result) == len(prices_by_item)
    for item, count, median, mad, outlier_count in result:
        prices = prices_by_item[item]
        assert count == len(prices)
        assert is_within_rank_tolerance(median, prices, 0.5)
        assert is_within_rank_tolerance(
            mad, [abs(price - median) for price in prices], 0.5
        )
        assert outlier_count == sum(
            price > 4 * median or (mad > 0 and 0.6745 * abs(price - median) / mad > 8)
            for price in prices
            if price > 0
        )


def test_distinct_count_estimates(spark, store, data_dir):
    exact = load_duckdb(data_dir).sql(f"""
        SELECT period, count(*), sum(line_spend),
            count(DISTINCT po_id), count(DISTINCT supplier_id), count(DISTINCT item)
        FROM (
            SELECT unnest([order_month, order_quarter, order_year::VARCHAR, 'all']) AS period, *
            FROM ({build_sql_definition("clean_ledger")})
        )
        WHERE period IS NOT NULL GROUP BY period
    """)
    exact_by_period = {period: aggregates for period, *aggregates in exact.fetchall()}
    result = estimates.approx_distinct_counts(spark, data_dir, store.root).collect()
    assert len(result) == len(exact_by_period)
    for _, period, line_count, spend, *distinct_counts in result:
        assert [line_count, spend] == pytest.approx(
            exact_by_period[period][:2], rel=1e-9
        )
        assert all(map(near_in_count, distinct_counts, exact_by_period[period][2:]))
    assert store.has("monthly_summaries")
