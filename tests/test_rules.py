"""Boundary tests for business rules, using ledgers small enough to verify by hand."""

import pytest

from outlay.functions.literals import create_literal_df
from outlay.operators import (
    charts,
    negotiation,
    recommendations,
    risk,
    scorecard,
    spend,
)
from outlay.plans.analysis import Analysis
from outlay.settings import DEFAULTS, SettingsError
from tests.ledgers import make_dataframe, ledger


def analyse(spark, *rows, settings=DEFAULTS):
    return Analysis.of_raw(make_dataframe(spark, ledger(*rows)), settings)


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def make_suppliers_df(spark, defaults, overrides):
    """Build one supplier row per entry in `overrides`, filling other columns from `defaults`."""
    rows = [
        {"supplier_id": name, **defaults, **values}
        for name, values in overrides.items()
    ]
    sql_types = {str: "string", float: "double", int: "bigint"}
    schema = {"supplier_id": "string"} | {
        name: sql_types[type(v)] for name, v in defaults.items()
    }
    return create_literal_df(spark, [tuple(row.values()) for row in rows], schema)


def test_pareto_includes_member_that_reaches_80_percent(spark):
    members = [
        ("supplier", name, amount)
        for name, amount in zip("badc", (40.0, 40.0, 10.0, 10.0))
    ]
    schema = {"dimension": "string", "member": "string", "spend": "double"}
    pareto_df = spend.pareto(create_literal_df(spark, members, schema)).orderBy("rank")
    assert pareto_df.select("member", "cum_share", "within_80pct").collect() == [
        ("a", 0.4, True),
        ("b", 0.8, True),
        ("c", 0.9, False),
        ("d", 1.0, False),
    ]


def test_benchmark_requires_twenty_lines_and_two_suppliers(spark):
    rows = [{"item": "enough", "supplier_id": f"S{i % 2}"} for i in range(20)]
    rows += [{"item": "few lines", "supplier_id": f"S{i % 2}"} for i in range(19)]
    rows += [{"item": "one source"}] * 25
    reference_df = analyse(spark, *rows).benchmark_reference
    assert collect_as_dict(reference_df, "item", "benchmarkable") == {
        "enough": True,
        "few lines": False,
        "one source": False,
    }


@pytest.fixture(scope="module")
def market(spark):
    """Analyse 20 lines at the reference price (100) and three overpriced single-line suppliers."""
    overpriced_rows = [
        {"supplier_id": "at floor", "unit_price": 120.0, "quantity": 100.0},
        {"supplier_id": "under floor", "unit_price": 120.0, "quantity": 99.0},
        {"supplier_id": "slightly dear", "unit_price": 108.0, "quantity": 1000.0},
    ]
    return analyse(spark, *[{}] * 20, *overpriced_rows)


def test_savings_register_applies_threshold_and_floor(market):
    assert collect_as_dict(market.register, "supplier_id", "savings_base") == {
        "at floor": 1000.0
    }
    low_threshold_df = market.register_for(threshold=0.05, levers=["price"])
    assert collect_as_dict(low_threshold_df, "supplier_id", "gross_gap") == {
        "at floor": 2000,
        "slightly dear": 8000,
    }


def test_savings_register_is_empty_without_levers(market):
    empty_df = market.register_for(levers=[])
    assert empty_df.columns == market.register.columns
    assert empty_df.isEmpty()
    with pytest.raises(SettingsError, match="freight"):
        market.register_for(levers=["freight"])


def test_annual_values_are_null_for_single_day_ledger(market):
    values = collect_as_dict(market.payment_terms, "lever", "annual_value")
    assert values == {"dpo_extension": None, "early_pay_discount": None}


def test_action_plan_filters_by_action(market):
    action_plan_df = recommendations.build_action_plan(
        market.recommended, ["NEGOTIATE"]
    )
    assert set(collect_as_dict(action_plan_df, "supplier_id", "recommendation")) == {
        "at floor",
        "under floor",
    }
    assert recommendations.build_action_plan(market.recommended, []).isEmpty()


def test_tied_suppliers_scale_to_zero_and_rank_by_id(spark):
    rows = [{"supplier_id": name, "quantity": 2500.0} for name in "cab"]
    analysis = analyse(spark, *rows)
    ranking_df = negotiation.rank_by_priority(analysis.priority_scores)
    assert collect_as_dict(ranking_df, "supplier_id", "priority_rank") == {
        "a": 1,
        "b": 2,
        "c": 3,
    }
    assert set(
        collect_as_dict(ranking_df, "supplier_id", "priority_score").values()
    ) == {0.0}
    assert (
        collect_as_dict(charts.spi_histogram(analysis.scores), "bin", "suppliers")[24]
        == 3
    )


def test_supplier_ranking_requires_minimum_spend(spark):
    rows = [
        {"supplier_id": "large", "quantity": 1.0, "unit_price": 250_000.00},
        {"supplier_id": "small", "quantity": 1.0, "unit_price": 249_999.99},
    ]
    scorecard_df = scorecard.scorecard(analyse(spark, *rows).scores)
    assert collect_as_dict(scorecard_df, "supplier_id", "performance_tier") == {
        "large": "A",
        "small": "Unranked",
    }
    assert collect_as_dict(scorecard_df, "supplier_id", "spi_rank") == {
        "large": 1,
        "small": None,
    }
    assert collect_as_dict(scorecard_df, "supplier_id", "spi")["large"] == 95.71


def test_trend_requires_ten_lines_in_each_half(spark):
    later_order = {"order_date": "2024-03-02", "quality_outcome": "REJECTED"}
    rows = [{"supplier_id": "ten"}] * 10 + [{"supplier_id": "ten", **later_order}] * 10
    rows += [{"supplier_id": "nine"}] * 9 + [{"supplier_id": "nine", **later_order}] * 9
    assert collect_as_dict(analyse(spark, *rows).trends, "supplier_id", "d_defect") == {
        "ten": 1,
        "nine": 0,
    }


def test_risk_bands_include_lower_bound_and_ties_use_first_driver(spark):
    defaults = {"supplier_name": "any", "spend": 1.0, "lines": 1, "otd_rate": 1.0}
    metrics = ("defect_rate", "avg_late_delay", "price_cv", "max_category_share")
    defaults |= dict.fromkeys((*metrics, "d_defect", "d_delay"), 0.0)
    suppliers = {
        "improving": {"d_defect": -1.0, "d_delay": 5.0},
        "at 25": {"defect_rate": 0.5},
        "at 50": {"defect_rate": 0.5, "otd_rate": 0.0},
        "at 75": {
            "defect_rate": 0.5,
            "otd_rate": 0.0,
            "price_cv": 1.0,
            "max_category_share": 0.2,
        },
    }
    risk_df = risk.supplier_risk(
        *(make_suppliers_df(spark, defaults, suppliers) for _ in range(4)),
        DEFAULTS.risk,
    )
    assert sorted(
        risk_df.select("composite_risk", "risk_band", "primary_risk_driver").collect()
    ) == [
        (3.0, "LOW", "trend"),
        (25.0, "MEDIUM", "quality"),
        (50.0, "HIGH", "delivery"),
        (75.0, "CRITICAL", "delivery"),
    ]


def test_every_recommendation_rule_is_reachable(spark):
    defaults = {
        "spi": 50.0,
        "weighted_price_premium": 0.05,
        "quality_score": 80.0,
        "delivery_score": 80.0,
        "risk_band": "LOW",
        "composite_risk": 76.5,
        "primary_risk_driver": "quality",
        "primary_cat_n_suppliers": 2,
        "max_category_share": 0.05,
    }
    overpriced = {"weighted_price_premium": 0.125}
    suppliers = {
        "1": {"risk_band": "CRITICAL", "spi": 10.0},
        "2": {**overpriced, "quality_score": 49.0, "delivery_score": 59.0},
        "3": {**overpriced, "risk_band": "HIGH", "spi": 10.0},
        "4": overpriced,
        "5": {**overpriced, "spi": 10.0},
        "6": {"primary_cat_n_suppliers": 3},
        "7": {"spi": 90.0, "weighted_price_premium": 0.02},
        "8": {"primary_cat_n_suppliers": None},
    }
    features_df = make_suppliers_df(spark, defaults, suppliers)
    result_df = recommendations.recommend(features_df, features_df, DEFAULTS)
    assert collect_as_dict(result_df, "supplier_id", "rule_no") == {
        name: int(name) for name in suppliers
    }
    reasons = collect_as_dict(result_df, "rule_no", "recommendation_reason")
    assert reasons[1] == "Critical risk band (76); primary driver quality"
    assert reasons[4] == "Priced 12% above benchmark at acceptable performance"
    assert reasons[6] == "Minor share in fragmented category (3 suppliers)"


def test_invalid_weight_sets_are_rejected_with_reasons(spark):
    weight_sets = [
        ("good", 0.5, 0.5, 0, 0, 0),
        ("gap", 1, None, 0, 0, 0),
        ("over", 1, 1, 0, 0, 0),
    ]
    rejected_df = scorecard.get_rejected_weight_sets(
        make_dataframe(spark, weight_sets, "weight_sets")
    )
    reasons = {"gap": "a weight is missing", "over": "weights must sum to 1"}
    assert dict(rejected_df.collect()) == reasons
