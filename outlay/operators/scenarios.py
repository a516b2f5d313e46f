"""What-if savings scenarios, all evaluated in a single pass over the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from outlay.distributed.lookup import Lookup
from outlay.functions.formulas import (
    case_when,
    money_sum,
    named_exprs,
    is_in,
    round_even,
)
from outlay.functions.literals import literal, create_literal_df
from outlay.functions.summaries import with_summary
from outlay.operators import savings
from outlay.operators.spend import LedgerStats
from outlay.settings import (
    LEVERS,
    PAYMENT_LEVER,
    Programme,
    Programmes,
    SavingsRules,
    Settings,
)


class Scenario(NamedTuple):
    """A choice of levers, price threshold and capture rate. Unknown levers are ignored."""

    scenario: str
    capture_rate: float
    premium_threshold: float
    levers: Sequence[str | None]


def build_scenario_table(
    spark: SparkSession, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Build the input DataFrame for `evaluate` from a small list of scenarios."""
    column_types = "string", "double", "double", "array<string>"
    return create_literal_df(
        spark, scenarios, dict(zip(Scenario._fields, column_types))
    )


def build_scenario_lever_lookup(scenarios: DataFrame) -> Lookup:
    """Build a lookup keyed by `lever`, with one row per scenario and selected cost lever."""
    lever_expr = case_when(
        (f"chosen = '{key}'", f"'{name}'") for key, name in LEVERS.items()
    )
    return Lookup.build(
        scenarios.select("*", *named_exprs(chosen="explode(array_distinct(levers))"))
        .filter(is_in("chosen", LEVERS))
        .select("scenario", "premium_threshold", *named_exprs(lever=lever_expr)),
        ["lever"],
        thresholds="collect_set(premium_threshold)",
    )


def evaluate(
    scenarios: DataFrame,
    lever_lookup: Lookup,
    priced_lines: DataFrame,
    payment_terms: DataFrame,
    stats: LedgerStats,
    rules: SavingsRules,
) -> DataFrame:
    """Return one row per scenario with its savings for the ledger period and per year."""
    totals = (
        _build_savings_registers(lever_lookup, priced_lines, rules)
        .groupBy("scenario")
        .agg(
            *named_exprs(
                spend=money_sum("current_spend"),
                gap="sum(gross_gap)",
                suppliers="count(DISTINCT supplier_id)",
                categories="count(DISTINCT category)",
            )
        )
    )
    scenario_params = scenarios.select(
        *("scenario", "capture_rate"),
        *named_exprs(with_payment_terms=f"array_contains(levers, '{PAYMENT_LEVER}')"),
    )
    payment_value = payment_terms.agg(*named_exprs(payment_value="sum(annual_value)"))
    savings_pct = f"try_divide(100 * cost_savings_period, {literal(stats.spend)})"
    return with_summary(
        scenario_params.join(totals, "scenario", "left"), payment_value
    ).select(
        "scenario",
        *named_exprs(
            addressable_spend="coalesce(spend, 0D)",
            cost_savings_period="coalesce(gap, 0D) * capture_rate",
            cost_savings_annualized=savings.annualize("cost_savings_period", stats),
            payment_terms_annual="IF(with_payment_terms, payment_value, 0D)",
            total_annual_value="cost_savings_annualized + payment_terms_annual",
            savings_pct_of_spend=round_even(savings_pct, 2),
            suppliers_affected="coalesce(suppliers, 0)",
            categories_affected="coalesce(categories, 0)",
        ),
    )


def _build_savings_registers(
    lever_lookup: Lookup, priced_lines: DataFrame, rules: SavingsRules
) -> DataFrame:
    """Build the savings register for each scenario.

    Only the price lever depends on the threshold, and a price above one threshold is above all
    lower ones. Gaps are therefore pre-aggregated by the highest threshold exceeded, so scenarios
    are joined to these aggregates rather than to individual lines.
    """
    thresholds = sorted(lever_lookup.measured["thresholds"]) or [0.0]
    threshold_expr = f"IF(lever = '{LEVERS['price']}', {_highest_exceeded_threshold_expr(thresholds)}, double('inf'))"
    gaps = savings.lever_gaps(priced_lines, rules, thresholds[0]).select(
        "*", *named_exprs(cleared=threshold_expr)
    )
    return (
        lever_lookup.attach(
            savings.aggregate_opportunities(gaps, "cleared"), spread_by="supplier_id"
        )
        .filter("premium_threshold <= cleared")
        .groupBy("scenario", "supplier_id", "category", "lever")
        .agg(
            *named_exprs(
                current_spend=money_sum("current_spend"), gross_gap="sum(gross_gap)"
            )
        )
        .filter(savings.is_material_opportunity(rules))
    )


def _highest_exceeded_threshold_expr(thresholds: Sequence[float]) -> str:
    """Return SQL that binary-searches ascending `thresholds` for the highest a line's price exceeds."""
    steps = literal(
        [2**power for power in reversed(range(len(thresholds).bit_length()))]
    )
    exceeds_threshold = (
        f"unit_price > reference_price * (1 + get({literal(thresholds)}, at + step))"
    )
    index_expr = (
        f"aggregate({steps}, 0, (at, step) -> IF({exceeds_threshold}, at + step, at))"
    )
    return f"get({literal(thresholds)}, {index_expr})"


def _index_programmes_by_name(programmes: Programmes) -> dict[str, Programme]:
    return {name.upper(): programme for name, programme in vars(programmes).items()}


def build_standard_scenarios(settings: Settings) -> list[Scenario]:
    """Build scenarios for the conservative, base and aggressive programmes."""
    rates = vars(settings.savings.capture)
    return [
        Scenario(
            name,
            rates[programme.capture],
            programme.premium_threshold,
            programme.levers,
        )
        for name, programme in _index_programmes_by_name(settings.programmes).items()
    ]


def describe_programmes(results: DataFrame, settings: Settings) -> DataFrame:
    """Join the standard scenarios' results to their parameters and risk descriptions."""
    programmes = _index_programmes_by_name(settings.programmes)
    param_schema = {
        "scenario": "string",
        "levers": "string",
        "capture_rate": "double",
        "premium_threshold": "double",
    }
    descriptions = create_literal_df(
        results.sparkSession,
        [
            (name, ", ".join(levers), rate, threshold, programmes[name].risk_tradeoff)
            for name, rate, threshold, levers in build_standard_scenarios(settings)
        ],
        param_schema | {"risk_tradeoff": "string"},
    )
    metric_columns = results.drop("scenario").columns
    return results.join(descriptions, "scenario").select(
        *param_schema, *metric_columns, "risk_tradeoff"
    )


def compute_scenario_kpis(comparison: DataFrame) -> DataFrame:
    """Return one row of savings KPIs for the three standard programmes."""

    def build_metric_expr(scenario: str, column: str) -> str:
        return f"max(IF(scenario = '{scenario}', {column}, NULL))"

    return comparison.agg(
        *named_exprs(
            conservative_period=build_metric_expr(
                "CONSERVATIVE", "cost_savings_period"
            ),
            base_period=build_metric_expr("BASE", "cost_savings_period"),
            aggressive_period=build_metric_expr("AGGRESSIVE", "cost_savings_period"),
            base_total_annual_value=build_metric_expr("BASE", "total_annual_value"),
            aggressive_total_annual_value=build_metric_expr(
                "AGGRESSIVE", "total_annual_value"
            ),
        )
    )
