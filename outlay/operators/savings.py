"""Savings estimates from four cost levers on order lines and the annual value of payment terms.

The levers cover non-overlapping parts of a line's price, so their gaps are additive. Negotiation
(on contract) and compliance (off contract) cover the part above the reference price. Consolidation
covers the part between the reference and the best-in-class price. Demand pooling applies a
discount to lines that are already at or below the reference price.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame

from outlay.functions.formulas import (
    case_when,
    money_sum,
    named_exprs,
    quoted,
    round_even,
    total,
)
from outlay.functions.literals import literal
from outlay.functions.summaries import cross_join_summaries
from outlay.operators.compliance import IS_MAVERICK, MAVERICK_PREMIUM
from outlay.operators.spend import CELL_SPEND, SPEND, LedgerStats
from outlay.operators.suppliers import with_supplier_names
from outlay.settings import LEVERS, PaymentRules, SavingsRules, SettingsError
from outlay.sources.schema import IS_ON_CONTRACT

ALL_LEVERS = tuple(LEVERS)
SAVINGS_COLUMNS = ("savings_conservative", "savings_base", "savings_aggressive")


def exceeds_price_threshold(threshold: float) -> str:
    """Return a SQL predicate for lines priced more than `threshold` above the reference price."""
    return f"unit_price > reference_price * (1 + {literal(float(threshold))})"


def lever_gaps(
    priced_lines: DataFrame,
    rules: SavingsRules,
    threshold: float,
    levers: Collection[str] = ALL_LEVERS,
) -> DataFrame:
    """Return one row per line and selected lever that has a positive savings `gap`."""
    unknown_levers = set(levers) - set(LEVERS)
    if unknown_levers:
        raise SettingsError(
            f"unknown levers {sorted(unknown_levers)}; choose from {list(LEVERS)}"
        )
    lever_exprs = {
        "price": (
            f"benchmarkable AND {IS_ON_CONTRACT} AND {exceeds_price_threshold(threshold)}",
            "(unit_price - reference_price) * quantity",
        ),
        "compliance": (IS_MAVERICK, MAVERICK_PREMIUM),
        "consolidation": (
            f"benchmarkable AND n_suppliers >= {rules.fragmented_suppliers}"
            " AND unit_price > competitive_price",
            f"(reference_price - competitive_price) * quantity * {rules.shiftable_share}D",
        ),
        "demand": (
            f"benchmarkable AND item_business_units >= {rules.pooled_business_units}"
            " AND unit_price <= reference_price",
            f"line_spend * {rules.scale_discount}D",
        ),
    }
    stack_args = ", ".join(
        f"'{LEVERS[lever]}', IF({lever in levers} AND {condition}, {gap}, NULL)"
        for lever, (condition, gap) in lever_exprs.items()
    )
    return priced_lines.selectExpr(
        "*", f"stack({len(LEVERS)}, {stack_args}) AS (lever, gap)"
    ).filter("gap > 0")


def aggregate_opportunities(gaps: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate `lever_gaps` by supplier, category and lever, before materiality filtering."""
    return gaps.groupBy("supplier_id", "category", "lever", *extra_keys).agg(
        *named_exprs(current_spend=SPEND, gross_gap="sum(gap)", lines="count(*)")
    )


def is_material_opportunity(rules: SavingsRules) -> str:
    """Return a SQL predicate for categorized opportunities that meet the materiality threshold."""
    return f"(category IS NOT NULL AND gross_gap >= {rules.min_opportunity}D)"


def savings_register(
    opportunities: DataFrame, profiles: DataFrame, rules: SavingsRules
) -> DataFrame:
    """Return material opportunities with their estimated savings at the three capture rates."""
    savings_exprs = {
        f"savings_{level}": f"gross_gap * {rate}D"
        for level, rate in asdict(rules.capture).items()
    }
    material_opportunities = opportunities.filter(is_material_opportunity(rules))
    return with_supplier_names(material_opportunities, profiles).select(
        "*", *named_exprs(**savings_exprs)
    )


def savings_by_lever(register: DataFrame) -> DataFrame:
    """Aggregate the savings register by lever."""
    return register.groupBy("lever").agg(
        *named_exprs(
            opportunities="count(*)",
            current_spend=money_sum("current_spend"),
            **{column: f"sum({column})" for column in ("gross_gap", *SAVINGS_COLUMNS)},
        )
    )


def annualize(amount: str, stats: LedgerStats) -> str:
    """Return SQL dividing `amount` by the ledger's duration in years; null if 0 or unknown."""
    return f"try_divide({amount}, double({literal(stats.years)}))"


def spend_by_terms(subtotals: DataFrame) -> DataFrame:
    """Aggregate spend by payment-term code from subtotals that include that column."""
    return subtotals.groupBy("payment_terms").agg(*named_exprs(spend=CELL_SPEND))


def payment_terms_opportunity(
    terms_spend: DataFrame,
    term_days: Mapping[str, int],
    stats: LedgerStats,
    rules: PaymentRules,
) -> DataFrame:
    """Estimate the annual value of extending short terms to the target and of early-pay discounts."""
    extra_days_expr = case_when(
        (f"payment_terms = {quoted(code)}", str(rules.target_days - days))
        for code, days in term_days.items()
    )
    dpo_extension = terms_spend.select(
        *named_exprs(
            lever="'dpo_extension'",
            payment_terms="payment_terms",
            annual_spend=annualize("spend", stats),
            extra_days=f"int({extra_days_expr})",
            working_capital_released="annual_spend * extra_days / 365",
            annual_value=f"working_capital_released * {rules.cost_of_capital}D",
        )
    ).filter("extra_days > 0")
    early_payment = terms_spend.filter(
        f"payment_terms = {quoted(rules.early_pay_terms)}"
    ).agg(
        *named_exprs(
            lever="'early_pay_discount'",
            payment_terms=quoted(rules.early_pay_terms),
            annual_spend=annualize(money_sum("spend"), stats),
            extra_days="0",
            working_capital_released="0D",
            annual_value=f"annual_spend * {rules.early_pay_discount}D * {rules.early_pay_capture}D",
        )
    )
    return dpo_extension.unionByName(early_payment)


def compute_savings_kpis(
    register: DataFrame, payment_terms: DataFrame, stats: LedgerStats
) -> DataFrame:
    """Return one row of savings KPIs. Payment-term value is annual and separate from cost savings."""
    savings_pct = f"try_divide(100 * cost_savings_base, {literal(stats.spend)})"
    return cross_join_summaries(
        register.agg(
            *named_exprs(
                analyzed_years=round_even(f"double({literal(stats.years)})", 2),
                total_spend=literal(stats.spend),
                cost_savings_gross_gap=total("gross_gap"),
                **{f"cost_{column}": total(column) for column in SAVINGS_COLUMNS},
                cost_savings_base_pct_of_spend=round_even(savings_pct, 2),
                cost_savings_base_annualized=annualize("cost_savings_base", stats),
            )
        ),
        payment_terms.agg(*named_exprs(payment_terms_annual_value="sum(annual_value)")),
        register.agg(
            *named_exprs(
                n_opportunities="count(*)",
                n_suppliers_with_opportunity="count(DISTINCT supplier_id)",
            )
        ),
    )
