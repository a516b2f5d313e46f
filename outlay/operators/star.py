"""A star schema for BI tools: one fact table, four dimensions and the measures over them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.functions.dates import date_key, format_month, format_quarter
from outlay.functions.formulas import (
    exact_sum,
    subtotal_to_double,
    named_exprs,
    rolled_up,
)
from outlay.operators.risk import IS_RISKY
from outlay.operators.scorecard import SCORE_COLUMNS
from outlay.operators.spend import CELL_SPEND, SPEND
from outlay.sources.schema import IS_ON_CONTRACT


def fact_po_lines(lines: DataFrame) -> DataFrame:
    """Build the fact table: one row per order line, with foreign keys to the four dimensions."""
    return lines.select(
        "po_line_id",
        "po_id",
        "supplier_id",
        "category",
        "business_unit",
        "item",
        "order_date",
        "quantity",
        "unit_price",
        "line_spend",
        "payment_terms",
        "contract_status",
        "on_time",
        "is_defect",
        "delay_days",
        "lead_time_days",
        *named_exprs(date_key=date_key("order_date")),
    )


def dim_supplier(lines: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Build the supplier dimension with scores, risk, recommendation and most frequent country."""
    primary_countries = (
        lines.filter("supplier_country IS NOT NULL")
        .groupBy("supplier_id", "supplier_country")
        .count()
        .groupBy("supplier_id")
        .agg(
            *named_exprs(
                supplier_country="min_by(supplier_country, struct(-count, supplier_country))"
            )
        )
    )
    # Scoring defaults a missing premium to 0. Restore the null so BI users see it as unknown.
    nullable_premium = "IF(weighted_price_index IS NULL, NULL, weighted_price_premium)"
    return recommendations.join(primary_countries, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "spend",
        "spi",
        "performance_tier",
        *SCORE_COLUMNS,
        "otd_rate",
        "defect_rate",
        "on_contract_rate",
        "composite_risk",
        "risk_band",
        "primary_risk_driver",
        "recommendation",
        "recommendation_reason",
        "primary_category",
        *named_exprs(weighted_price_premium=nullable_premium),
        "weighted_price_index",
        "supplier_country",
    )


def _aggregate_dimension(lines: DataFrame, key: str) -> DataFrame:
    return (
        lines.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            *named_exprs(
                total_spend=SPEND,
                suppliers="count(DISTINCT supplier_id)",
                lines="count(*)",
            )
        )
    )


def build_dim_category(lines: DataFrame, dispersion: DataFrame) -> DataFrame:
    """Build the category dimension with totals and, where benchmarked, price dispersion."""
    return _aggregate_dimension(lines, "category").join(dispersion, "category", "left")


def build_dim_business_unit(lines: DataFrame) -> DataFrame:
    """Build the business unit dimension with total spend and supplier count."""
    return _aggregate_dimension(lines, "business_unit").drop("lines")


def build_dim_date(lines: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day from the first order date to the last."""
    date_range = lines.agg(
        *named_exprs(days="sequence(min(order_date), max(order_date))")
    )
    return date_range.select(*named_exprs(order_date="explode(days)")).select(
        "order_date",
        *named_exprs(
            date_key=date_key("order_date"),
            year="year(order_date)",
            quarter=format_quarter("order_date"),
            month=format_month("order_date"),
            month_name="concat(monthname(order_date), ' ', year(order_date))",
        ),
    )


def star_measures(lines: DataFrame, risk: DataFrame) -> DataFrame:
    """Compute the model's measures over a cube of year, category and business unit.

    Lines are pre-aggregated by these dimensions and supplier, so large suppliers neither skew the
    join to the risk bands nor inflate the cube's expansion into eight grouping sets.
    """
    cube_keys = ("order_year", "category", "business_unit")
    subtotals = lines.groupBy(*cube_keys, "supplier_id").agg(
        *named_exprs(
            amount=exact_sum("line_spend"),
            covered_amount=exact_sum("line_spend", IS_ON_CONTRACT),
            lines="count(*)",
            on_time_lines="count_if(on_time)",
            defect_lines="count_if(is_defect)",
        )
    )
    on_contract_spend = subtotal_to_double(rolled_up("covered_amount"))
    measures = {
        "total_spend": CELL_SPEND,
        "on_contract_spend": on_contract_spend,
        "compliance_rate": f"try_divide({on_contract_spend}, {CELL_SPEND})",
        "otd_rate": "sum(on_time_lines) / sum(lines)",
        "defect_rate": "sum(defect_lines) / sum(lines)",
        "supplier_count": "count(DISTINCT supplier_id)",
        "spend_at_risk": subtotal_to_double(rolled_up("amount", IS_RISKY)),
    }
    return (
        subtotals.join(risk.select("supplier_id", "risk_band"), "supplier_id")
        .cube(*cube_keys)
        .agg(*named_exprs(rolled_up="int(grouping_id())", **measures))
        .select("rolled_up", *cube_keys, *measures)
    )
