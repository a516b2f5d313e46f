"""Price benchmarks. Prices are compared only within a peer group: one item in one region tier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.distributed.quantiles import Quantile, compute_group_quantiles
from outlay.distributed.staging import stage
from outlay.functions.formulas import (
    case_when,
    money_sum,
    named_exprs,
    is_in,
    quoted,
    round_even,
    rounded_ratio,
    total,
    weighted_mean,
)
from outlay.functions.literals import literal
from outlay.functions.summaries import cross_join_summaries
from outlay.operators.spend import SPEND
from outlay.settings import BenchmarkRules
from outlay.sources.schema import IS_ON_CONTRACT

PEER_GROUP = ("item", "region_tier")
PRICE_VARIATION = "try_divide(stddev_pop(unit_price), avg(unit_price))"

# Peer group metrics joined to lines for benchmarking, compliance and the savings levers.
BENCHMARK_METRICS = ("reference_price", "competitive_price", "benchmarkable")
CONTRACT_METRICS = ("on_contract_ref_price",)
LEVER_METRICS = (
    *BENCHMARK_METRICS,
    *CONTRACT_METRICS,
    "n_suppliers",
    "item_business_units",
)

# Columns that identify a line for display. No aggregate needs them, and they compress poorly.
LINE_LABEL_COLUMNS = ("row_no", "supplier_name", "po_line_id")

_PURCHASE_COLUMNS = (
    "supplier_id",
    *PEER_GROUP,
    "category",
    "business_unit",
    "contract_status",
    "quantity",
    "unit_price",
    "line_spend",
)


def with_region_tier(
    lines: DataFrame, tiers: Mapping[str, str], default: str
) -> DataFrame:
    """Add `region_tier` from the supplier country, using `default` if it is null or unmapped."""
    branches = [
        (
            is_in("supplier_country", (c for c in tiers if tiers[c] == tier)),
            quoted(tier),
        )
        for tier in sorted(set(tiers.values()) - {default})
    ]
    return lines.select(
        "*", *named_exprs(region_tier=case_when(branches, quoted(default)))
    )


def peer_groups(
    tiered_lines: DataFrame,
    rules: BenchmarkRules,
    max_item_rows: int | None = None,
    metrics: Sequence[str] | None = None,
) -> Lookup:
    """Build a lookup of the peer group metrics used downstream, optionally limited to `metrics`.

    All metrics come from a single shuffle of the lines, and Spark prunes those not selected. The
    collected set of business units is bounded by the company's structure, and the number of groups
    per item by the number of tiers.
    """
    groups = compute_group_quantiles(
        tiered_lines,
        PEER_GROUP,
        quantiles={
            "reference_price": Quantile("unit_price", rules.reference_quantile),
            "competitive_price": Quantile("unit_price", rules.competitive_quantile),
            "on_contract_ref_price": Quantile(
                f"IF({IS_ON_CONTRACT}, unit_price, NULL)", 0.5
            ),
        },
        aggregates={
            "n_txns": "count(*)",
            "weighted_avg_price": weighted_mean("unit_price", "quantity"),
            "min_price": "min(unit_price)",
            "max_price": "max(unit_price)",
            "price_cv": PRICE_VARIATION,
            "group_spend": SPEND,
            "first_row_no": "min(row_no)",
            "first_category": "min_by(category, row_no)",
            "units": "collect_set(business_unit)",
        },
        distinct_counts={"n_suppliers": "supplier_id"},
        largest_group=max_item_rows,
    )
    item_window = "OVER (PARTITION BY item)"
    derived_columns = named_exprs(
        benchmarkable=f"n_txns >= {rules.min_lines} AND n_suppliers >= {rules.min_suppliers}",
        item_category=f"min_by(first_category, first_row_no) {item_window}",
        item_business_units=f"size(array_distinct(flatten(collect_list(units) {item_window})))",
    )
    groups = groups.select("*", *derived_columns).drop(
        "first_row_no", "first_category", "units"
    )
    if metrics is not None:
        groups = groups.select(*PEER_GROUP, "n_txns", *metrics)
    return Lookup.build(groups, PEER_GROUP, "n_txns")


def priced_lines(
    tiered_lines: DataFrame, groups: Lookup, labels: Sequence[str] = LINE_LABEL_COLUMNS
) -> DataFrame:
    """Join lines that have an item to their peer group's prices and counts.

    The result is staged when the lookup is large, since every price analysis reuses it.
    """
    lines = tiered_lines.select(*dict.fromkeys(("row_no", *labels)), *_PURCHASE_COLUMNS)
    metrics = [name for name in LEVER_METRICS if name in groups.table.columns]
    priced_df = groups.attach_by_frequency(lines, metrics).drop(
        *set(LINE_LABEL_COLUMNS) - set(labels)
    )
    return priced_df if groups.is_small else stage(priced_df)


def line_id(priced_df: DataFrame) -> list[str]:
    """Return `["po_line_id"]` if the `priced_lines` output has that column, else an empty list."""
    return [name for name in priced_df.columns if name == "po_line_id"]


def benchmark_reference(groups: Lookup) -> DataFrame:
    """Return each peer group's reference and best-in-class prices, with supporting metrics."""
    return groups.table.select(
        *PEER_GROUP,
        "reference_price",
        "competitive_price",
        "weighted_avg_price",
        "min_price",
        "max_price",
        "price_cv",
        "n_txns",
        "n_suppliers",
        "group_spend",
        "benchmarkable",
        *named_exprs(category="item_category"),
    )


def benchmark_lines(priced_df: DataFrame) -> DataFrame:
    """Filter `priced_lines` to peer groups with enough lines and suppliers to benchmark."""
    price_columns = ("reference_price", "competitive_price")
    return priced_df.filter("benchmarkable").select(
        *line_id(priced_df), *_PURCHASE_COLUMNS, *price_columns
    )


def item_premiums(benchmarked_lines: DataFrame, rules: BenchmarkRules) -> DataFrame:
    """Compare each supplier's average price for an item with its peer group's benchmark prices."""
    return (
        benchmarked_lines.filter("category IS NOT NULL")
        .groupBy("supplier_id", "category", *PEER_GROUP)
        .agg(
            *named_exprs(
                supplier_price=weighted_mean("unit_price", "quantity"),
                reference_price="max(reference_price)",
                competitive_price="max(competitive_price)",
                quantity="sum(quantity)",
                spend=SPEND,
                lines="count(*)",
            )
        )
        .select(
            "*",
            *named_exprs(
                price_premium="supplier_price / reference_price - 1",
                price_index=round_even("100 * supplier_price / reference_price", 1),
                premium_vs_competitive="supplier_price / competitive_price - 1",
                overpriced=f"price_premium > {rules.overpriced_premium}D",
                excess_spend_vs_reference=(
                    "greatest((supplier_price - reference_price) * quantity, 0D)"
                ),
            ),
        )
    )


def add_supplier_names_to_premiums(
    premiums: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join supplier names to `item_premiums`, allowing for skew if one supplier sells most items."""
    name_lookup = Lookup.build(
        profiles.select("supplier_id", "supplier_name", "lines"),
        ["supplier_id"],
        "lines",
    )
    return name_lookup.attach(
        premiums, columns=["supplier_name"], spread_by="item"
    ).select("supplier_id", "supplier_name", *premiums.drop("supplier_id").columns)


def price_positions(premiums: DataFrame, rules: BenchmarkRules) -> DataFrame:
    """Compute each supplier's spend-weighted premium and flag overpricing across multiple items."""
    per_item = premiums.groupBy("supplier_id", "item").agg(
        *named_exprs(
            spend=money_sum("spend"),
            premium_spend="sum(price_premium * spend)",
            dear_spend=money_sum("spend", "overpriced"),
            overpriced="any(overpriced)",
            excess="sum(excess_spend_vs_reference)",
        )
    )
    return per_item.groupBy("supplier_id").agg(
        *named_exprs(
            benchmarked_spend=money_sum("spend"),
            weighted_price_premium="coalesce(try_divide(sum(premium_spend), sum(spend)), 0D)",
            weighted_price_index=round_even("100 * (1 + weighted_price_premium)", 1),
            overpriced_spend=money_sum("dear_spend"),
            overpriced_share="coalesce(try_divide(overpriced_spend, benchmarked_spend), 0D)",
            n_items="count(*)",
            n_overpriced_items="count_if(overpriced)",
            excess_spend_vs_reference="sum(excess)",
            persistent_premium=(
                f"overpriced_share > {rules.persistent_share}D"
                f" AND n_overpriced_items >= {rules.persistent_items}"
            ),
        )
    )


def category_price_dispersion(reference: DataFrame, premiums: DataFrame) -> DataFrame:
    """Compute price dispersion within peer groups and the spend-weighted premium per category."""
    dispersion = (
        reference.filter("benchmarkable AND category IS NOT NULL")
        .groupBy("category")
        .agg(
            *named_exprs(
                mean_price_cv="avg(price_cv)",
                max_price_cv="max(price_cv)",
                benchmarkable_groups="count(*)",
            )
        )
    )
    category_premiums = premiums.groupBy("category").agg(
        *named_exprs(weighted_price_premium=weighted_mean("price_premium", "spend"))
    )
    return dispersion.join(category_premiums, "category", "left")


def compute_business_unit_price_position(benchmarked_lines: DataFrame) -> DataFrame:
    """Compute each business unit's premium and excess spend over reference prices.

    Lines priced below the reference do not offset the excess spend.
    """
    return (
        benchmarked_lines.filter("business_unit IS NOT NULL")
        .groupBy("business_unit")
        .agg(
            *named_exprs(
                benchmarked_spend=SPEND,
                weighted_price_premium=weighted_mean(
                    "unit_price / reference_price - 1", "line_spend"
                ),
                excess_spend_vs_reference=total(
                    "(unit_price - reference_price) * quantity",
                    "unit_price > reference_price",
                ),
            )
        )
    )


def compute_benchmark_kpis(
    reference: DataFrame, premiums: DataFrame, positions: DataFrame, total_spend: float
) -> DataFrame:
    """Return a single row of KPIs for benchmark coverage and overpayment."""
    benchmarkable_spend = money_sum("group_spend", "benchmarkable")
    return cross_join_summaries(
        reference.agg(
            *named_exprs(
                benchmarkable_groups="count_if(benchmarkable)",
                benchmarkable_spend_share=rounded_ratio(
                    benchmarkable_spend, literal(total_spend), 4
                ),
            )
        ),
        premiums.agg(
            *named_exprs(
                overpriced_supplier_item_combos="count_if(overpriced)",
                total_excess_vs_reference=total("excess_spend_vs_reference"),
            )
        ),
        positions.agg(
            *named_exprs(
                n_overpriced_suppliers="count_if(overpriced_spend > 0)",
                n_persistent_premium_suppliers="count_if(persistent_premium)",
            )
        ),
        premiums.agg(
            *named_exprs(
                avg_overpriced_premium="avg(IF(overpriced, price_premium, NULL))"
            )
        ),
    )
