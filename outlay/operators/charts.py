"""Build the datasets for the dashboard's charts and detail lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.ranking import SortOrder, get_top_n, with_rank
from outlay.functions.formulas import named_exprs, total
from outlay.functions.summaries import with_summary, with_totals
from outlay.operators.savings import LEVERS
from outlay.operators.scorecard import SCORE_COLUMNS


def top_opportunities(register: DataFrame, count: int = 20) -> DataFrame:
    """Return the top `count` rows of the savings register by base savings."""
    sort_order = [F.desc("savings_base"), "supplier_id", "category", "lever"]
    return get_top_n(
        register.drop("lines", "savings_conservative", "savings_aggressive"),
        count,
        sort_order,
    )


def supplier_detail(card: DataFrame) -> DataFrame:
    """Rank all scorecard suppliers by descending SPI and include the underlying metrics."""
    details = card.select(
        "supplier_id",
        "supplier_name",
        "spend",
        "spi",
        "performance_tier",
        *SCORE_COLUMNS,
        "otd_rate",
        "defect_rate",
    )
    return _with_position(details, [F.desc("spi"), "supplier_id"])


def top_risk_suppliers(risk: DataFrame, count: int = 12) -> DataFrame:
    """Return the top suppliers by composite risk, with their primary risk driver and spend."""
    risk_columns = ("composite_risk", "risk_band", "primary_risk_driver")
    details = risk.select("supplier_id", "supplier_name", *risk_columns, "spend")
    return get_top_n(details, count, [F.desc("composite_risk"), "supplier_id"])


def thin_sourced_items(items: DataFrame) -> DataFrame:
    """Return all items with at most two suppliers, ranked by descending spend."""
    return _with_position(items.filter("n_suppliers <= 2"), [F.desc("spend"), "item"])


def _with_position(df: DataFrame, sort_order: SortOrder) -> DataFrame:
    return with_rank(df, sort_order).select(*named_exprs(position="rank"), *df.columns)


def savings_heatmap(register: DataFrame, count: int = 18) -> DataFrame:
    """Build a dense supplier-by-category grid for the top `count` supplier names by gross gap."""
    supplier_gaps = register.groupBy("supplier_name").agg(
        *named_exprs(supplier_gap="sum(gross_gap)")
    )
    top_suppliers = get_top_n(
        supplier_gaps, count, [F.desc("supplier_gap"), "supplier_name"], "supplier_rank"
    )
    supplier_axis = top_suppliers.agg(*named_exprs(leaders="collect_list(struct(*))"))
    category_gaps = (
        with_summary(register, supplier_axis)
        .filter("array_contains(leaders.supplier_name, supplier_name)")
        .groupBy("category", "supplier_name")
        .agg(*named_exprs(gap="sum(gross_gap)"))
        .groupBy("category")
        .agg(
            *named_exprs(
                gaps="map_from_entries(collect_list(struct(supplier_name, gap)))"
            )
        )
    )
    return (
        with_summary(category_gaps, supplier_axis)
        .selectExpr("category", "gaps", "inline(leaders)")
        .select(
            "supplier_name",
            "category",
            "supplier_rank",
            "supplier_gap",
            *named_exprs(gross_gap="coalesce(try_element_at(gaps, supplier_name), 0D)"),
        )
    )


def lever_waterfall(by_lever: DataFrame) -> DataFrame:
    """Rank levers by descending gross gap, add a running total and append a totals row."""
    step_exprs = {
        "step_conservative": "savings_conservative",
        "step_base": "savings_base - savings_conservative",
        "step_aggressive": "savings_aggressive - savings_base",
    }
    levers = get_top_n(by_lever, len(LEVERS), [F.desc("gross_gap"), "lever"]).select(
        "position",
        "lever",
        "gross_gap",
        *named_exprs(
            running_gap="sum(gross_gap) OVER (ORDER BY position)", **step_exprs
        ),
    )
    totals = by_lever.agg(
        *named_exprs(
            position="count(*) + 1",
            lever="'total'",
            gross_gap=total("gross_gap"),
            running_gap=total("gross_gap"),
            **{name: total(expr) for name, expr in step_exprs.items()},
        )
    )
    return levers.unionByName(totals)


def spi_histogram(scores: DataFrame, bins: int = 24) -> DataFrame:
    """Count ranked suppliers in equal-width SPI bins, using integer hundredths for exact binning."""
    scaled_scores = scores.filter("rank_confident").select(
        *named_exprs(points="bigint(rint(spi * 100))")
    )
    bounds = {"lowest": "min(points)", "highest": "max(points)"}
    bin_expr = f"IF(points = highest, {bins}, (points - lowest) * {bins} DIV (highest - lowest) + 1)"
    counts = (
        with_totals(scaled_scores, **bounds)
        .groupBy(*named_exprs(bin=f"int({bin_expr})"))
        .count()
    )

    def bin_edge_expr(edge_index: str) -> str:
        return f"(lowest + (highest - lowest) * ({edge_index}) / {bins}) / 100"

    return (
        scaled_scores.agg(*named_exprs(**bounds))
        .filter("lowest IS NOT NULL")
        .select("*", *named_exprs(bin=f"explode(sequence(1, {bins}))"))
        .join(counts, "bin", "left")
        .select(
            "bin",
            *named_exprs(
                spi_from=bin_edge_expr("bin - 1"),
                spi_to=bin_edge_expr("bin"),
                suppliers="coalesce(count, 0)",
            ),
        )
    )
