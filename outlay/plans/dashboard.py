"""Dashboard rankings and totals, built from the stored results of a run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from outlay.distributed.ranking import with_rank
from outlay.functions.formulas import money_sum, named_exprs, is_in
from outlay.functions.literals import literal, create_literal_df
from outlay.operators import charts
from outlay.operators.recommendations import ACTIONS
from outlay.operators.risk import RISK_BANDS
from outlay.operators.scorecard import TIERS
from outlay.plans.phases import get_latest_run
from outlay.sources.store import Store

log = logging.getLogger(__name__)

REQUIRED_PHASES = ("spend", "scorecard", "risk", "recommendations")

_PANEL_SCHEMA = {
    "sort_key": "double",
    "label": "string",
    "suppliers": "bigint",
    "spend": "double",
}


def _build_ranking_panel(
    df: DataFrame,
    label_col: str,
    sort_col: str,
    supplier_count_expr: str = "NULL",
    first: int | None = None,
) -> DataFrame:
    """Build panel rows that rank by `sort_col` descending, limited to the top `first` if set."""
    panel_df = df.select(
        *named_exprs(
            sort_key=f"-{sort_col}",
            label=label_col,
            suppliers=f"bigint({supplier_count_expr})",
        ),
        "spend",
    )
    return (
        panel_df
        if first is None
        else panel_df.orderBy("sort_key", "label").limit(first)
    )


def _build_totals_panel(
    df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Aggregate supplier count and spend for the `labels` present, ranked in the order given."""
    return (
        df.filter(is_in(label_col, labels))
        .groupBy(*named_exprs(label=label_col))
        .agg(*named_exprs(suppliers="count(*)", spend=money_sum("spend")))
        .select(
            *named_exprs(sort_key=f"double(array_position({literal(labels)}, label))"),
            "*",
        )
    )


# Maps each panel to its source table and transformation.
PANELS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "top_categories": (
        "spend_by_dimension",
        lambda df: _build_ranking_panel(
            df.filter("dimension = 'category'"), "member", "spend", first=10
        ),
    ),
    "supplier_detail": (
        "supplier_scorecard",
        lambda df: _build_ranking_panel(df, "supplier_id", "spi"),
    ),
    "top_risk": (
        "supplier_risk",
        lambda df: _build_ranking_panel(df, "supplier_id", "composite_risk", first=12),
    ),
    "thin_items": (
        "item_source_concentration",
        lambda df: _build_ranking_panel(
            df.filter("n_suppliers <= 2"), "item", "spend", "n_suppliers"
        ),
    ),
    "tiers": (
        "supplier_scorecard",
        lambda df: _build_totals_panel(df, "performance_tier", TIERS),
    ),
    "risk_bands": (
        "supplier_risk",
        lambda df: _build_totals_panel(df, "risk_band", RISK_BANDS),
    ),
    "actions": (
        "supplier_recommendations",
        lambda df: _build_totals_panel(df, "recommendation", ACTIONS),
    ),
}

# Maps each chart to its source table and transformation.
CHARTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "top_opportunities": ("savings_register", charts.top_opportunities),
    "savings_heatmap": ("savings_register", charts.savings_heatmap),
    "lever_waterfall": ("savings_by_lever", charts.lever_waterfall),
    "spi_histogram": ("supplier_scorecard", charts.spi_histogram),
    "supplier_detail": ("supplier_scorecard", charts.supplier_detail),
    "top_risk_suppliers": ("supplier_risk", charts.top_risk_suppliers),
    "thin_sourced_items": ("item_source_concentration", charts.thin_sourced_items),
}


def dashboard_panels(store: Store) -> DataFrame:
    """Return one row per panel and position, skipping panels whose source table is missing."""
    run = get_latest_run(store)
    panel_dfs = [
        create_literal_df(store.spark, [], {"panel": "string", **_PANEL_SCHEMA})
    ]
    for panel, (table_name, build_panel) in PANELS.items():
        if run.has(table_name):
            panel_dfs.append(
                build_panel(run.read(table_name)).selectExpr(f"'{panel}' AS panel", "*")
            )
        else:
            log.warning("panel %s is empty: the run stored no %s", panel, table_name)
    ranked_df = with_rank(
        reduce(DataFrame.unionByName, panel_dfs), ["sort_key", "label"], ["panel"]
    )
    return ranked_df.select(
        "panel", *named_exprs(position="rank"), "label", "suppliers", "spend"
    )


def refresh_dashboard(store: Store) -> dict[str, DataFrame]:
    """Write the panels and each chart whose source table is in the run; return them by name."""
    run = get_latest_run(store)
    builders = {"dashboard_panels": partial(dashboard_panels, store)}
    for name, (table_name, build_chart) in CHARTS.items():
        if run.has(table_name):
            builders[name] = partial(build_chart, run.read(table_name))
    return store.write_all(**builders)
