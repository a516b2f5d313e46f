"""Register views over the cleaned ledger and run the SQL reports.

The reports follow SQL conventions, so they differ slightly from the stored tables: null categories
form their own group, each spelling of a supplier's name has its own row, lines without a country
are not benchmarked, and rounding is half-up. `reconcile_savings` shows the effect on savings.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping
from functools import partial
from importlib.resources import files

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.concurrency import run_concurrently, locked_cached_property
from outlay.distributed.lookup import Lookup
from outlay.distributed.ranking import with_rank
from outlay.functions.formulas import named_exprs, total
from outlay.functions.literals import create_literal_df
from outlay.operators import benchmarks, savings
from outlay.operators.spend import PARETO_SHARE
from outlay.plans.analysis import Analysis
from outlay.sources.store import Store

log = logging.getLogger(__name__)

# Maps each report in the `reports` folder to the derived views it needs besides the base views.
REPORTS = {
    "headline": [],
    "category_profile": [],
    "supplier_pareto": ["supplier_curve"],
    "supplier_premium": ["priced_lines"],
    "compliance_rollup": [],
    "maverick_premium": ["priced_lines"],
    "supplier_scorecard": [],
    "savings_levers": ["lever_gaps"],
}

# Temp views are session-scoped, so another ledger must not replace them during query resolution.
_catalog_lock = threading.Lock()


class SqlLayer:
    """Exposes an analysis to SQL queries as temporary views.

    `pos` holds the cleaned lines, `region_tier` maps their countries to tiers, and `pos_ext` holds
    the lines that have a country, with its tier. In plain SQL, exact quantiles and ranks would
    shuffle a skewed group into a single task, so they are provided as derived views.
    """

    def __init__(self, analysis: Analysis):
        self.analysis = analysis
        self.pos = analysis.lines
        self.pos_ext = analysis.tiered_lines.filter("supplier_country IS NOT NULL")
        self.region_tier = self.pos_ext.select(
            "supplier_country", "region_tier"
        ).distinct()
        with _catalog_lock:
            _register_temp_views(self._views())

    def sql(self, query: str, *derived_views: str) -> DataFrame:
        """Run `query` on this ledger, binding settings to parameters like `:overpriced_premium`."""
        settings = self.analysis.settings
        parameters = {
            "pareto_share": PARETO_SHARE,
            "overpriced_premium": settings.benchmark.overpriced_premium,
            "min_ranked_spend": settings.scorecard.min_ranked_spend,
            "worst_defect_rate": settings.scorecard.worst_defect_rate,
            "fragmented_suppliers": settings.savings.fragmented_suppliers,
            "shiftable_share": settings.savings.shiftable_share,
            "base_capture": settings.savings.capture.base,
        }
        views = self._views(*derived_views)
        with _catalog_lock:
            _register_temp_views(views)
            return self.analysis.spark.sql(query, args=parameters)

    def report(self, name: str) -> DataFrame:
        """Run one of the standard `REPORTS`."""
        return self.sql(_read_sql_file(f"reports/{name}.sql"), *REPORTS[name])

    def deliver(self, store: Store) -> dict[str, Exception]:
        """Write each report as `sql_<name>`, continuing on failure. Return the errors by report."""

        def try_write_report(name: str) -> Exception | None:
            try:
                store.write(f"sql_{name}", self.report(name))
            except (PySparkException, Py4JJavaError) as error:
                log.error("SQL report %s failed: %s", name, error)
                return error
            return None

        errors = run_concurrently(
            store.spark, *(partial(try_write_report, name) for name in REPORTS)
        )
        return {name: error for name, error in zip(REPORTS, errors) if error}

    @locked_cached_property
    def priced_lines(self) -> DataFrame:
        """View of `pos_ext` with the prices and counts of each line's peer group."""
        rules = self.analysis.settings.benchmark
        largest_item = self.analysis.largest_item
        metrics = (
            *benchmarks.BENCHMARK_METRICS,
            *benchmarks.CONTRACT_METRICS,
            "n_suppliers",
        )
        peer_groups = benchmarks.peer_groups(self.pos_ext, rules, largest_item, metrics)
        return benchmarks.priced_lines(self.pos_ext, peer_groups)

    @locked_cached_property
    def lever_gaps(self) -> DataFrame:
        """View of the unrounded gap for each of the three main savings levers."""
        return self.sql(_read_sql_file("views/lever_gaps.sql"), "priced_lines")

    @locked_cached_property
    def supplier_curve(self) -> DataFrame:
        """View of suppliers ranked by descending spend, with cumulative spend including ties."""
        spend_df = self.analysis.lines.groupBy("supplier_id", "supplier_name").agg(
            *named_exprs(cents="sum(CAST(rint(line_spend * 100) AS DECIMAL(38, 0)))")
        )
        ranked_df = with_rank(
            spend_df, [F.desc("cents"), "supplier_id", "supplier_name"], amount="cents"
        )
        ties_df = ranked_df.groupBy("cents").agg(
            *named_exprs(cents_at_or_above="max(running_total)", tied="count(*)")
        )
        curve_df = Lookup.build(ties_df, ["cents"], "tied").attach(
            ranked_df, spread_by="rank"
        )
        return curve_df.withColumnRenamed("grand_total", "all_cents")

    def _views(self, *derived_views: str) -> dict[str, DataFrame]:
        return {
            view: getattr(self, view)
            for view in ("pos", "pos_ext", "region_tier", *derived_views)
        }


def _register_temp_views(views: Mapping[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _read_sql_file(path: str) -> str:
    return files(__package__).joinpath(path).read_text(encoding="utf-8")


def reconcile_savings(analysis: Analysis) -> DataFrame:
    """Reconcile line-level gaps with the savings register and the SQL report, per lever."""
    line_gaps_df, sql_gaps_df = run_concurrently(
        analysis.spark, analysis.lever_gaps, lambda: SqlLayer(analysis).lever_gaps
    )
    is_material = savings.is_material_opportunity(analysis.settings.savings)
    agg_exprs = {
        "line_gap": total("gross_gap"),
        "uncategorized_gap": total("gross_gap", "category IS NULL"),
        "below_floor_gap": total(
            "gross_gap", f"category IS NOT NULL AND NOT {is_material}"
        ),
        "register_gap": total("gross_gap", is_material),
    }
    breakdown_df = (
        savings.aggregate_opportunities(line_gaps_df)
        .groupBy("lever")
        .agg(*named_exprs(**agg_exprs))
    )
    levers_df = create_literal_df(
        analysis.spark, zip(savings.LEVERS.values()), {"lever": "string"}
    )
    return (
        levers_df.join(breakdown_df, "lever", "left")
        .join(sql_gaps_df, "lever", "left")
        .select(
            "lever",
            *named_exprs(**{name: f"coalesce({name}, 0D)" for name in agg_exprs}),
            *named_exprs(
                sql_gap="double(gap)", country_effect="sql_gap - coalesce(line_gap, 0D)"
            ),
        )
    )
