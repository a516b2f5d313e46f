"""Lazily computed analysis results for a single clean ledger."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outlay.distributed.concurrency import run_concurrently, locked_cached_property
from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import stage
from outlay.operators import (
    benchmarks,
    compliance,
    negotiation,
    recommendations,
    risk,
    savings,
    scenarios,
    scorecard,
    sourcing,
    spend,
    suppliers,
)
from outlay.operators.quality import LedgerValidator
from outlay.settings import DEFAULTS, Settings
from outlay.sources.inputs import InputFolder


@dataclass(eq=False)
class Analysis:
    """Dependency graph of the results derived from the clean ledger `lines`.

    Results with multiple downstream consumers are staged to avoid rescanning the ledger.

    `inputs`: input folder whose `region_tiers` and `payment_term_days` override the settings.
    `largest_item`: upper bound on the line count per item, used to skip hot key detection.
    `peer_figures`: peer group metrics to compute, when only a subset is required.
    `shared`: whether to reuse common aggregates, for callers that request many results.
    """

    lines: DataFrame
    settings: Settings = DEFAULTS
    inputs: InputFolder | None = None
    largest_item: int | None = None
    peer_figures: Sequence[str] | None = None
    shared: bool = False

    @classmethod
    def of_raw(
        cls,
        raw_df: DataFrame,
        settings: Settings = DEFAULTS,
        inputs: InputFolder | None = None,
        columns: Sequence[str] = ("*",),
    ) -> Analysis:
        """Clean a raw ledger and create its analysis, optionally selecting only `columns`."""
        validator = LedgerValidator(raw_df, settings.quality)
        return cls(
            validator.clean_for_reuse(columns), settings, inputs, validator.largest_item
        )

    @property
    def spark(self) -> SparkSession:
        return self.lines.sparkSession

    def needing_only(self, *peer_metrics: str) -> Analysis:
        """Return a cheaper copy of this analysis that computes only the given peer metrics."""
        return replace(self, peer_figures=peer_metrics)

    def prepare(self, *result_names: str) -> list:
        """Return the named results, running their Spark jobs concurrently."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in result_names)
        )

    def _mapping(
        self, table_name: str, key_col: str, value_col: str, default: Mapping
    ) -> Mapping:
        df = self.inputs.optional_table(table_name) if self.inputs else None
        return (
            default
            if df is None
            else dict(sorted(df.select(key_col, value_col).collect()))
        )

    @locked_cached_property
    def region_tiers(self) -> Mapping[str, str]:
        default = self.settings.benchmark.region_tiers
        return self._mapping("region_tiers", "supplier_country", "region_tier", default)

    @locked_cached_property
    def term_days(self) -> Mapping[str, int]:
        default = self.settings.payment.term_days
        return self._mapping("payment_term_days", "payment_terms", "term_days", default)

    # Spend

    @locked_cached_property
    def span(self) -> spend.LedgerStats:
        return spend.compute_ledger_stats(self.lines)

    def cells(self, *keys: str) -> DataFrame:
        """Aggregate spend at the grain of `keys` or finer. All `keys` must be cube keys."""
        return self.cube if self.shared else spend.aggregate_spend(self.lines, *keys)

    @locked_cached_property
    def cube(self) -> DataFrame:
        return stage(spend.aggregate_spend(self.lines, *spend.CUBE_KEYS))

    @locked_cached_property
    def offers(self) -> DataFrame:
        return stage(suppliers.aggregate_supplier_metrics(self.lines, "item"))

    @locked_cached_property
    def activity(self) -> DataFrame:
        metrics_df = (
            self.offers
            if self.shared
            else suppliers.aggregate_supplier_metrics(self.lines)
        )
        return stage(suppliers.aggregate_supplier_activity(metrics_df))

    @locked_cached_property
    def profiles(self) -> DataFrame:
        return suppliers.build_supplier_profiles(self.activity)

    @locked_cached_property
    def pareto(self) -> DataFrame:
        activity_df, cube_df = self.prepare("activity", "cube")
        supplier_spend_df = spend.spend_by_dimension(
            activity_df, spend.PARETO_DIMENSIONS[:1]
        )
        other_dimensions_df = spend.spend_by_dimension(
            cube_df, spend.PARETO_DIMENSIONS[1:]
        )
        return spend.pareto(supplier_spend_df.union(other_dimensions_df))

    # Prices

    def with_region_tier(self, df: DataFrame) -> DataFrame:
        """Add a region tier column to `df` based on `supplier_country`."""
        default = self.settings.benchmark.default_tier
        return benchmarks.with_region_tier(df, self.region_tiers, default)

    @locked_cached_property
    def tiered_lines(self) -> DataFrame:
        return self.with_region_tier(self.lines)

    @locked_cached_property
    def peer_groups(self) -> Lookup:
        return benchmarks.peer_groups(
            self.tiered_lines,
            self.settings.benchmark,
            self.largest_item,
            self.peer_figures,
        )

    @locked_cached_property
    def peer_prices(self) -> Lookup:
        """The `peer_groups` lookup for lines outside the ledger, whose hot keys may differ."""
        return replace(self.peer_groups, frequency=None)

    @locked_cached_property
    def priced_lines(self) -> DataFrame:
        return benchmarks.priced_lines(self.tiered_lines, self.peer_groups)

    @locked_cached_property
    def purchases(self) -> DataFrame:
        """`priced_lines` without label columns, for results that only aggregate the lines."""
        return benchmarks.priced_lines(self.tiered_lines, self.peer_groups, labels=())

    @locked_cached_property
    def benchmarked_purchases(self) -> DataFrame:
        return benchmarks.benchmark_lines(self.purchases)

    @locked_cached_property
    def benchmark_reference(self) -> DataFrame:
        return benchmarks.benchmark_reference(self.peer_groups)

    @locked_cached_property
    def benchmark_lines(self) -> DataFrame:
        return benchmarks.benchmark_lines(self.priced_lines)

    @locked_cached_property
    def item_premiums(self) -> DataFrame:
        premiums_df = benchmarks.item_premiums(
            self.benchmarked_purchases, self.settings.benchmark
        )
        return stage(premiums_df) if self.shared else premiums_df

    @locked_cached_property
    def price_positions(self) -> DataFrame:
        return benchmarks.price_positions(self.item_premiums, self.settings.benchmark)

    @locked_cached_property
    def maverick_lines(self) -> DataFrame:
        return compliance.maverick_lines(self.priced_lines)

    # Suppliers

    @locked_cached_property
    def scores(self) -> DataFrame:
        profiles_df, positions_df = self.prepare("profiles", "price_positions")
        return stage(
            scorecard.compute_supplier_scores(
                profiles_df, positions_df, self.settings.scorecard
            )
        )

    @locked_cached_property
    def category_markets(self) -> Lookup:
        return sourcing.category_markets(self.activity)

    @locked_cached_property
    def category_concentration(self) -> DataFrame:
        return sourcing.category_concentration(
            self.category_markets, self.settings.risk
        )

    @locked_cached_property
    def category_shares(self) -> DataFrame:
        return sourcing.category_shares(self.activity, self.category_markets)

    @locked_cached_property
    def price_volatility(self) -> DataFrame:
        return risk.price_volatility(self.lines, self.settings.risk)

    @locked_cached_property
    def trends(self) -> DataFrame:
        return risk.trend(self.lines, self.span.median_day, self.settings.risk)

    @locked_cached_property
    def supplier_risk(self) -> DataFrame:
        risk_inputs = self.prepare(
            "profiles", "price_volatility", "category_shares", "trends"
        )
        return stage(risk.supplier_risk(*risk_inputs, self.settings.risk))

    # Savings

    def lever_gaps(
        self,
        threshold: float | None = None,
        levers: Collection[str] = savings.ALL_LEVERS,
    ) -> DataFrame:
        """Compute per-line gaps for `levers`; `threshold` defaults to `overpriced_premium`."""
        return self._gaps(self.priced_lines, threshold, levers)

    def _gaps(
        self, priced_df: DataFrame, threshold: float | None, levers: Collection[str]
    ) -> DataFrame:
        if threshold is None:
            threshold = self.settings.benchmark.overpriced_premium
        return savings.lever_gaps(priced_df, self.settings.savings, threshold, levers)

    def register_for(
        self,
        threshold: float | None = None,
        levers: Collection[str] = savings.ALL_LEVERS,
    ) -> DataFrame:
        """Build the savings register for a premium threshold and a set of levers."""
        profiles_df, purchases_df = self.prepare("profiles", "purchases")
        opportunities_df = savings.aggregate_opportunities(
            self._gaps(purchases_df, threshold, levers)
        )
        return savings.savings_register(
            opportunities_df, profiles_df, self.settings.savings
        )

    @locked_cached_property
    def register(self) -> DataFrame:
        return stage(self.register_for())

    @locked_cached_property
    def spend_by_terms(self) -> DataFrame:
        return stage(savings.spend_by_terms(self.cells("payment_terms")))

    @locked_cached_property
    def payment_terms(self) -> DataFrame:
        dependencies = self.prepare("spend_by_terms", "term_days", "span")
        return savings.payment_terms_opportunity(*dependencies, self.settings.payment)

    def what_if(self, scenarios_df: DataFrame) -> DataFrame:
        """Estimate savings per scenario; `scenarios_df` has the columns of `scenarios.Scenario`."""
        lever_lookup, dependencies = run_concurrently(
            self.spark,
            lambda: scenarios.build_scenario_lever_lookup(scenarios_df),
            lambda: self.prepare("purchases", "payment_terms", "span"),
        )
        return scenarios.evaluate(
            scenarios_df, lever_lookup, *dependencies, self.settings.savings
        )

    @locked_cached_property
    def programmes(self) -> DataFrame:
        scenarios_df = scenarios.build_scenario_table(
            self.spark, scenarios.build_standard_scenarios(self.settings)
        )
        return scenarios.describe_programmes(self.what_if(scenarios_df), self.settings)

    # Recommendations

    @locked_cached_property
    def features(self) -> DataFrame:
        scores_df, *other_dfs = self.prepare(
            "scores", "supplier_risk", "category_shares", "register"
        )
        return recommendations.build_supplier_features(
            scorecard.with_tier(scores_df), *other_dfs
        )

    @locked_cached_property
    def recommended(self) -> DataFrame:
        return stage(
            recommendations.recommend(self.features, self.scores, self.settings)
        )

    @locked_cached_property
    def priority_scores(self) -> DataFrame:
        return negotiation.priority_scores(self.recommended, self.settings.negotiation)
