"""The supplier performance index (SPI): five scores from 0 to 100, weighted, ranked and tiered.

The SPI is rounded to two decimals, so it has 10,001 possible values. This bounds the size of the
`percentile` aggregation buffer regardless of the number of suppliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.concurrency import run_concurrently
from outlay.distributed.lookup import Lookup
from outlay.distributed.ranking import with_rank
from outlay.functions.formulas import (
    case_when,
    named_exprs,
    round_even,
    rounded_ratio,
    score,
    weighted_sum,
)
from outlay.functions.summaries import with_totals
from outlay.operators.suppliers import OPERATIONS_COLUMNS
from outlay.settings import WEIGHT_TOLERANCE, ScorecardRules, ScoreWeights

SCORE_COMPONENTS = tuple(field.name for field in fields(ScoreWeights))
SCORE_COLUMNS = tuple(f"{component}_score" for component in SCORE_COMPONENTS)
TIERS = ("A", "B", "C", "D")
SWEEP_BUCKETS = 16

_WEIGHT_COLUMNS = tuple(f"w_{component}" for component in SCORE_COMPONENTS)
_REJECT_REASON = case_when(
    [
        (f"{' + '.join(_WEIGHT_COLUMNS)} IS NULL", "'a weight is missing'"),
        (
            f"abs({' + '.join(_WEIGHT_COLUMNS)} - 1) > {WEIGHT_TOLERANCE}",
            "'weights must sum to 1'",
        ),
    ]
)

_RANKED_SPI = "IF(rank_confident, spi, NULL)"
_QUARTILES = f"percentile({_RANKED_SPI}, array(0.75D, 0.5D, 0.25D))"
_TIER = case_when(
    [("NOT rank_confident", "'Unranked'")]
    + [
        (f"spi >= quartiles[{index}]", f"'{tier}'")
        for index, tier in enumerate(TIERS[:-1])
    ],
    f"'{TIERS[-1]}'",
)


def compute_supplier_scores(
    profiles: DataFrame, price_positions: DataFrame, rules: ScorecardRules
) -> DataFrame:
    """Return each supplier's metrics, scores and SPI. Unbenchmarked suppliers get a premium of 0."""
    worst = f"{rules.worst_premium}D"
    best = f"{rules.best_premium}D"
    weights = {
        f"{component}_score": weight
        for component, weight in asdict(rules.weights).items()
    }
    metrics = profiles.join(price_positions, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        *OPERATIONS_COLUMNS,
        *named_exprs(weighted_price_premium="coalesce(weighted_price_premium, 0D)"),
        "weighted_price_index",
        "benchmarked_spend",
        "persistent_premium",
    )
    return metrics.select(
        "*",
        *named_exprs(
            cost_score=score(
                f"100 * ({worst} - weighted_price_premium) / ({worst} - {best})"
            ),
            delivery_score=score("100 * otd_rate"),
            quality_score=score(
                f"100 * (1 - defect_rate / {rules.worst_defect_rate}D)"
            ),
            compliance_score=score("100 * on_contract_rate"),
            leadtime_score=score(f"100 * (1 - delay_std / {rules.worst_delay_std}D)"),
            spi=round_even(weighted_sum(weights), 2),
            rank_confident=f"spend >= {rules.min_ranked_spend}D",
        ),
    )


def with_tier(scores: DataFrame) -> DataFrame:
    """Add `performance_tier` (A to D), based on the SPI quartiles of ranked suppliers."""
    with_quartiles = with_totals(scores, quartiles=_QUARTILES)
    return with_quartiles.select("*", *named_exprs(performance_tier=_TIER)).drop(
        "quartiles"
    )


def scorecard(scores: DataFrame) -> DataFrame:
    """Add rank and tier to `scores`. Suppliers below the minimum spend are left unranked."""
    ranks = _rank_suppliers(
        scores.filter("rank_confident").select("supplier_id", "spi")
    ).drop("spi")
    return (
        with_tier(scores)
        .join(ranks, "supplier_id", "left")
        .select(*scores.columns, "spi_rank", "performance_tier")
    )


def _rank_suppliers(scores: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    ranked = with_rank(scores, [F.desc("spi"), "supplier_id"], partition_by)
    return ranked.withColumnRenamed("rank", "spi_rank")


def compute_scorecard_kpis(supplier_scorecard: DataFrame) -> DataFrame:
    """Return one row of KPIs: SPI for ranked suppliers, and delivery and quality over all lines."""
    return supplier_scorecard.agg(
        *named_exprs(
            avg_spi=rounded_ratio(
                f"sum(rint({_RANKED_SPI} * 100))", "100 * count_if(rank_confident)", 2
            ),
            median_spi=round_even(f"percentile({_RANKED_SPI}, 0.5D)", 2),
            ranked_suppliers="count_if(rank_confident)",
            tier_a_suppliers="count_if(performance_tier = 'A')",
            tier_d_suppliers="count_if(performance_tier = 'D')",
            avg_otd_rate=rounded_ratio("sum(rint(otd_rate * lines))", "sum(lines)", 4),
            avg_defect_rate=rounded_ratio(
                "sum(rint(defect_rate * lines))", "sum(lines)", 4
            ),
        )
    )


def get_rejected_weight_sets(weight_sets: DataFrame) -> DataFrame:
    """Return each invalid `weight_set` with the `reason` it is excluded from the sweep."""
    return weight_sets.select("weight_set", *named_exprs(reason=_REJECT_REASON)).filter(
        "reason IS NOT NULL"
    )


def run_weight_sweep(scores: DataFrame, weight_sets: DataFrame) -> DataFrame:
    """Compute the SPI, rank, tier and rank gain of ranked suppliers under each weight set.

    `weight_sets` has a `weight_set` column and one `w_` column per score component. Every supplier
    is paired with every valid weight set, so suppliers are hashed into buckets and the weight sets
    are replicated to each bucket.
    """
    eligible_scores = scores.filter("rank_confident")
    valid_weights = weight_sets.filter(f"{_REJECT_REASON} IS NULL").select(
        "weight_set",
        *_WEIGHT_COLUMNS,
        *named_exprs(lane=f"explode(sequence(0L, {SWEEP_BUCKETS - 1}))"),
    )
    bucketed_scores = eligible_scores.select(
        "*", *named_exprs(lane=f"pmod(xxhash64(supplier_id), {SWEEP_BUCKETS})")
    )
    spi_expr = round_even(
        " + ".join(map("{} * {}".format, _WEIGHT_COLUMNS, SCORE_COLUMNS)), 2
    )
    reweighted = (
        Lookup.build(valid_weights, ["lane"])
        .attach(bucketed_scores, spread_by="lane, supplier_id")
        .select(
            "weight_set", "supplier_id", "rank_confident", *named_exprs(spi=spi_expr)
        )
    )
    sweep_ranks, baseline_ranks = run_concurrently(
        scores.sparkSession,
        lambda: _rank_suppliers(reweighted, ["weight_set"]),
        lambda: _rank_suppliers(eligible_scores.select("supplier_id", "spi")),
    )
    quartiles = reweighted.groupBy("weight_set").agg(
        *named_exprs(quartiles=_QUARTILES, size="count(*)")
    )
    return (
        Lookup.build(quartiles, ["weight_set"], "size")
        .attach(sweep_ranks, spread_by="supplier_id")
        .join(
            baseline_ranks.select(
                "supplier_id", *named_exprs(standing_rank="spi_rank")
            ),
            "supplier_id",
        )
        .select(
            "weight_set",
            "supplier_id",
            "spi",
            "spi_rank",
            *named_exprs(performance_tier=_TIER, rank_gain="standing_rank - spi_rank"),
        )
    )
