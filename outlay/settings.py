"""Analysis thresholds, weights and rates, with their defaults.

Settings are validated on construction, so a job never starts with an inconsistent configuration.
"""

from __future__ import annotations

import json
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

WEIGHT_TOLERANCE = 1e-9

# Countries with a comparable cost structure; used when no region_tiers table is supplied.
REGION_TIERS = {
    "China": "LowCost",
    "India": "LowCost",
    "Vietnam": "LowCost",
    "Mexico": "LowCost",
    "Poland": "LowCost",
    "Brazil": "LowCost",
    "United States": "HighCost",
    "Germany": "HighCost",
    "United Kingdom": "HighCost",
    "Japan": "HighCost",
}

# Days until payment is due; used when no payment_term_days table is supplied.
TERM_DAYS = {
    "NET15": 15,
    "NET30": 30,
    "NET45": 45,
    "NET60": 60,
    "NET90": 90,
    "2_10_NET30": 30,
}

# Maps the short name used to select each cost lever to its name in the output.
LEVERS = {
    "price": "price_negotiation",
    "compliance": "contract_compliance",
    "consolidation": "supplier_consolidation",
    "demand": "demand_aggregation",
}
PAYMENT_LEVER = "payment_terms"


class SettingsError(ValueError):
    """Raised when settings are inconsistent, unrecognized or unreadable."""


def sums_to_one(weights: Iterable[float | None]) -> bool:
    """Return whether all weights are non-null and sum to 1 within tolerance."""
    weights = list(weights)
    return None not in weights and abs(sum(weights) - 1) <= WEIGHT_TOLERANCE


@dataclass(frozen=True)
class _Weights:
    def __post_init__(self) -> None:
        if not sums_to_one(astuple(self)):
            raise SettingsError(f"weights must sum to 1: {self}")


@dataclass(frozen=True)
class QualityRules:
    """Data quality thresholds for flagging raw rows."""

    max_slip_days: int = 120
    max_median_multiple: float = 4.0
    max_robust_z: float = 8.0


@dataclass(frozen=True)
class BenchmarkRules:
    """Peer group requirements and overpricing thresholds for price benchmarks."""

    min_lines: int = 20
    min_suppliers: int = 2
    reference_quantile: float = 0.50
    competitive_quantile: float = 0.25
    overpriced_premium: float = 0.10
    persistent_share: float = 0.5
    persistent_items: int = 2
    region_tiers: Mapping[str, str] = field(default_factory=REGION_TIERS.copy)
    default_tier: str = "HighCost"

    def __post_init__(self) -> None:
        if not 0 <= self.competitive_quantile <= self.reference_quantile <= 1:
            raise SettingsError(
                "price quantiles must satisfy 0 <= competitive <= reference <= 1"
            )


@dataclass(frozen=True)
class ComplianceRules:
    """Policy target for the share of spend under contract."""

    target_rate: float = 0.90


@dataclass(frozen=True)
class ScoreWeights(_Weights):
    """Weight of each score in the supplier performance index."""

    cost: float = 0.30
    delivery: float = 0.20
    quality: float = 0.20
    compliance: float = 0.15
    leadtime: float = 0.15


@dataclass(frozen=True)
class ScorecardRules:
    """Score scaling bounds: a `best` value scores 100 and a `worst` value scores 0."""

    weights: ScoreWeights = ScoreWeights()
    best_premium: float = -0.05
    worst_premium: float = 0.30
    worst_defect_rate: float = 0.12
    worst_delay_std: float = 30.0
    min_ranked_spend: float = 250_000


@dataclass(frozen=True)
class RiskWeights(_Weights):
    """Weights of the composite risk score; field order breaks ties for the main risk driver."""

    delivery: float = 0.25
    quality: float = 0.25
    price_volatility: float = 0.20
    concentration: float = 0.15
    trend: float = 0.15


@dataclass(frozen=True)
class RiskRules:
    """Risk scaling: a `worst` value scores 100, and `points` are added per unit of a metric."""

    weights: RiskWeights = RiskWeights()
    late_rate_points: float = 200.0
    late_day_points: float = 1.2
    worst_defect_rate: float = 0.12
    worst_price_cv: float = 0.20
    worst_category_share: float = 0.60
    defect_trend_points: float = 1500.0
    delay_trend_points: float = 4.0
    min_volatility_lines: int = 5
    min_trend_lines: int = 10
    medium_from: float = 25.0
    high_from: float = 50.0
    critical_from: float = 75.0
    single_source_hhi: float = 0.60
    single_source_share: float = 0.40
    chronic_late_rate: float = 0.25
    high_defect_rate: float = 0.05

    def __post_init__(self) -> None:
        if not self.medium_from <= self.high_from <= self.critical_from:
            raise SettingsError("risk bands must be ordered medium <= high <= critical")


@dataclass(frozen=True)
class CaptureRates:
    """Share of a price gap expected to be realized as savings in each of the three scenarios."""

    conservative: float = 0.25
    base: float = 0.50
    aggressive: float = 0.75

    def __post_init__(self) -> None:
        if not self.conservative <= self.base <= self.aggressive:
            raise SettingsError(f"capture rates are out of order: {self}")


@dataclass(frozen=True)
class SavingsRules:
    """Line eligibility for each cost lever and the materiality threshold for opportunities."""

    capture: CaptureRates = CaptureRates()
    min_opportunity: float = 2000.0
    fragmented_suppliers: int = 3
    shiftable_share: float = 0.60
    pooled_business_units: int = 3
    scale_discount: float = 0.015


@dataclass(frozen=True)
class PaymentRules:
    """Parameters for valuing extended payment terms and early-payment discounts."""

    cost_of_capital: float = 0.09
    target_days: int = 60
    early_pay_terms: str = "2_10_NET30"
    early_pay_discount: float = 0.02
    early_pay_capture: float = 0.50
    term_days: Mapping[str, int] = field(default_factory=TERM_DAYS.copy)


@dataclass(frozen=True)
class RecommendationRules:
    """Thresholds for the rules that assign each supplier a recommended action."""

    strong_quantile: float = 0.60
    weak_quantile: float = 0.30
    dear_premium: float = 0.10
    competitive_premium: float = 0.03
    poor_quality_score: float = 50.0
    poor_delivery_score: float = 60.0
    minor_share: float = 0.08


@dataclass(frozen=True)
class NegotiationWeights(_Weights):
    """Weight of each component of the negotiation priority."""

    savings: float = 0.40
    spend: float = 0.25
    performance_gap: float = 0.20
    negotiability: float = 0.15


@dataclass(frozen=True)
class NegotiationRules:
    """Negotiation ranking parameters and the number of target suppliers."""

    weights: NegotiationWeights = NegotiationWeights()
    sole_source_share: float = 0.40
    targets: int = 10


@dataclass(frozen=True)
class Programme:
    """A savings programme: its enabled levers and the premium threshold for price negotiation."""

    capture: str
    premium_threshold: float
    levers: tuple[str, ...]
    risk_tradeoff: str

    def __post_init__(self) -> None:
        if self.capture not in {level.name for level in fields(CaptureRates)}:
            raise SettingsError(f"unknown capture level {self.capture!r}")
        valid_levers = [*LEVERS, PAYMENT_LEVER]
        if unknown_levers := [
            lever for lever in self.levers if lever not in valid_levers
        ]:
            raise SettingsError(
                f"unknown levers {unknown_levers}; choose from {valid_levers}"
            )


@dataclass(frozen=True)
class Programmes:
    """The three standard programmes, from least to most aggressive."""

    conservative: Programme = Programme(
        "conservative",
        0.15,
        ("price", "compliance"),
        "Little can go wrong: every supplier stays, and only plain overpricing and "
        "off-contract buying are challenged.",
    )
    base: Programme = Programme(
        "base",
        0.10,
        ("price", "compliance", "consolidation"),
        "Moderate risk: volume moves to fewer suppliers, which takes tenders and the "
        "support of the business units.",
    )
    aggressive: Programme = Programme(
        "aggressive",
        0.07,
        ("price", "compliance", "consolidation", "payment_terms"),
        "Most at stake: hard price targets and later payment can strain suppliers and "
        "put supply at risk.",
    )


@dataclass(frozen=True)
class Settings:
    """All parameters for an analysis run."""

    quality: QualityRules = QualityRules()
    benchmark: BenchmarkRules = field(default_factory=BenchmarkRules)
    compliance: ComplianceRules = ComplianceRules()
    scorecard: ScorecardRules = ScorecardRules()
    risk: RiskRules = RiskRules()
    savings: SavingsRules = SavingsRules()
    payment: PaymentRules = field(default_factory=PaymentRules)
    recommendation: RecommendationRules = RecommendationRules()
    negotiation: NegotiationRules = NegotiationRules()
    programmes: Programmes = Programmes()
    currency: str = "USD"

    def override(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with nested `overrides`, e.g. `{"savings": {"min_opportunity": 500}}`."""
        return _apply_overrides(self, overrides)


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Load overrides from a TOML or JSON file and apply them to the defaults."""
    parse = json.loads if path.endswith(".json") else tomllib.loads
    try:
        overrides = parse(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        raise SettingsError(f"cannot read the settings in {path}: {exc}") from exc
    return DEFAULTS.override(overrides)


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {setting.name for setting in fields(section)}
    if unknown_keys:
        raise SettingsError(
            f"{type(section).__name__} has no setting {sorted(unknown_keys)}"
        )
    updates = {
        name: _changed(name, getattr(section, name), new)
        for name, new in overrides.items()
    }
    return replace(section, **updates)


def _changed(name: str, old: Any, new: Any) -> Any:
    """Validate that `new` is type-compatible with `old` and return the updated value."""
    match old, new:
        case _, Mapping() if is_dataclass(old):
            return _apply_overrides(old, new)
        case tuple(), list() | tuple():
            return tuple(new)
        case (
            (int() | float(), int() | float()) | (str(), str()) | (Mapping(), Mapping())
        ):
            return new
    raise SettingsError(f"{name} cannot be {new!r}; its default is {old!r}")
