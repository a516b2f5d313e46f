"""Predict the probability that an order line arrives late, using features known at order time."""

from __future__ import annotations

import logging
import math
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from outlay.distributed.concurrency import run_concurrently
from outlay.distributed.lookup import Lookup
from outlay.functions.formulas import named_exprs, round_even
from outlay.functions.literals import literal
from outlay.models.logistic import LogisticModel
from outlay.sources.schema import IS_OFF_CONTRACT
from outlay.sources.store import Store

log = logging.getLogger(__name__)

MODEL_TABLE = "lateness_model"
SUPPLIER_HISTORY_TABLE = "lateness_supplier_record"
SCORING_START_DATE = date(2025, 1, 1)

# Prior weight, in deliveries, used to smooth each supplier's late rate towards the overall rate.
PRIOR_DELIVERIES = 10

# Features are discretised so the aggregated training set stays bounded for any number of lines.
_ORDER_FEATURES = {
    "order_size": "rint(least(log1p(quantity), 20))",
    "promised_lead": "rint(log1p(greatest(promised_lead_days, 0)))",
    "promised_in_the_past": "double(promised_lead_days < 0)",
    "off_contract": f"double({IS_OFF_CONTRACT})",
    **{
        f"month_{month}": f"double(month(order_date) = {month})"
        for month in range(2, 13)
    },
}
FEATURES = ("supplier_odds", *_ORDER_FEATURES)


@dataclass(frozen=True)
class LatenessModel:
    """Logistic regression on order features and the supplier delivery history in `record`."""

    record: Lookup
    regression: LogisticModel

    @classmethod
    def fit(cls, delivered_lines: DataFrame) -> LatenessModel | None:
        """Fit on lines with a known `is_late`, or return None if there are none."""
        counts = named_exprs(deliveries="count(*)", late_deliveries="count_if(is_late)")
        history = _build_history_lookup(
            delivered_lines.groupBy("supplier_id").agg(*counts)
        )
        if history.is_empty:
            return None
        if history.measured["late"] in (0, history.measured["deliveries"]):
            rate = _compute_smoothed_late_rate(history)
            return cls(
                history, LogisticModel.constant(FEATURES, math.log(rate / (1 - rate)))
            )

        # Exclude each line from its own supplier's history to avoid target leakage.
        leave_one_out_df = history.attach(delivered_lines).select(
            *delivered_lines.columns,
            *named_exprs(
                deliveries="deliveries - 1",
                late_deliveries="late_deliveries - int(is_late)",
            ),
        )
        examples = _with_features(leave_one_out_df, history)
        return cls(
            history, LogisticModel.fit(examples, FEATURES, "is_late", "binomial", 1e-4)
        )

    @classmethod
    def load(cls, store: Store) -> LatenessModel:
        return cls(
            _build_history_lookup(store.read(SUPPLIER_HISTORY_TABLE)),
            LogisticModel(**store.read_document(MODEL_TABLE)),
        )

    def save(self, store: Store) -> None:
        store.write(SUPPLIER_HISTORY_TABLE, self.record.table)
        store.write_document(MODEL_TABLE, asdict(self.regression))

    def score(self, lines: DataFrame) -> DataFrame:
        """Add `late_probability` to `lines`, which must have an order date and a promised date."""
        (log_odds,) = self.regression.scores()
        lines_with_history = self.record.attach(lines, "left", spread_by="po_line_id")
        return _with_features(lines_with_history, self.record).select(
            *lines.columns, *named_exprs(late_probability=f"1 / (1 + exp(-{log_odds}))")
        )


def _build_history_lookup(supplier_counts: DataFrame) -> Lookup:
    return Lookup.build(
        supplier_counts,
        ["supplier_id"],
        deliveries="sum(deliveries)",
        late="sum(late_deliveries)",
    )


def _compute_smoothed_late_rate(history: Lookup) -> float:
    """Return the overall late rate, with Laplace smoothing so it is never 0 or 1."""
    return (history.measured["late"] + 1) / (history.measured["deliveries"] + 2)


def _with_features(lines: DataFrame, history: Lookup) -> DataFrame:
    prior_rate = _compute_smoothed_late_rate(history)
    late_count = (
        f"coalesce(late_deliveries, 0) + {literal(PRIOR_DELIVERIES * prior_rate)}"
    )
    on_time_count = f"coalesce(deliveries - late_deliveries, 0) + {literal(PRIOR_DELIVERIES * (1 - prior_rate))}"
    log_odds = round_even(f"ln(({late_count}) / ({on_time_count}))", 1)
    return lines.select("*", *named_exprs(supplier_odds=log_odds, **_ORDER_FEATURES))


def train_and_score(
    lines: DataFrame, store: Store, scoring_start: date = SCORING_START_DATE
) -> DataFrame:
    """Train on deliveries before `scoring_start` and score orders placed on or after that date.

    Saves the model, the scores and their ROC AUC.
    """
    labelled_lines = lines.select("*", *named_exprs(is_late="delay_days > 0"))
    dated_lines = labelled_lines.filter("promised_lead_days IS NOT NULL")
    model = LatenessModel.fit(
        dated_lines.filter(f"delivery_date < DATE '{scoring_start}'")
    )
    orders = dated_lines.filter(f"order_date >= DATE '{scoring_start}'")
    base_columns = ("po_line_id", "supplier_id", "is_late")
    if model is None:
        log.warning(
            "no line was delivered before %s, so there is nothing to learn",
            scoring_start,
        )
        null_scores = orders.select(
            *base_columns, *named_exprs(late_probability="double(NULL)")
        )
        return store.write("lateness_scores", null_scores)

    scores, _ = run_concurrently(
        store.spark,
        lambda: _store_scores(
            model.score(orders).select(*base_columns, "late_probability"), store
        ),
        lambda: model.save(store),
    )
    return scores


def _store_scores(scores: DataFrame, store: Store) -> DataFrame:
    stored_scores = store.write("lateness_scores", scores)
    outcomes = stored_scores.filter("is_late IS NOT NULL").selectExpr(
        "*", "double(is_late) AS label"
    )
    report = (
        outcomes.agg(*named_exprs(delivered="count(*)", late="count_if(is_late)"))
        .first()
        .asDict()
    )
    auc = None
    if 0 < report["late"] < report["delivered"]:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="late_probability"
        ).evaluate(outcomes)
    store.write_document("lateness_report", {**report, "area_under_roc": auc})
    log.info("scored order lines for lateness; area under the ROC curve: %s", auc)
    return stored_scores
