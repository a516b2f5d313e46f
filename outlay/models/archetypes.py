"""Predict buyer-assigned supplier archetypes from supplier behaviour in the ledger."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame

from outlay.distributed.staging import stage
from outlay.functions.formulas import named_exprs
from outlay.functions.literals import literal
from outlay.models.logistic import LogisticModel
from outlay.sources.store import Store

log = logging.getLogger(__name__)

MODEL_TABLE = "archetype_model"
TEST_START_DATE = date(2026, 3, 1)

_NON_FEATURE_COLUMNS = ("supplier_id", "split", "archetype")
_BEHAVIOUR_FEATURES = {
    "price_level": "least(greatest(coalesce(weighted_price_premium, 0D), -0.5D), 1D)",
    "punctuality": "otd_rate",
    "defects": "sqrt(defect_rate)",
    "contract_use": "on_contract_rate",
    "delay": "asinh(coalesce(delay_mean, 0D))",
    "delay_spread": "log1p(delay_std)",
}
# Rates computed from few lines are noisy. Interaction terms with `evidence`, which rises from 0 to
# 1 with the line count, let a linear model weight them by sample size.
_SHRINKAGE_WEIGHT = "lines / (lines + 15)"
FEATURES = {
    **_BEHAVIOUR_FEATURES,
    **{
        f"proven_{name}": f"{_SHRINKAGE_WEIGHT} * {expr}"
        for name, expr in _BEHAVIOUR_FEATURES.items()
    },
    "evidence": _SHRINKAGE_WEIGHT,
    "never_benchmarked": "double(weighted_price_premium IS NULL)",
}


def build_supplier_examples(
    supplier_master: DataFrame,
    profiles: DataFrame,
    positions: DataFrame,
    test_start: date = TEST_START_DATE,
) -> DataFrame:
    """Return the label, `split` and `FEATURES` for each registered supplier with order lines."""
    split_expr = f"""CASE
        WHEN archetype IS NULL THEN 'unlabelled'
        WHEN reviewed_on < DATE '{test_start}' THEN 'train'
        ELSE 'test'
    END"""
    return (
        supplier_master.select(
            "supplier_id", *named_exprs(split=split_expr), "archetype"
        )
        .join(profiles, "supplier_id")
        .join(positions, "supplier_id", "left")
        .select(*_NON_FEATURE_COLUMNS, *named_exprs(**FEATURES))
    )


@dataclass(frozen=True)
class ArchetypeModel:
    """Multinomial logistic regression on `FEATURES`, with class labels in `archetypes`."""

    archetypes: Sequence[str]
    regression: LogisticModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> ArchetypeModel | None:
        """Fit on labelled rows from `build_supplier_examples`, or return None if there are none."""
        if train_df.isEmpty():
            return None
        label_indexer = StringIndexer(
            inputCol="archetype", outputCol="number", stringOrderType="alphabetAsc"
        ).fit(train_df)
        archetypes = list(label_indexer.labels)
        if len(archetypes) == 1:
            return cls(archetypes, LogisticModel.constant(FEATURES, 0.0))
        indexed_df = label_indexer.transform(train_df)
        return cls(
            archetypes,
            LogisticModel.fit(indexed_df, FEATURES, "number", "multinomial", 0.003),
        )

    @classmethod
    def load(cls, store: Store) -> ArchetypeModel:
        document = store.read_document(MODEL_TABLE)
        return cls(document["archetypes"], LogisticModel(**document["regression"]))

    def save(self, store: Store) -> None:
        store.write_document(MODEL_TABLE, asdict(self))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the most likely archetype and its probability for each supplier."""
        scores_expr = f"array({', '.join(self.regression.scores())})"
        argmax_expr = "int(array_position(scores, best))"
        return examples.select(
            "*", *named_exprs(scores=scores_expr, best="array_max(scores)")
        ).select(
            *_NON_FEATURE_COLUMNS,
            *named_exprs(
                predicted_archetype=f"element_at({literal(self.archetypes)}, {argmax_expr})",
                confidence="1 / aggregate(scores, 0D, (odds, one) -> odds + exp(one - best))",
            ),
        )


def train_and_predict(examples: DataFrame, store: Store) -> DataFrame:
    """Fit on the train split and save the model, all suppliers' predictions and test accuracy."""
    examples = stage(examples)
    model = ArchetypeModel.fit(examples.filter("split = 'train'"))
    if model:
        model.save(store)
        predictions = ArchetypeModel.load(store).predict(examples)
    else:
        log.warning("no supplier has a verdict to learn from")
        null_predictions = named_exprs(
            predicted_archetype="string(NULL)", confidence="double(NULL)"
        )
        predictions = examples.select(*_NON_FEATURE_COLUMNS, *null_predictions)

    stored_predictions = store.write("archetype_predictions", predictions)
    metrics = named_exprs(
        train_suppliers="count_if(split = 'train')",
        test_suppliers="count_if(split = 'test')",
        test_accuracy="avg(int(predicted_archetype = archetype)) FILTER (WHERE split = 'test')",
    )
    report = stored_predictions.agg(*metrics).first().asDict()
    store.write_document("archetype_report", report)
    log.info("predicted supplier archetypes: %s", report)
    return stored_predictions
