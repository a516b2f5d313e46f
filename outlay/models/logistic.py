"""Logistic regression fitted with Spark ML and scored as a SQL expression.

Representing a model as plain coefficients makes it human-readable and JSON-serialisable, and lets
scoring run inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from outlay.distributed.staging import stage
from outlay.functions.formulas import named_exprs, weighted_sum


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients for one linear score per class, or a single log-odds score if binomial."""

    intercepts: Sequence[float]
    coefficients: Sequence[Mapping[str, float]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Collection[str],
        label: str,
        family: str,
        reg_param: float,
    ) -> LogisticModel:
        """Fit on the `features` columns. `label` is a SQL expression for the 0-based class index.

        Identical examples are aggregated into one weighted row, so for low-cardinality features
        the cost of each optimiser iteration does not grow with the input size.
        """
        weighted_df = stage(
            examples.groupBy(*features, *named_exprs(label=f"double({label})")).count()
        )
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(weighted_df)
        model = LogisticRegression(
            family=family, weightCol="count", regParam=reg_param, maxIter=60, tol=1e-4
        ).fit(vectors)
        weights = [
            dict(zip(features, row))
            for row in model.coefficientMatrix.toArray().tolist()
        ]
        return cls(model.interceptVector.toArray().tolist(), weights)

    @classmethod
    def constant(cls, features: Collection[str], intercept: float) -> LogisticModel:
        """Return an intercept-only model, for training data with a single class."""
        return cls([intercept], [dict.fromkeys(features, 0.0)])

    def scores(self) -> list[str]:
        """Return the SQL expression for each linear score."""
        return [
            f"({intercept}D + {weighted_sum(weights)})"
            for intercept, weights in zip(self.intercepts, self.coefficients)
        ]
