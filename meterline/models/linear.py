"""Least squares and ridge regression, solved from the moments of the training rows.

Fitting is one aggregation and scoring is a plain column expression. Any number of penalties and
feature subsets can be solved from the same moments without rescanning the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.functions.numeric import double_literal, finite_or_null, quoted
from meterline.operators.evaluation import PREDICTION
from meterline.operators.moments import Moments, compute_moments

RIDGE_PENALTY = 0.01
COEFFICIENTS_SCHEMA = "term string, weight double, train_rows bigint"

# Relative singular value cutoff below which the scaled features are treated as collinear.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per unscaled feature. Predicts null if trained on no rows."""

    intercept: float
    weights: dict[str, float]
    train_rows: int

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        if not self.train_rows:
            return F.lit(None).cast("double")
        terms = (
            f"{double_literal(w)} * {quoted(name)}" for name, w in self.weights.items()
        )
        return F.expr(" + ".join([double_literal(self.intercept), *terms]))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null for a row with a missing or infinite feature."""
        return df.withColumn(PREDICTION, finite_or_null(self.prediction()))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, including the intercept. Empty if trained on no rows."""
        terms = {"intercept": self.intercept, **self.weights} if self.train_rows else {}
        rows = [(term, weight, self.train_rows) for term, weight in terms.items()]
        return create_local_df(spark, rows, COEFFICIENTS_SCHEMA)

    def save(self, path: str) -> None:
        self.coefficients(SparkSession.active()).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "LinearModel":
        rows = SparkSession.active().read.parquet(path).collect()
        weights = {term: weight for term, weight, _ in rows}
        return cls(
            weights.pop("intercept", 0.0), weights, rows[0].train_rows if rows else 0
        )


def fit_linear(
    train: DataFrame, label: str, features: Sequence[str], penalty: float = 0.0
) -> LinearModel:
    """Fit least squares with an intercept, or ridge regression if ``penalty`` is nonzero."""
    return solve_linear(
        compute_moments(train, [*features, label]), label, features, penalty
    )


def solve_linear(
    moments: Moments, label: str, features: Sequence[str], penalty: float = 0.0
) -> LinearModel:
    """Minimise mean squared error plus ``penalty / s * sum((weight * d) ** 2)``.

    Here ``s`` and ``d`` are the population standard deviations of the label and the feature, which
    makes the penalty equivalent to MLlib's ``regParam``. A constant feature gets a weight of 0.
    For collinear features, the solution with the minimum-norm scaled weights is returned.
    """
    x = moments.select(*features)
    y = moments.select(label)
    weights = np.zeros(len(features))
    if y.varying[0] and x.varying.any():
        active_moments = moments.select(*compress(features, x.varying), label)
        covariance = active_moments.comoments / moments.rows
        stddevs = np.sqrt(np.diag(covariance))
        correlation = covariance / np.outer(stddevs, stddevs)
        ridge = penalty / stddevs[-1] * np.eye(len(stddevs) - 1)
        scaled_weights, *_ = np.linalg.lstsq(
            correlation[:-1, :-1] + ridge, correlation[:-1, -1], rcond=_RANK_TOLERANCE
        )
        weights[x.varying] = scaled_weights * stddevs[-1] / stddevs[:-1]
    intercept = float(y.means[0] - weights @ x.means)
    return LinearModel(intercept, dict(zip(features, weights.tolist())), moments.rows)
