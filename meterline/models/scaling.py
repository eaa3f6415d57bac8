"""Feature scalers that are fitted on training data and can be applied to any DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.numeric import double_literal, quoted
from meterline.operators.moments import Moments, compute_moments


@dataclass(frozen=True)
class Scaler:
    """Maps each column to ``(value - offset) * factor``, or to null if ``defined`` is false."""

    offsets: dict[str, float]
    factors: dict[str, float]
    defined: bool = True

    def scaled(self) -> dict[str, Column]:
        """Return the scaling expression for each column, keyed by column name."""
        if not self.defined:
            return dict.fromkeys(self.offsets, F.lit(None).cast("double"))
        return {
            name: F.expr(f"({quoted(name)} - {double_literal(offset)})")
            * self.factors[name]
            for name, offset in self.offsets.items()
        }

    def scale(self, column: str, values: np.ndarray) -> np.ndarray:
        """Scale a NumPy array exactly as ``column`` is scaled in a DataFrame."""
        return (values - self.offsets[column]) * self.factors[column]

    def features(self) -> Column:
        """Return the scaled values as a single array column."""
        return F.when(F.lit(self.defined), F.array(*self.scaled().values()))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values."""
        return df.withColumns(self.scaled())


def fit_unit_scaler(train: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler to unit sample variance, without centring. Constant columns become 0."""
    moments = compute_moments(train, columns)
    return Scaler(
        dict.fromkeys(columns, 0.0), _inverse_stddevs(moments, moments.rows - 1, 0.0)
    )


def fit_standardizer(train: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a z-score scaler using the population stddev. Constant columns are only centred."""
    return standardizer_from_moments(compute_moments(train, columns))


def standardizer_from_moments(moments: Moments) -> Scaler:
    """Build the same scaler as ``fit_standardizer`` from precomputed moments."""
    means = dict(zip(moments.columns, moments.means.tolist()))
    return Scaler(means, _inverse_stddevs(moments, moments.rows, 1.0), moments.rows > 0)


def _inverse_stddevs(
    moments: Moments, divisor: int, fallback: float
) -> dict[str, float]:
    column_stats = zip(moments.columns, np.diag(moments.comoments), moments.varying)
    return {
        name: float(np.sqrt(divisor / sum_of_squares)) if has_variance else fallback
        for name, sum_of_squares, has_variance in column_stats
    }
