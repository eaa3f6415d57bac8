"""Column means and co-moments: the sufficient statistics for linear regression and correlation.

Moments of disjoint sets of rows can be merged, so one grouped pass covers every cross-validation
fold, backtest day or streaming batch.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterline.execution import collect_bounded, create_local_df
from meterline.functions.numeric import double_literal, quoted
from meterline.operators.cleaning import warn_dropped_rows
from meterline.operators.reshape import lookup_by_column_no

# Maximum groups collected to the driver: enough for over two centuries of daily groups.
MAX_GROUPS = 75_000

MOMENTS_SCHEMA = (
    "column_no int, column_name string, rows bigint, "
    "mean double, comoments array<double>, low double, high double"
)


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means, min/max and co-moments (sums of products of deviations) of columns."""

    columns: tuple[str, ...]
    rows: int
    means: np.ndarray
    comoments: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def total(
        cls, columns: Sequence[str], partials: Iterable["Moments"] = ()
    ) -> "Moments":
        """Merge partial moments, returning empty moments if there are none."""
        zeros = np.zeros(len(columns))
        empty = cls(
            tuple(columns),
            0,
            zeros,
            np.outer(zeros, zeros),
            zeros + np.inf,
            zeros - np.inf,
        )
        return sum(partials, empty)

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.rows and other.rows):
            return self if self.rows else other
        row_count = self.rows + other.rows
        delta = other.means - self.means
        return Moments(
            self.columns,
            row_count,
            self.means + delta * (other.rows / row_count),
            self.comoments
            + other.comoments
            + np.outer(delta, delta) * (self.rows * other.rows / row_count),
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
        )

    def select(self, *columns: str) -> "Moments":
        """Return the moments for a subset of columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        comoments = self.comoments[np.ix_(indices, indices)]
        return Moments(
            columns,
            self.rows,
            self.means[indices],
            comoments,
            self.lows[indices],
            self.highs[indices],
        )

    @property
    def varying(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return (self.lows < self.highs) & (np.diag(self.comoments) > 0)

    def correlation(self, x: str, y: str) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant or empty."""
        pair = self.select(x, y)
        if not pair.varying.all():
            return None
        (sxx, sxy), (_, syy) = pair.comoments
        return float(np.clip(sxy / np.sqrt(sxx * syy), -1.0, 1.0))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a DataFrame with one row per column, readable by ``from_table``."""
        column_stats = zip(
            self.columns, self.means, self.comoments, self.lows, self.highs
        )
        rows = [
            (i, name, self.rows, *stats)
            for i, (name, *stats) in enumerate(column_stats)
        ]
        return create_local_df(spark, rows, MOMENTS_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Moments":
        _, columns, row_counts, *stats = zip(*sorted(df.collect()))
        return cls(columns, row_counts[0], *map(np.array, stats))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over rows where all ``columns`` are finite, and warn about dropped rows."""
    return Moments.total(columns, compute_grouped_moments(df, columns, by=()).values())


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute moments per group, keyed by the values of ``by``, in one pass over ``df``.

    Each input row is exploded into one row per column, which contributes to that column's row of
    the co-moment matrix. This keeps the aggregate narrow enough for whole-stage code generation.
    """
    origin = _estimate_origin(df, columns)
    aliases = [f"value_{i}" for i in range(len(columns))]
    numeric_df = df.selectExpr(
        *map(quoted, by),
        *(
            f"coalesce({quoted(name)}, double('NaN')) AS {alias}"
            for name, alias in zip(columns, aliases)
        ),
    )
    # Non-finite values propagate to the sum. Filtering on this would compute derived columns twice.
    has_non_finite = f"isnan(0 * ({' + '.join(aliases)}))"
    complete_row = F.expr(f"if({has_non_finite}, NULL, array({', '.join(aliases)}))")
    products = (
        f"sum(own * ({name} - {double_literal(offset)}))"
        for name, offset in zip(aliases, origin)
    )
    sums = (
        numeric_df.select(
            "*", F.posexplode_outer(complete_row).alias("column_no", "value")
        )
        .withColumn(
            "own", F.col("value") - lookup_by_column_no(dict(enumerate(origin)))
        )
        .groupBy(*by, "column_no")
        .agg(
            F.count("*").alias("rows"),
            F.sum("own").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.expr(f"array({', '.join(products)})").alias("products"),
        )
    )
    groups = defaultdict(list)
    for row in collect_bounded(
        sums, MAX_GROUPS * (len(columns) + 1), "rows of grouped moments"
    ):
        groups[None if row.column_no is None else row[: len(by)]].append(row)
    warn_dropped_rows(sum(row.rows for row in groups.pop(None, ())))
    return {
        key: _to_central_moments(columns, origin, column_stats)
        for key, column_stats in groups.items()
    }


def _estimate_origin(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Estimate a per-column offset to centre the data. The moments do not depend on the offset.

    Sums of raw products would suffer catastrophic cancellation on columns such as latitude, which
    have a small variance around a large mean.
    """
    sample = np.array(df.select(*columns).take(25), dtype=float).reshape(
        -1, len(columns)
    )
    finite_values = (values[np.isfinite(values)] for values in sample.T)
    return np.array(
        [np.median(values) if len(values) else 0.0 for values in finite_values]
    )


def _to_central_moments(
    columns: Sequence[str], origin: np.ndarray, column_stats: list[Row]
) -> Moments:
    column_stats = sorted(column_stats, key=lambda row: row.column_no)
    totals, products, lows, highs = (
        np.array([row[name] for row in column_stats])
        for name in ("total", "products", "low", "high")
    )
    row_count = column_stats[0].rows
    comoments = products - np.outer(totals, totals) / row_count
    return Moments(
        tuple(columns), row_count, origin + totals / row_count, comoments, lows, highs
    )
