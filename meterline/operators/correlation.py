"""Correlation matrices and linear trend lines."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.functions.numeric import is_not_null_or_nan, has_multiple_values
from meterline.operators.moments import Moments, compute_grouped_moments


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's correlation per ordered column pair, over its ``n`` pairwise-complete rows.

    A single pass groups the rows by a bitmask of their missing columns. A pair's moments are
    summed over the groups where both are present. The correlation is null unless both columns
    vary in those rows.
    """
    is_present = {name: is_not_null_or_nan(F.col(name)) for name in columns}
    bits = {name: 2**i for i, name in enumerate(columns)}
    filled_df = df.select(
        sum(
            F.when(is_present[name], 0).otherwise(bits[name]) for name in columns
        ).alias("gaps"),
        *(
            F.when(is_present[name], F.col(name)).otherwise(0.0).alias(name)
            for name in columns
        ),
    )
    moments_by_mask = compute_grouped_moments(filled_df, columns, ["gaps"])

    rows = []
    for a, b in product(columns, repeat=2):
        complete_groups = (
            moments
            for (mask,), moments in moments_by_mask.items()
            if not mask & (bits[a] | bits[b])
        )
        pair_moments = Moments.total(columns, complete_groups)
        rows.append((a, b, pair_moments.rows, pair_moments.correlation(a, b)))
    return create_local_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, n bigint, correlation double",
    )


def fit_trend_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` for each group and report its R-squared.

    The slope and intercept are null if ``x`` is constant. If only ``y`` is constant, the slope is
    0 and ``r2`` is null.
    """
    xs = F.col(x).cast("double")
    ys = F.col(y).cast("double")
    slope = F.when(
        has_multiple_values(xs),
        F.when(has_multiple_values(ys), F.regr_slope(ys, xs)).otherwise(0.0),
    )
    return (
        df.filter(is_not_null_or_nan(xs) & is_not_null_or_nan(ys))
        .groupBy(*by)
        .agg(
            F.count("*").alias("trips"),
            slope.alias("slope"),
            (F.avg(ys) - slope * F.avg(xs)).alias("intercept"),
            F.when(
                has_multiple_values(xs) & has_multiple_values(ys), F.regr_r2(ys, xs)
            ).alias("r2"),
        )
    )
