"""Aggregated data for histograms, density curves and scatter plots.

Each result is computed from all rows and is small enough to plot, regardless of input size.
"""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterline.execution import cached, create_local_df
from meterline.functions.numeric import (
    equal_width_bin,
    is_not_null_or_nan,
    has_multiple_values,
)
from meterline.operators.quantiles import quantiles_from_counts, value_counts
from meterline.operators.reshape import lookup_by_column_no, stack

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_RADIUS = 39
# Binning at this resolution changes a kernel by under 0.1%, up to ten bandwidths from its centre.
_CELLS_PER_BANDWIDTH = 128
_NEGLIGIBLE_DENSITY = 1e-100


def histograms(df: DataFrame, columns: Sequence[str], max_bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins, in one pass over ``df``.

    The number of bins follows the Freedman-Diaconis rule, falling back to the square root of the
    count when the interquartile range is 0. A constant column gets one bin with a null density.
    """
    probabilities = {"low": 0.0, "q1": 0.25, "q3": 0.75, "high": 1.0}
    with cached(value_counts(stack(df, columns), "value", ["column_no"])) as counts:
        column_stats = quantiles_from_counts(
            counts, probabilities, ["column_no"]
        ).collect()
        num_bins = {
            stats.column_no: _bin_count(stats, max_bins) for stats in column_stats
        }
        bin_expr = equal_width_bin(
            F.col("value"),
            lookup_by_column_no({stats.column_no: stats.low for stats in column_stats}),
            lookup_by_column_no(
                {stats.column_no: stats.high for stats in column_stats}
            ),
            lookup_by_column_no(num_bins),
        )
        trip_counts = _collect_totals(counts.groupBy("column_no", bin_expr).sum("rows"))

    rows = []
    for column_no, n, low, _, _, high in sorted(column_stats):
        edges, width = np.linspace(low, high, num_bins[column_no] + 1, retstep=True)
        for i in range(num_bins[column_no]):
            density = trip_counts[column_no, i] / (n * width) if width else None
            rows.append(
                (
                    columns[column_no],
                    i,
                    edges[i],
                    edges[i + 1],
                    trip_counts[column_no, i],
                    density,
                )
            )
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, bin int, bin_low double, bin_high double, "
        "trips bigint, density double",
    )


def _bin_count(stats: Row, max_bins: int) -> int:
    if stats.low == stats.high:
        return 1
    width = 2 * (stats.q3 - stats.q1) / stats.n ** (1 / 3)
    num_bins = (stats.high - stats.low) / width if width else math.isqrt(stats.n)
    return math.ceil(min(num_bins, max_bins))


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = 200,
    cut: float = 3.0,
    exact: bool = False,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per non-constant column, using Scott's rule.

    The grid has ``num_points`` evenly spaced points and extends ``cut`` bandwidths past the min
    and max. If ``exact``, kernels are evaluated once per distinct value. Otherwise values are
    first binned at a small fraction of the bandwidth and replaced by their bin's mean, which
    keeps the error far below 0.5% of the peak.
    """
    stacked = stack(df, columns)
    value = F.col("value")
    column_stats = stacked.groupBy("column_no").agg(
        F.count("*"),
        F.when(has_multiple_values(value), F.stddev_samp(value)),
        F.min(value),
        F.max(value),
    )
    sample_sizes = {}
    bandwidths = {}
    starts = {}
    steps = {}
    for column_no, n, stddev, low, high in sorted(column_stats.collect()):
        if stddev:
            sample_sizes[column_no], bandwidths[column_no] = n, stddev * n**-0.2
            starts[column_no] = low - cut * bandwidths[column_no]
            steps[column_no] = (
                high + cut * bandwidths[column_no] - starts[column_no]
            ) / (num_points - 1)

    # From here on, positions are measured in bandwidths from the start of each column's grid.
    position = (value - lookup_by_column_no(starts)) / lookup_by_column_no(bandwidths)
    cell, centre = (
        (value, F.min(position))
        if exact
        else (F.rint(position * _CELLS_PER_BANDWIDTH), F.avg(position))
    )
    cells = (
        stacked.filter(F.col("column_no").isin(*sample_sizes))
        .groupBy("column_no", cell)
        .agg(centre.alias("centre"), F.count("*").alias("rows"))
        .withColumn(
            "step", lookup_by_column_no(steps) / lookup_by_column_no(bandwidths)
        )
    )
    points_in_radius = F.sequence(
        F.expr(f"greatest(floor((centre - {_KERNEL_RADIUS}) / step), 0)"),
        F.expr(f"least(ceil((centre + {_KERNEL_RADIUS}) / step), {num_points - 1})"),
    )
    kernel_sums = _collect_totals(
        cells.withColumn("point_no", F.explode(points_in_radius))
        .groupBy("column_no", "point_no")
        .agg(F.expr("sum(rows * exp(-pow(point_no * step - centre, 2) / 2))"))
    )

    rows = []
    for column_no, n in sample_sizes.items():
        for point in range(num_points):
            density = kernel_sums[column_no, point] / (
                n * bandwidths[column_no] * math.sqrt(2 * math.pi)
            )
            density = density if density >= _NEGLIGIBLE_DENSITY else 0.0
            rows.append(
                (
                    columns[column_no],
                    point,
                    starts[column_no] + point * steps[column_no],
                    density,
                )
            )
    schema = "column_name string, point_no int, x double, density double"
    return create_local_df(df.sparkSession, rows, schema)


def _collect_totals(totals: DataFrame) -> Counter:
    """Collect totals keyed by column number and bin or point index. Missing keys default to 0."""
    return Counter(
        {(column_no, index): total for column_no, index, total in totals.collect()}
    )


def scatter_grid(df: DataFrame, x: str, y: str, num_bins: int = 50) -> DataFrame:
    """Count trips in each non-empty cell of a uniform 2D grid, for a binned scatter plot."""
    points = df.select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    points = points.filter(is_not_null_or_nan("x") & is_not_null_or_nan("y"))
    bounds = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    x_low, x_high, y_low, y_high = (F.lit(bound).cast("double") for bound in bounds)

    cells = points.groupBy(
        equal_width_bin(F.col("x"), x_low, x_high, F.lit(num_bins)).alias("x_bin"),
        equal_width_bin(F.col("y"), y_low, y_high, F.lit(num_bins)).alias("y_bin"),
    ).agg(F.count("*").alias("trips"))
    return cells.select(
        "x_bin",
        "y_bin",
        (x_low + (F.col("x_bin") + 0.5) * (x_high - x_low) / num_bins).alias("x_mid"),
        (y_low + (F.col("y_bin") + 0.5) * (y_high - y_low) / num_bins).alias("y_mid"),
        "trips",
    )
