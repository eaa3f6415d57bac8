"""Distribution drift between groups of rows and a baseline group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.execution import cached, materialize_summary
from meterline.functions.numeric import magnitude_bucket
from meterline.operators.quantiles import value_counts
from meterline.operators.reshape import stack

_BUCKETS_PER_OCTAVE = 2**12


def compute_drift(
    df: DataFrame, columns: Sequence[str], by: str, baseline: object
) -> DataFrame:
    """Compare each other group to ``baseline`` per column: row counts, means and ``ks_distance``.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance, or null if the baseline has no rows.
    ``df`` is scanned once. Cumulative counts are computed within narrow value buckets and then
    across buckets, so no task sorts all values of a column.
    """
    group_keys = [by, "column_no"]
    with cached(value_counts(stack(df, columns, by), "value", group_keys)) as counts:
        mean = F.sum(F.col("rows") * F.col("value")) / F.sum("rows")
        group_stats = materialize_summary(
            counts.groupBy(group_keys).agg(
                F.sum("rows").alias("trips"), mean.alias("mean")
            )
        )
        is_baseline = F.col(by) == baseline
        baseline_stats = (
            group_stats.filter(is_baseline)
            .drop(by)
            .toDF("column_no", "base_trips", "base_mean")
        )
        paired_stats = group_stats.filter(~is_baseline).join(
            baseline_stats, "column_no", "left"
        )

        group_counts = counts.filter(~is_baseline).select(
            *group_keys, "value", "rows", F.lit(0).alias("base_rows")
        )
        baseline_counts = (
            counts.filter(is_baseline)
            .drop(by)
            .join(paired_stats.select(group_keys), "column_no")
        )
        combined_counts = group_counts.union(
            baseline_counts.select(*group_keys, "value", F.lit(0), "rows")
        )
        cdf_diff = F.abs(
            F.col("rows") / F.col("trips") - F.col("base_rows") / F.col("base_trips")
        )
        column_name = F.lit(list(columns))[F.col("column_no")].alias("column_name")
        return materialize_summary(
            _cumulative_counts(combined_counts, group_keys, ["rows", "base_rows"])
            .join(paired_stats, group_keys)
            .groupBy(by, column_name, "trips", "base_trips", "mean", "base_mean")
            .agg(F.max(cdf_diff).alias("ks_distance"))
            .fillna({"base_trips": 0})
        )


def _cumulative_counts(
    counts: DataFrame, group_keys: list[str], count_columns: list[str]
) -> DataFrame:
    """Replace each count column with its cumulative sum within the group, ordered by value."""
    bucketed = counts.withColumn(
        "band", magnitude_bucket(F.col("value"), _BUCKETS_PER_OCTAVE)
    )
    group_window = Window.partitionBy(group_keys).orderBy("band")
    bucket_window = Window.partitionBy(*group_keys, "band").orderBy("value")
    bucket_counts = bucketed.groupBy(*group_keys, "band").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    offsets = (
        (F.sum(name).over(group_window) - F.col(name)).alias(f"{name}_below")
        for name in count_columns
    )
    return bucketed.join(
        bucket_counts.select(*group_keys, "band", *offsets), [*group_keys, "band"]
    ).withColumns(
        {
            name: F.col(f"{name}_below") + F.sum(name).over(bucket_window)
            for name in count_columns
        }
    )
