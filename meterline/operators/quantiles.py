"""Exact and approximate quantiles that never load all of a large group's values into one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.execution import cached, materialize_summary
from meterline.functions.numeric import double_literal, nan_to_null, magnitude_bucket
from meterline.operators.joins import null_safe_join
from meterline.operators.reshape import reindex_by_columns, stack

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
QUARTILES_AND_TAILS = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Maximum distinct values sorted by a single task.
MAX_SORT_VALUES = 2**20
# An octave holds 2**52 doubles, so these two bucketing rounds make any bucket small enough to sort.
_BUCKETS_PER_OCTAVE = (2**12, 2**32)

# A KLL sketch of this size has a normalized rank error of about 0.0002.
_SKETCH_SIZE = 16384
_SKETCHES_PER_MERGE = 512


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Count ``rows`` per group and distinct ``value`` of ``column``, treating NaN as null."""
    value = nan_to_null(F.col(column).cast("double")).alias("value")
    return df.groupBy(*by, value).agg(F.count("*").alias("rows"), *also)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count ``n`` and linearly interpolated quantiles for each group with values."""
    with cached(value_counts(df, column, by)) as counts:
        return materialize_summary(quantiles_from_counts(counts, probabilities, by))


def quantiles_from_counts(
    counts: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    max_sort_values: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Compute the same result as ``exact_quantiles`` from cached ``value_counts`` output.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. Instead,
    while a group has more than ``max_sort_values`` of them, counts are aggregated into buckets and
    only the buckets containing a target quantile position are kept.
    """
    candidates = counts.select(*by, "value", "rows").filter("value IS NOT NULL")
    partition_keys = list(by)
    for step, buckets_per_octave in enumerate(_BUCKETS_PER_OCTAVE):
        if (
            candidates.groupBy(*partition_keys)
            .count()
            .filter(f"count > {max_sort_values}")
            .isEmpty()
        ):
            break
        bucket_column = f"band_{step}"
        candidates = candidates.withColumn(
            bucket_column, magnitude_bucket(F.col("value"), buckets_per_octave)
        )
        by_bucket = candidates.groupBy(candidates.drop("value", "rows").columns)
        bucket_counts = by_bucket.agg(F.sum("rows").alias("rows"))
        target_buckets = materialize_summary(
            _filter_near_positions(
                bucket_counts, partition_keys, bucket_column, probabilities.values()
            ).drop("rows")
        )
        partition_keys.append(bucket_column)
        candidates = null_safe_join(
            candidates.drop("before", "n"), target_buckets, partition_keys
        )

    neighbours = _filter_near_positions(
        candidates, partition_keys, "value", probabilities.values()
    )
    return neighbours.groupBy(*by, "n").agg(
        *(_interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def _quantile_position(probability: float) -> str:
    return f"((n - 1) * {double_literal(probability)})"


def _filter_near_positions(
    counts: DataFrame,
    partition_keys: Sequence[str],
    order_by: str,
    probabilities: Iterable[float],
) -> DataFrame:
    """Keep the buckets or values that contain or are adjacent to a target quantile position.

    The result includes ``n``, the group's row count, and ``before``, the count of preceding rows.
    """
    window = Window.partitionBy(*partition_keys)
    if "before" not in counts.columns:
        counts = counts.withColumns(
            {"before": F.lit(0), "n": F.sum("rows").over(window)}
        )
    running_total = F.sum("rows").over(
        window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = counts.withColumn("before", F.expr("before - rows") + running_total)
    conditions = (
        f"before - 1 < {pos} AND {pos} < before + rows"
        for pos in map(_quantile_position, probabilities)
    )
    return ranked.filter(" OR ".join(conditions))


def _interpolate_quantile(probability: float) -> Column:
    pos = _quantile_position(probability)
    lower, upper = (
        f"max(value) FILTER (WHERE before <= {round_func}({pos}))"
        for round_func in ("floor", "ceil")
    )
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({pos} % 1))"
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row of exact quantiles per numeric column, computed in one pass over ``df``."""
    quantiles = exact_quantiles(
        stack(df, columns), "value", probabilities, ["column_no"]
    )
    return reindex_by_columns(quantiles, columns)


def estimate_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES_AND_TAILS,
) -> DataFrame:
    """Estimate quantiles per numeric column within 0.001 rank error, with exact count, min and max.

    Only fixed-size sketches are shuffled. They are merged in two stages, so no task has to read
    a sketch from every input partition.
    """
    aliases = [f"value_{i}" for i in range(len(columns))]
    numeric_df = df.select(
        F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge_group"),
        *(
            nan_to_null(F.col(name).cast("double")).alias(alias)
            for name, alias in zip(columns, aliases)
        ),
    )
    summaries = ", ".join(
        f"struct({i} AS column_no, count({name}) AS n, min({name}) AS min_value, "
        f"max({name}) AS max_value, kll_sketch_agg_double({name}, {_SKETCH_SIZE}) AS sketch)"
        for i, name in enumerate(aliases)
    )
    partial_stats = numeric_df.groupBy("merge_group").agg(
        F.expr(f"array({summaries})").alias("summaries")
    )
    partial_stats = partial_stats.select(F.inline("summaries")).filter("n > 0")
    sketch = F.kll_merge_agg_double("sketch", _SKETCH_SIZE)
    merged_stats = partial_stats.groupBy("column_no").agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        *(
            F.kll_sketch_get_quantile_double(sketch, F.lit(float(p))).alias(name)
            for name, p in probabilities.items()
        ),
        F.max("max_value").alias("max_value"),
    )
    return reindex_by_columns(merged_stats, columns)
