"""Summary statistics for columns and groups of trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from meterline.execution import cached, materialize_summary
from meterline.functions.numeric import normal_quantile, quoted
from meterline.operators.joins import null_safe_join
from meterline.operators.quantiles import quantiles_from_counts, value_counts
from meterline.operators.reshape import reindex_by_columns, stack


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count total rows, nulls and NaNs for each column in one pass."""
    dtypes = dict(df.dtypes)
    count_structs = []
    for name in columns or df.columns:
        is_nan = (
            f"isnan({quoted(name)})" if dtypes[name] in ("float", "double") else "false"
        )
        count_structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.expr("count(*) AS total_rows"),
                F.expr(f"count(*) - count({quoted(name)}) AS null_rows"),
                F.expr(f"count_if({is_nan}) AS nan_rows"),
            )
        )
    return df.agg(F.array(*count_structs).alias("audits")).select(F.inline("audits"))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, min and max per column, plus mean and sample stddev for numeric columns.

    Unlike ``DataFrame.describe``, numeric statistics stay numeric: string columns report
    ``min_text`` and ``max_text`` instead. Nulls and NaNs are not counted, and columns that are
    neither numeric nor string are skipped.
    """
    fields = [df.schema[name] for name in columns or df.columns]
    numeric_columns = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    string_columns = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]

    # Stack each string as its length and add the string to the grouping key. String min/max would
    # force a sort-based aggregation, so they are computed in a second step over distinct strings.
    lengths = {f"length_of_{name}": F.length(name) for name in string_columns}
    stacked = stack(
        df.withColumns(lengths), [*numeric_columns, *lengths], *string_columns
    )
    string_values = (
        F.when(F.col("column_no") == i, F.col(name))
        for i, name in enumerate(string_columns, len(numeric_columns))
    )
    agg_funcs = {
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    partial_stats = stacked.groupBy(
        "column_no", F.coalesce(*string_values, F.lit("")).alias("text")
    ).agg(
        F.count("*").alias("n"),
        *(func("value").alias(name) for name, func in agg_funcs.items()),
    )
    is_numeric = F.col("column_no") < len(numeric_columns)
    summary = partial_stats.groupBy("column_no").agg(
        F.sum("n").alias("n"),
        *(F.when(is_numeric, F.first(name)).alias(name) for name in agg_funcs),
        F.when(~is_numeric, F.min("text")).alias("min_text"),
        F.when(~is_numeric, F.max("text")).alias("max_text"),
    )
    return reindex_by_columns(summary, numeric_columns + string_columns)


def group_summary(
    df: DataFrame, by: Sequence[str], means: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``trips`` and averages per group. ``means`` maps output names to input columns."""
    averages = (F.avg(column).alias(name) for name, column in (means or {}).items())
    return df.groupBy(*by).agg(F.count("*").alias("trips"), *averages)


def group_summary_with_median(
    df: DataFrame, by: Sequence[str], means: Mapping[str, str], median: tuple[str, str]
) -> DataFrame:
    """Compute ``group_summary`` plus an exact ``median`` in one pass over ``df``."""
    median_alias, median_column = median
    subtotals = [F.sum(column).alias(f"{name}_sum") for name, column in means.items()]
    subtotals += [
        F.count(column).alias(f"{name}_count") for name, column in means.items()
    ]
    with cached(value_counts(df, median_column, by, also=subtotals)) as counts:
        summary = counts.groupBy(*by).agg(
            F.sum("rows").alias("trips"),
            *(
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in means
            ),
        )
        medians = quantiles_from_counts(counts, {median_alias: 0.5}, by).drop("n")
        return materialize_summary(null_safe_join(summary, medians, by, "left"))


def with_shares(counts: DataFrame, digits: int | None = None) -> DataFrame:
    """Add ``share_pct``, the percentage of total ``trips``, optionally rounded half to even."""
    counts = materialize_summary(counts)
    total = counts.agg(F.sum("trips")).first()[0]
    share = F.col("trips") * 100 / F.lit(total).cast("long")
    return counts.withColumn(
        "share_pct", share if digits is None else F.bround(share, digits)
    )


def mean_confidence_interval(
    column: str, alias: str, level: float = 0.95
) -> list[Column]:
    """Return aggregate expressions for the mean, named ``alias``, and its confidence interval.

    The interval uses the large-sample normal approximation and is null for a single row.
    """
    mean = F.avg(column)
    margin = normal_quantile(level) * F.try_divide(
        F.stddev_samp(column), F.sqrt(F.count(column))
    )
    return [
        mean.alias(alias),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    ]


def group_mean_confidence_interval(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    alias: str = "mean",
    level: float = 0.95,
) -> DataFrame:
    """Compute ``trips``, the mean of ``column`` and its normal confidence interval per group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("trips"), *mean_confidence_interval(column, alias, level)
    )
