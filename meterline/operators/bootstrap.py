"""Bootstrap confidence intervals for group means, without replicating rows per resample."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.execution import cached, materialize_summary
from meterline.operators.joins import null_safe_join
from meterline.operators.quantiles import value_counts
from meterline.operators.sampling import SEED


def bootstrap_mean_interval(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str = "mean",
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return ``trips``, the mean of ``value_col`` and a percentile bootstrap interval per group.

    Resampling rows with replacement is a multinomial draw over their distinct values, so after
    one counting pass the cost no longer depends on the number of rows. A group's values are hashed
    into shards. Each resample is allocated across the shards first and then drawn within each
    shard, which gives exactly the same distribution. The interval is null for a single-row group.
    """
    with cached(value_counts(df, value_col, by)) as counts_df:
        # Shard count and shard size both grow only as the square root of the distinct value count.
        shard_count = 1 + math.isqrt(counts_df.count()) // 32
        shards_df = counts_df.groupBy(
            *by, F.pmod(F.hash("value"), shard_count).alias("shard")
        ).agg(
            F.sort_array(F.collect_list(F.struct("value", "rows"))).alias("counts"),
            F.sum("rows").alias("rows"),
            F.sum(F.col("value") * F.col("rows")).alias("total"),
        )
        groups_df = shards_df.groupBy(*by).agg(
            F.sort_array(F.collect_list(F.struct("shard", "rows"))).alias("shards"),
            F.sum("rows").alias("trips"),
            (F.sum("total") / F.sum("rows")).alias(output_col),
        )
        shard_sums = _make_resample_sums_udf(n_resamples)(
            F.xxhash64(F.lit(seed), *by),
            F.array_position("shards.shard", F.col("shard")) - 1,
            "shards.rows",
            "counts.value",
            "counts.rows",
        )
        means_df = (
            null_safe_join(shards_df, groups_df, by)
            .repartition(df.sparkSession.sparkContext.defaultParallelism, *by, "shard")
            .select(
                *by,
                "trips",
                output_col,
                F.posexplode(shard_sums).alias("resample", "sum")
            )
            .groupBy(*by, "trips", "resample")
            .agg(
                F.max(output_col).alias(output_col),
                (F.sum("sum") / F.col("trips")).alias("resample_mean"),
            )
        )

        def ci_bound(probability: float) -> Column:
            return F.when(
                F.col("trips") > 1, F.percentile("resample_mean", probability)
            )

        intervals_df = means_df.groupBy(*by, "trips").agg(
            F.max(output_col).alias(output_col),
            ci_bound((1 - confidence) / 2).alias("ci_low"),
            ci_bound((1 + confidence) / 2).alias("ci_high"),
        )
        return materialize_summary(intervals_df)


def _make_resample_sums_udf(n_resamples: int) -> Callable[..., Column]:
    """Build a pandas UDF that computes a shard's partial sum for each resample."""

    def resample_shard(group_seed, shard_idx, shard_rows, values, counts):
        group_seed = int(group_seed) % 2**64
        # All shards of a group use the same seed here, so they agree on each shard's sample size.
        sample_sizes = np.random.default_rng([group_seed, 0]).multinomial(
            shard_rows.sum(), shard_rows / shard_rows.sum(), n_resamples
        )
        shard_rng = np.random.default_rng([group_seed, 1 + shard_idx])
        probs = counts / counts.sum()
        return [
            shard_rng.multinomial(size, probs) @ values
            for size in sample_sizes[:, shard_idx]
        ]

    @F.pandas_udf("array<double>")
    def resampled_sums(*columns: pd.Series) -> pd.Series:
        return pd.Series([resample_shard(*shard) for shard in zip(*columns)])

    return resampled_sums
