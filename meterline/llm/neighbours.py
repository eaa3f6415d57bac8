"""Global ``lag`` and ``lead`` without a single-partition sort."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from meterline.functions.numeric import count_below

# Two keys per range are inlined in the query plan, so this caps the data collected to the driver.
MAX_RANGES = 1 << 16
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 16


class RangePartitions(NamedTuple):
    """Range-partitioned rows, with boundary rows replicated into adjacent ranges.

    ``lag`` and ``lead`` with offset 1 over ``window`` return each row's global neighbours. Filter
    on ``own`` afterwards to drop the replicas. The ``range`` column numbers the ranges in order.
    """

    rows: DataFrame
    window: WindowSpec
    own: Column


def partition_into_ranges(
    df: DataFrame, key: Column, *tiebreakers: Column, cyclic: bool = False
) -> RangePartitions:
    """Range-partition ``df``, ordered by the struct ``key`` (nulls first), then by ``tiebreakers``.

    The key should be cheap to read and nearly unique, as it alone determines the ranges. If
    ``cyclic`` is set, the order wraps around so the first and last rows are also neighbours.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * _RANGES_PER_PARTITION, MAX_RANGES - 1) * _SAMPLES_PER_RANGE
    )
    keys_df = df.select(key.alias("key"))
    sample_df = (
        keys_df.orderBy(F.xxhash64("key"))
        .limit(sample_size)
        .agg(_collect_sorted("key"))
    )
    quantiles = F.filter("key", lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0)
    num_boundaries, [boundaries] = _to_array_literals(
        sample_df.select(quantiles.alias("cuts"))
    )

    min_max_df = keys_df.groupBy(
        count_below(boundaries, num_boundaries, F.col("key"))
    ).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    num_ranges, [min_keys, max_keys] = _to_array_literals(
        min_max_df.agg(_collect_sorted("first"), _collect_sorted("last"))
    )

    source_range = F.col("home")
    offsets = F.array(
        F.lit(0),
        F.when(key == F.get(max_keys, source_range), -1),
        F.when(key == F.get(min_keys, source_range), 1),
    )
    target_range = source_range - F.col("side")
    partitioned_df = (
        df.withColumn("home", count_below(max_keys, num_ranges, key))
        .withColumn("side", F.explode(F.array_compact(offsets)))
        .withColumn(
            "range",
            F.pmod(target_range, F.lit(max(num_ranges, 1))) if cyclic else target_range,
        )
        .drop("home")
        .repartition("range")
    )
    return RangePartitions(
        partitioned_df,
        Window.partitionBy("range").orderBy("side", key, *tiebreakers),
        F.col("side") == 0,
    )


def _collect_sorted(col_name: str) -> Column:
    return F.sort_array(F.collect_list(col_name)).alias(col_name)


def _to_array_literals(df: DataFrame) -> tuple[int, list[Column]]:
    """Collect a single row of equal-length arrays; return their length and the arrays as literals."""
    size, *json_arrays = df.select(F.size(df[0]), *map(F.to_json, df.columns)).first()
    array_type = ArrayType(df.schema[0].dataType.elementType)
    return size, [
        F.from_json(F.lit(json_array), array_type) for json_array in json_arrays
    ]
