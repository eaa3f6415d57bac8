"""Helpers for controlling DataFrame evaluation and limiting data collected to the driver."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.session import get_checkpoint_dir

K = TypeVar("K")
V = TypeVar("V")

# Summaries up to this many rows are kept on the driver; larger ones are checkpointed.
MAX_SUMMARY_ROWS = 50_000


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block, keeping lineage so lost partitions are recomputed."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that expensive columns are evaluated only once.

    Spark inlines a column's expression into every downstream filter on it, and generates a single
    method for consecutive projections, which the JVM will not JIT-compile if it is too large. A
    generator expression prevents both without changing the rows or adding a shuffle or stage.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def pin_partitions(df: DataFrame) -> DataFrame:
    """Keep the partitioning of ``df`` stable across scans without persisting it.

    Spark otherwise recomputes file splits per query, based on the executors currently available.
    This uses the Java API because PySpark has no equivalent that keeps the rows in the JVM.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def materialize_summary(
    summary_df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> DataFrame:
    """Materialize a summary so that later actions do not rescan its input.

    A summary of up to ``max_rows`` rows becomes a local relation, whose size is known to the
    optimizer. A larger one is checkpointed.
    """
    with cached(summary_df):
        arrow_table = summary_df.limit(max_rows + 1).toArrow()
        if len(arrow_table) > max_rows:
            return checkpoint_to_shared_dir(summary_df.select("*"))
    return summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, raising above ``max_rows`` rather than truncating or exhausting memory."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent steps concurrently so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
