"""Append-only result storage, so that a failed job cannot corrupt earlier output."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.execution import create_local_df

SPAN_BATCHES = 128


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any Hadoop-compatible file system."""
    sc = spark.sparkContext
    glob = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = glob.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(glob)
    return sorted(status.getPath().toString() for status in statuses or ())


@dataclass(frozen=True)
class BatchTable:
    """A single-writer Parquet table with atomic, idempotent appends of numbered batches.

    Each write attempt uses its own directory and is committed once Spark writes its ``_SUCCESS``
    marker. Readers use one committed attempt per batch, so retries are safe. Batches are
    partitioned into ID ranges (spans), so finding recent batches does not list all the old ones.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch to a new attempt directory."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        attempt_dir = f"span={batch_id // SPAN_BATCHES}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
        writer.parquet(f"{self.path}/{attempt_dir}")

    def _folders(self, span: int | str = "*") -> dict[int, str]:
        markers = find_paths(
            self.spark, f"{self.path}/span={span}/batch=*/attempt=*/_SUCCESS"
        )
        attempt_dirs = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return {
            int(path.split("/")[-2].removeprefix("batch=")): path
            for path in attempt_dirs
        }

    def batches(self) -> list[int]:
        """Return all committed batch IDs in ascending order."""
        return sorted(self._folders())

    def last_batch(self, before: float = math.inf) -> int:
        """Return the highest committed batch ID below ``before``, or -1 if there is none."""
        spans = (
            path.rpartition("=")[2]
            for path in find_paths(self.spark, f"{self.path}/span=*")
        )
        for span in sorted(map(int, spans), reverse=True):
            if earlier_ids := [
                batch_id for batch_id in self._folders(span) if batch_id < before
            ]:
                return max(earlier_ids)
        return -1

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return self.last_batch() + 1

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with their ID in a trailing ``batch`` column."""
        spans = (
            ["*"]
            if batch_ids is None
            else {batch_id // SPAN_BATCHES for batch_id in batch_ids}
        )
        batch_dirs = {
            batch_id: path
            for span in spans
            for batch_id, path in self._folders(span).items()
        }
        paths = [
            batch_dirs[batch_id]
            for batch_id in (batch_dirs if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema).withColumn(
                "batch", F.lit(0)
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("span", "attempt")

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read the latest batch with an ID below ``before``."""
        last_id = self.last_batch(before)
        return self.read([last_id] if last_id >= 0 else []).drop("batch")


@dataclass(frozen=True)
class UpdateLog:
    """A merge-on-read table with one row per key, upserted by streaming micro-batches.

    A batch normally writes only its own rows. A full snapshot is written every ``whole_every``
    batches, so reads start from the latest snapshot and older batches can be expired.
    """

    table: BatchTable
    keys: Sequence[str]
    whole_every: int = 500

    def update(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch of updates. Batch IDs must be consecutive, starting at 0."""
        if batch_id > 0 and batch_id % self.whole_every == 0:
            df = self._combined(
                self.entries(batch_id).union(df.withColumn("batch", F.lit(batch_id)))
            )
        self.table.write(batch_id, df)

    def entries(self, before: float = math.inf) -> DataFrame:
        """Read the latest snapshot and subsequent updates with batch IDs below ``before``.

        Entries are not merged, which avoids a shuffle but may include superseded rows.
        """
        last_id = self.table.last_batch(before)
        return self.table.read(
            range(max(last_id - last_id % self.whole_every, 0), last_id + 1)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combined(self.entries())

    def _combined(self, entries: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*entries.drop("batch").columns), "batch")
        return (
            entries.groupBy(*self.keys).agg(latest.alias("latest")).select("latest.*")
        )


class CountLog(UpdateLog):
    """An ``UpdateLog`` whose batches increment each key's ``trips`` instead of replacing it."""

    def _combined(self, entries: DataFrame) -> DataFrame:
        return (
            entries.groupBy(*self.keys)
            .agg(F.sum("trips").alias("trips"))
            .filter("trips <> 0")
        )
