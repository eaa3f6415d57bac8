"""Shared helpers for the streaming jobs.

Each job has its own directory for its tables and checkpoint, and resumes when restarted on that
directory. No job uses a watermark: records can arrive days late, and a single meter with clock
skew would make all other records appear late.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterline.sources.stored import UpdateLog

_SALT_BUCKETS = 64


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval``. If unset, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_to_parquet(
    stream: DataFrame, folder: str, table: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table in ``folder`` using Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/{table}")
    return _start_query(writer, f"{folder}/checkpoints/{table}", interval)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each batch's new or updated rows. A restart may replay a batch."""
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    return _start_query(writer, f"{folder}/checkpoints/batches", interval)


def write_updates(
    aggregates: DataFrame, update_log: UpdateLog, folder: str, interval: str | None
) -> StreamingQuery:
    """Write the groups updated by each batch to ``update_log``."""
    return for_each_batch(
        aggregates,
        lambda batch_df, batch_id: update_log.update(batch_id, batch_df),
        folder,
        interval,
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` across all batches.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would go to
    one task. Deduplicating on a salted key first leaves at most one copy per salt bucket.
    """
    salted = stream.withColumn("lane", F.spark_partition_id() % _SALT_BUCKETS)
    return salted.dropDuplicates([key, "lane"]).drop("lane").dropDuplicates([key])
