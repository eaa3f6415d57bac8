"""Merge-on-read table of current trip versions. A batch's cost scales with the data it affects."""

import math
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.execution import create_local_df
from meterline.functions.numeric import array_literal, count_below
from meterline.operators.joins import BROADCAST_IDS, split_by_ids
from meterline.operators.versions import get_latest_versions, upsert_by_id_range
from meterline.sources.stored import BatchTable

BLOCK_ROWS = 2**22
MAX_PENDING_BATCHES = 32

# Approximate number of rows a task can sort without spilling.
_SORTED_ROWS = 2**19
# Minimum ratio of pending versions to rows in the affected blocks that justifies a rewrite.
_REWRITE_FRACTION = 1 / 4
_MANIFEST_SCHEMA = "first_id bigint, file string"


class _State(NamedTuple):
    """Table snapshot: sorted (first id, file) pairs for the blocks, plus uncompacted versions."""

    blocks: list[tuple[int, str]]
    pending: DataFrame
    first_pending_batch: int

    def block_of_trip(self) -> Column:
        upper_bounds = [first_id - 1 for first_id, _ in self.blocks[1:]]
        return count_below(
            array_literal(upper_bounds, "bigint"), len(upper_bounds), F.col("trip_id")
        )

    def files_holding(self, ids: DataFrame) -> set[str]:
        if len(self.blocks) <= 1:
            return {file for _, file in self.blocks}
        return {
            self.blocks[index][1]
            for (index,) in ids.select(self.block_of_trip()).distinct().collect()
        }


class VersionTable:
    """Parquet files that each hold a block (a contiguous trip id range), plus pending batches.

    Batch writes are append-only. Compaction runs when too many batches are pending, or when they
    are both too large to broadcast and a significant fraction of the blocks they affect. It
    rewrites only those blocks, then writes a new manifest under the next batch id. Any interrupted
    step is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        block_rows: int = BLOCK_ROWS,
        pending_batches: int = MAX_PENDING_BATCHES,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._block_rows = block_rows
        self._pending_batches = pending_batches
        self._lists = BatchTable(spark, f"{folder}/block_lists", _MANIFEST_SCHEMA)
        self._changes = BatchTable(spark, f"{folder}/changes", schema)

    def is_started(self) -> bool:
        """Return whether a block manifest has been written."""
        return self._lists.next_batch() > 0

    def start(self, trips: DataFrame) -> None:
        """Write the initial blocks. Trip ids must be unique."""
        partitioned = trips.repartitionByRange(self._ranges(trips.count()), "trip_id")
        blocks = self._write_blocks(partitioned, F.lit(0))
        self._lists.write(0, create_local_df(self._spark, blocks, _MANIFEST_SCHEMA))

    def append(self, versions: DataFrame, batch: int | None = None) -> None:
        """Write versions as a batch (default: the next). Batch ids must be consecutive from 0."""
        batch = self._changes.next_batch() if batch is None else batch
        self._changes.write(batch, versions)
        state = self._state(before=batch + 1)
        num_pending_batches = batch + 1 - state.first_pending_batch
        if num_pending_batches >= self._pending_batches or self._repays_rewrite(state):
            self.compact()

    def compact(self) -> None:
        """Merge the pending batches into the affected blocks, leaving other blocks unchanged."""
        state = self._state()
        next_batch = self._changes.next_batch()
        if state.first_pending_batch < next_batch:
            affected_files = state.files_holding(state.pending)
            merged = self._merged_in_ranges(affected_files, state.pending)
            blocks = self._write_blocks(merged, state.block_of_trip())
            blocks += [
                block for block in state.blocks if block[1] not in affected_files
            ]
            self._lists.write(
                next_batch, create_local_df(self._spark, blocks, _MANIFEST_SCHEMA)
            )

    def read(self) -> DataFrame:
        """Return the current version of every trip.

        Only trips with pending versions are shuffled. If there are too many to broadcast, the
        affected blocks are shuffled once instead.
        """
        state = self._state()
        affected_files = state.files_holding(state.pending)
        unaffected_df = self._read_files(
            {file for _, file in state.blocks} - affected_files
        )
        return self._merged(affected_files, state.pending).union(unaffected_df)

    def around(self, ids: DataFrame, before: float = math.inf) -> DataFrame:
        """Return a superset of the versions of ``ids`` that were current before batch ``before``."""
        state = self._state(before)
        return self._read_files(state.files_holding(ids)).union(state.pending)

    def _state(self, before: float = math.inf) -> _State:
        manifest_batch = max(self._lists.last_batch(before + 1), 0)
        blocks = sorted(
            row[:2] for row in self._lists.read_last(manifest_batch + 1).collect()
        )
        pending = self._changes.read(
            range(manifest_batch, self._changes.last_batch(before) + 1)
        )
        return _State(blocks, pending.drop("batch"), manifest_batch)

    def _read_files(self, files: set[str]) -> DataFrame:
        if not files:
            return create_local_df(self._spark, [], self._schema)
        paths = (f"{self._folder}/blocks/{file}" for file in sorted(files))
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _repays_rewrite(self, state: _State) -> bool:
        if (num_pending_rows := state.pending.count()) <= BROADCAST_IDS:
            return False
        affected_df = self._read_files(state.files_holding(state.pending))
        return num_pending_rows >= _REWRITE_FRACTION * affected_df.count()

    def _ranges(self, num_rows: int) -> int:
        """Choose enough partitions to sort in memory, with one per core unless they would be tiny."""
        cores = self._spark.sparkContext.defaultParallelism
        return (
            max(num_rows // _SORTED_ROWS, min(32 * num_rows // _SORTED_ROWS, cores - 1))
            + 1
        )

    def _merged_in_ranges(self, files: set[str], pending: DataFrame) -> DataFrame:
        base_df = self._read_files(files)
        return upsert_by_id_range(
            base_df, pending, self._ranges(base_df.union(pending).count())
        )

    def _merged(self, files: set[str], pending: DataFrame) -> DataFrame:
        if pending.count() > BROADCAST_IDS:
            return self._merged_in_ranges(files, pending)
        matched_df, unmatched_df = split_by_ids(
            self._read_files(files), pending.select("trip_id")
        )
        return get_latest_versions(matched_df.union(pending)).union(unmatched_df)

    def _write_blocks(self, trips: DataFrame, block: Column) -> list[tuple[int, str]]:
        """Write id ranges as sorted files, partitioned by ``block`` and capped at ``block_rows``."""
        path = f"{self._folder}/blocks/{uuid.uuid4().hex}"
        sorted_df = trips.withColumn("block", block).sortWithinPartitions(
            "block", "trip_id"
        )
        writer = sorted_df.write.partitionBy("block")
        writer.option("maxRecordsPerFile", self._block_rows).parquet(path)
        relative_path = F.substring_index("_metadata.file_path", "/", -3).alias("file")
        by_file = (
            self._spark.read.schema(self._schema).parquet(path).groupBy(relative_path)
        )
        return [
            (first_id, file)
            for file, first_id in by_file.agg(F.min("trip_id")).collect()
        ]
