"""Load text files as numbered lines, from a directory or an existing table of lines."""

import re
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.execution import materialize_summary, pin_partitions, create_local_df
from meterline.operators.joins import BROADCAST_IDS
from meterline.schema import FILE_LINE_SCHEMA


class FileLines(NamedTuple):
    """Numbered text lines and a per-file summary.

    ``lines`` has ``file_path``, a 1-based ``line_no`` and ``line_text``.
    ``files`` has each file's ``file_path``, ``total_lines`` and ``first_line``.
    """

    lines: DataFrame
    files: DataFrame


def from_table(lines: DataFrame, pattern: str = "*") -> FileLines:
    """Build ``FileLines`` from a table of lines, prefiltered by ``pattern``.

    Only the pattern's longest literal substring is checked, so non-matching files may remain.
    """
    # Use a simple predicate that can be pushed down to skip Parquet row groups.
    lines = lines.filter(
        F.col("file_path").contains(max(re.split(r"[*?]", pattern), key=len))
    )
    # Scan twice so that line_text is read only from row groups that may contain a first line.
    line_counts = lines.groupBy("file_path").agg(F.count("*").alias("lines"))
    first_lines = lines.filter(F.col("line_no") == 1).select(
        "file_path", F.lit(0), "line_text"
    )
    return FileLines(
        lines,
        _summarize_by_file(
            line_counts.withColumn("first_line", F.lit(None)).union(first_lines)
        ),
    )


def read_file_lines(
    spark: SparkSession,
    input_dir: str,
    pattern: str = "*",
    known: DataFrame | None = None,
) -> FileLines:
    """Recursively read files matching ``pattern`` in ``input_dir``, excluding ``known`` paths.

    Spark splits large files into blocks. One scan counts the lines per block, and later scans
    derive line numbers from those counts, so no file is coalesced, copied or shuffled. Files older
    than the oldest new file are not opened.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    if known is not None:
        listing = reader.load(input_dir, "binaryFile").select(
            "_metadata.file_path", "modificationTime"
        )
        new_files = listing.join(known, "file_path", "left_anti")
        if (
            min_mtime := new_files.agg(
                F.min(F.unix_seconds("modificationTime"))
            ).first()[0]
        ) is None:
            return from_table(create_local_df(spark, [], FILE_LINE_SCHEMA))
        modified_after = datetime.fromtimestamp(min_mtime - 1, UTC).strftime(
            "%Y-%m-%dT%H:%M:%S"
        )
        reader = reader.options(modifiedAfter=modified_after, timeZone="UTC")

    raw_lines = reader.text(input_dir).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line_text"),
    )
    raw_lines = pin_partitions(raw_lines).withColumns(
        {"task": F.shiftright("row", 33), "block": F.xxhash64("file_path", "start")}
    )
    block_stats = raw_lines.groupBy("task", "block", "file_path", "start").agg(
        F.count("*").alias("lines"),
        F.max("row").alias("last_row"),
        F.min_by(F.when(F.col("start") == 0, F.col("line_text")), "row").alias(
            "first_line"
        ),
    )
    if known is not None:
        block_stats = block_stats.join(known, "file_path", "left_anti")
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("start"))
    blocks = materialize_summary(
        block_stats.withColumn("shift", last_line_no - F.col("last_row"))
    )
    offsets = blocks.select("task", "block", "shift")
    offsets = F.broadcast(offsets) if offsets.count() <= BROADCAST_IDS else offsets
    lines = raw_lines.join(offsets, ["task", "block"]).select(
        "file_path", (F.col("row") + F.col("shift")).alias("line_no"), "line_text"
    )
    return FileLines(lines, _summarize_by_file(blocks))


def _summarize_by_file(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy("file_path").agg(
        F.sum("lines").alias("total_lines"), F.max("first_line").alias("first_line")
    )
