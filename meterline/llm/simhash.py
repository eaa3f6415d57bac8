"""Near-duplicate detection using 64-bit SimHash fingerprints and an exact, tiled comparison.

The Hamming distance between two fingerprints is at least the difference of their popcounts, and the
same holds for each part of the 64 bits. Distinct fingerprints are therefore bucketed into cells by
their per-part popcounts, and each cell is split into tiles. Only tiles whose popcounts differ by at
most the radius are compared, using XOR and popcount. The number of parts grows with the number of
fingerprints, which keeps the work per fingerprint nearly constant. Neither the number of parts nor
the tile size affects the result.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import slice_by_size
from meterline.llm.components import connected_components, spanning_edges
from meterline.llm.frames import (
    document_identity,
    join_salted,
    packed,
    aggregate_salted,
    with_salt,
    materialize,
    text_or_empty,
    unpacked,
)

SHINGLE_WORDS = 3
RADIUS = 2
TILE_ROWS = 4096

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WHITESPACE = "\t\n\x0b\x0c\r"
# Finer cells would be too sparse, or have too many neighbours, to justify the shuffle cost.
_MIN_CELL_ROWS = 512
_MAX_NEIGHBOURS = 1000
_COMPARISON_BATCH_SIZE = 1 << 16


def compute_simhashes(
    docs: DataFrame, key: Column, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and the SimHash ``fingerprint`` of its full text, as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, duplicates included. A text shorter than one shingle is treated
    as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(" ", *(F.get("words", start + i) for i in range(shingle_words)))
        )

    normalized = F.translate(
        text_or_empty(text),
        _UPPER + _WHITESPACE,
        _UPPER.lower() + " " * len(_WHITESPACE),
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    hashes = F.when(F.size("words") > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array(F.lit(0))
    )
    words = docs.select(
        key.alias("key"), F.array_remove(F.split(normalized, " "), "").alias("words")
    )
    return words.select(
        "key", F.arrow_udf(_majority_bits, "long")(hashes).alias("fingerprint")
    )


def _majority_bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    lane_mask = np.uint64(0x0101010101010101)
    for batch in batches:
        for row_slice in slice_by_size(pc.list_value_length(batch), 1 << 16):
            sizes = pc.list_value_length(batch[row_slice]).to_numpy().astype(np.int64)
            hashes = batch[row_slice].flatten().to_numpy().view(np.uint64)
            starts = np.cumsum(sizes) - sizes
            # Each byte of a sum counts one bit position. Cap chunks at 255 hashes to avoid overflow.
            chunk_starts = np.union1d(starts, np.arange(0, len(hashes), 255))
            sums = [
                np.add.reduceat((hashes >> np.uint64(bit)) & lane_mask, chunk_starts)
                for bit in range(8)
            ]
            counts = np.stack([total.view(np.uint8) for total in sums], axis=1).reshape(
                -1, 64
            )
            votes = np.add.reduceat(
                counts, np.searchsorted(chunk_starts, starts), dtype=np.int64
            )
            bits = np.packbits(2 * votes > sizes[:, None], axis=1, bitorder="little")
            yield pa.array(bits.view(np.int64).ravel())


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    num_parts: int | None = None,
) -> DataFrame:
    """Return edges (``node``, ``other``) that span the components of the near-duplicate graph.

    The ``fingerprint`` column must be distinct and cheap to read. Each tile comparison emits a
    spanning forest of its matching pairs rather than every pair.
    """
    num_parts = num_parts or _choose_num_parts(fingerprints.count(), radius)
    popcounts = (
        F.bit_count(
            F.shiftrightunsigned(F.shiftleft("fingerprint", low), 64 - (high - low))
        )
        for low, high in _part_bounds(num_parts)
    )
    cells = with_salt(
        fingerprints.select("fingerprint", F.array(*popcounts).alias("cell")),
        "fingerprint",
    )
    tile_counts = aggregate_salted(
        cells, ["cell"], F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    tiles = materialize(
        join_salted(cells, tile_counts, ["cell"])
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(
            F.max("tiles").alias("tiles"),
            F.collect_list("fingerprint").alias("members"),
        ),
        "tiles",
    )

    # Keep only one of each pair of opposite offsets, so each pair of cells is compared once.
    forward_offsets = [
        list(offset)
        for offset in _neighbour_offsets(num_parts, radius)
        if offset >= (0,) * num_parts
    ]
    neighbour_cells = F.transform(
        F.from_json(F.lit(str(forward_offsets)), "array<array<int>>"),
        lambda offset: F.zip_with("cell", offset, lambda count, delta: count + delta),
    )
    other_tiles = tiles.toDF("other_cell", "other_tile", "other_tiles", "other_members")
    tile_pairs = (
        tiles.select("cell", "tile", F.explode(neighbour_cells).alias("other_cell"))
        .join(other_tiles.select("other_cell", "other_tiles").distinct(), "other_cell")
        .withColumn(
            "other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
        )
        .filter("cell <> other_cell OR tile <= other_tile")
        .join(tiles, ["cell", "tile"])
        .join(other_tiles, ["other_cell", "other_tile"])
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                edges = _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(edges[0]):
                    yield pa.record_batch(list(edges), names=["node", "other"])

    return tile_pairs.select("members", "other_members").mapInArrow(
        compare_tile_pairs, "node long, other long"
    )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    batch_rows = max(_COMPARISON_BATCH_SIZE // len(right), 1)
    matches = []
    for start in range(0, len(left), batch_rows):
        diff_bits = (left[start : start + batch_rows, None] ^ right).view(np.uint64)
        matches.append(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius) + start * len(right)
        )
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
    return spanning_edges(left[left_indices], right[right_indices])


def _part_bounds(num_parts: int) -> list[tuple[int, int]]:
    return list(pairwise(64 * part // num_parts for part in range(num_parts + 1)))


def _neighbour_offsets(num_parts: int, radius: int) -> list[tuple[int, ...]]:
    """Return all vectors of per-part popcount offsets with an L1 norm of at most ``radius``."""
    if num_parts == 0:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (first, *rest)
        for first in deltas
        for rest in _neighbour_offsets(num_parts - 1, radius - abs(first))
    ]


def _choose_num_parts(count: int, radius: int) -> int:
    """Return the largest part count within the cell size and neighbour limits, for random input."""

    def is_within_limits(num_parts: int) -> bool:
        widths = [high - low for low, high in _part_bounds(num_parts)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        return (
            count * collision_prob >= _MIN_CELL_ROWS
            and len(_neighbour_offsets(num_parts, radius)) <= _MAX_NEIGHBOURS
        )

    num_parts = 1
    while is_within_limits(num_parts + 1):
        num_parts += 1
    return num_parts


def _with_group_min_key(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add each near-duplicate group's minimum key, as ``least``, to ``compute_simhashes`` rows."""
    rows = with_salt(materialize(fingerprints, "simhashes"), "key")
    distinct = materialize(
        aggregate_salted(rows, ["fingerprint"], F.min("key").alias("own")), "simhashes"
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = with_salt(
        distinct.join(roots, "fingerprint", "left"), "fingerprint"
    ).select(
        "fingerprint",
        "own",
        "salt",
        F.col("salts").alias("row_salts"),
        F.coalesce("root", "fingerprint").alias("root"),
    )
    groups = join_salted(
        with_roots,
        aggregate_salted(with_roots, ["root"], F.min("own").alias("least")),
        ["root"],
    )
    min_keys = groups.select("fingerprint", "least", F.col("row_salts").alias("salts"))
    return join_salted(rows, min_keys, ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``radius``, and the id
    is the minimum key in the connected component. Texts without words form one group. Null keys are
    ignored when choosing the id, so a group with only null keys has a null id. Duplicate rows are
    preserved, and other columns are ignored.
    """
    groups = _with_group_min_key(
        compute_simhashes(docs, F.col(key), text, shingle_words), radius
    )
    return groups.select(
        F.col("key").alias(key), "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum key in each near-duplicate group, with all its columns.

    Null keys sort last. Ties are broken by a hash of the text, then arbitrarily. The texts are
    shuffled once, after map-side deduplication on the key and text hash.
    """
    identity = document_identity(key, text)
    groups = _with_group_min_key(
        compute_simhashes(docs, identity, text, shingle_words), radius
    )
    keys_to_drop = groups.filter("key <> least").select("key").distinct()
    # Materialising makes struct fields nullable. Casting inside the join would add a shuffle.
    rows = packed(
        docs, key=identity.cast(keys_to_drop.schema["key"].dataType)
    ).dropDuplicates(["key"])
    return unpacked(rows.join(keys_to_drop.hint("merge"), "key", "left_anti"))
