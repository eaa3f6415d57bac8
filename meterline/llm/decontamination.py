"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in documents."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import apply_text_kernel
from meterline.llm.cgk import ItemIndex
from meterline.llm.frames import packed, materialize, text_or_empty, unpacked

MAX_EDIT_RATIO = 0.1
TARGET_RECALL = 0.9
BLOCK_BYTES = 4 << 20

_ROW_BYTES = 16
_SLICE_BYTES = 1 << 20
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercased, trimmed UTF-8 bytes with ASCII whitespace collapsed to single spaces."""
    normalized = []
    for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist():
        text = text.translate(_WHITESPACE_TO_SPACE).strip()
        normalized.append(b" ".join(text.split()) if b"  " in text else text)
    return normalized


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    max_edit_ratio: float = MAX_EDIT_RATIO,
    recall: float = TARGET_RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` array of (``item_id``, ``edits``) for the benchmark items in each document.

    ``items`` has the columns (item_id, text). An item matches if, after ``normalize_texts`` on both
    sides, a substring of the document is within ``max_edit_ratio`` edits per byte of the item.
    Every match is verified exactly, and verbatim copies are always found. ``recall`` is the
    detection rate for copies with the maximum number of randomly placed edits; it is higher for
    closer copies.

    Null and empty texts have no matches, and items missing a text or ID are skipped. Duplicate
    documents get identical results, and duplicate items are reported once. Other columns pass
    through, but an existing ``leaks`` column is replaced. Documents are never shuffled: items are
    hash-partitioned into blocks of about ``block_bytes`` and broadcast, with one pass per block.
    """
    items = items.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    items = items.dropna().distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    packed_df = packed(docs, leaks=F.array())
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        block_leaks = _find_leaks(
            F.col("row").getField(text), block_items, max_edit_ratio, recall
        )
        # Materialize earlier passes so an executor holds only one block's index in memory at a time.
        packed_df = materialize(packed_df, "leaks") if block else packed_df
        packed_df = packed_df.withColumn("leaks", F.concat("leaks", block_leaks))
    return unpacked(packed_df, leaks=F.sort_array(F.array_distinct("leaks")))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text: str = "text", **search_options
) -> DataFrame:
    """Drop rows in which ``with_leaks`` finds a match, leaving the rest unchanged."""
    leaks_df = with_leaks(packed(docs, text=F.col(text)), items, **search_options)
    return unpacked(leaks_df.filter(F.size("leaks") == 0))


def with_first_last_line_variants(items: DataFrame, min_chars: int = 50) -> DataFrame:
    """Add a first-and-last-line variant, with the same ID, of each item with over two lines.

    Line deduplication removes the inner lines of a passage quoted by several documents, but keeps
    its start and end, which share a line with other text. Variants shorter than ``min_chars`` are
    skipped because they are weak evidence of contamination.
    """
    variant_text = F.concat_ws(
        "\n", *(F.substring_index("text", "\n", side) for side in (1, -1))
    )
    multiline_items = items.filter(
        (F.size(F.split("text", "\n")) > 2) & (F.length(variant_text) >= min_chars)
    )
    return items.select("item_id", "text").union(
        multiline_items.select("item_id", variant_text)
    )


def _find_leaks(
    text: Column, items: pa.Table, max_edit_ratio: float, recall: float
) -> Column:
    ids_by_text = {}
    for item_id, item in zip(
        items["item_id"].to_pylist(), normalize_texts(items["text"]), strict=True
    ):
        if item:
            ids_by_text.setdefault(item, []).append(item_id)
    index = ItemIndex.build(sorted(ids_by_text), max_edit_ratio, recall)
    item_ids = [ids_by_text[item] for item in index.items]

    def search_batch(texts: pa.Array) -> pa.Array:
        rows = [
            [
                (item_id, edits)
                for item_idx, edits in matches.items()
                for item_id in item_ids[item_idx]
            ]
            for matches in index.search(normalize_texts(texts))
        ]
        return pa.array(rows, _LEAKS_TYPE)

    return apply_text_kernel(text, lambda: search_batch, _LEAKS_TYPE, _SLICE_BYTES)
