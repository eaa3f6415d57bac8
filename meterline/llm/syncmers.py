"""Column expressions for document fingerprinting with closed syncmers.

A text is tokenised into symbols, and a k-mer is a run of ``k`` symbols. A k-mer is a closed syncmer
if its smallest s-mer (substring of ``s`` symbols), by hash and then position, is its first or last.
Selection depends only on the k-mer, so a passage yields the same anchors wherever it appears.
About 2 / (k - s + 1) of all k-mers are selected, and two texts that share ``2k - s - 1``
consecutive symbols always share an anchor.

An anchor packs a hash and a position into one long, with the hash in the high 32 bits, so anchors
sort as (hash, position) pairs.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.llm.frames import bind, text_or_empty

# Regexes that match one symbol. In scripts without spaces (Thai, Lao, Japanese and Chinese) each
# character is a word, and overlong words are split. Character-level symbols cost several times more.
WORD_PATTERN = r"[^\s\u0E00-\u0EFF\u3000-\u9FFF]{1,32}|\S"
CHAR_PATTERN = r"(?s)."
KMER_LENGTH = 5
SMER_LENGTH = 1

_LOW_31_BITS = (1 << 31) - 1


def anchor_hash(anchor: Column) -> Column:
    """Return the CRC-32 of an anchor's k-mer."""
    return F.shiftrightunsigned(anchor, 32)


def anchor_position(anchor: Column) -> Column:
    """Return the 1-based symbol position at which an anchor's k-mer starts."""
    return anchor.bitwiseAND(_LOW_31_BITS).cast("int")


def extract_anchors(
    text: Column | str,
    k: int = KMER_LENGTH,
    s: int = SMER_LENGTH,
    symbol_pattern: str = WORD_PATTERN,
) -> Column:
    """Return the closed syncmers of the full text in position order, in linear time.

    A text too short to contain a syncmer gets a single anchor for the whole text, so the array is
    never empty. Null is treated as empty text. Rows are processed independently, with no shuffle.
    """
    if not 0 < s < k:
        raise ValueError(
            "The inner length must be positive and less than the k-mer length."
        )

    def build_anchors(symbols: Column) -> Column:
        def hash_substring(start: Column, length: int) -> Column:
            return F.crc32(
                F.concat_ws(" ", *_consecutive_elements(symbols, start, length))
            )

        def start_positions(length: int) -> Column:
            return F.sequence(F.lit(0), F.size(symbols) - length)

        def select_syncmers(hashes: Column) -> Column:
            selected = F.filter(
                start_positions(k),
                lambda start: _is_closed_syncmer(
                    _consecutive_elements(hashes, start, k - s + 1)
                ),
            )
            return F.transform(
                selected,
                lambda start: _pack_anchor(hash_substring(start, k), start + 1),
            )

        smer_hashes = F.transform(
            start_positions(s), lambda start: hash_substring(start, s)
        )
        fallback = F.array(_pack_anchor(F.crc32(F.array_join(symbols, " ")), F.lit(1)))
        return bind(
            F.when(F.size(symbols) >= k, bind(smer_hashes, select_syncmers)),
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    return bind(
        F.regexp_extract_all(text_or_empty(text), F.lit(symbol_pattern), 0),
        build_anchors,
    )


def _consecutive_elements(values: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` elements from ``start``. ``slice`` would copy the whole array per call."""
    return [values[start], *(values[start + offset] for offset in range(1, length))]


def _is_closed_syncmer(hashes: list[Column]) -> Column:
    first, *after_first = hashes
    *before_last, last = hashes
    return reduce(and_, (first <= x for x in after_first)) | reduce(
        and_, (last < x for x in before_last)
    )


def _pack_anchor(kmer_hash: Column, position: Column) -> Column:
    return F.shiftleft(kmer_hash, 32).bitwiseOR(position)


def fingerprint(anchors: Column | str) -> Column:
    """Format anchors as comma-separated hex values, whose last eight digits are the position."""
    return F.array_join(F.transform(anchors, F.hex), ",")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two texts' anchor hashes. Equal texts score 1."""
    return bind(
        F.array(F.transform(left, anchor_hash), F.transform(right, anchor_hash)),
        lambda pair: F.size(F.array_intersect(pair[0], pair[1]))
        / F.size(F.array_union(pair[0], pair[1])),
    )


def matched_positions(left: Column, right: Column) -> Column:
    """Return the sorted (``left_at``, ``right_at``) first positions of each shared anchor.

    A copied passage appears as a run of pairs with a constant offset between their positions.
    """
    # Invert the left positions and set a flag bit on the right ones, so that sorting puts an
    # anchor's first left occurrence immediately before its first right occurrence.
    inverted_left = F.transform(left, lambda anchor: anchor.bitwiseXOR(_LOW_31_BITS))
    flagged_right = F.transform(
        right, lambda anchor: anchor.bitwiseOR(_LOW_31_BITS + 1)
    )

    def extract_pairs(merged: Column) -> Column:
        match_indices = F.filter(
            F.sequence(F.lit(1), F.size(merged) - 1),
            lambda i: F.shiftrightunsigned(merged[i - 1].bitwiseXOR(merged[i]), 31)
            == 1,
        )
        return F.transform(
            match_indices,
            lambda i: F.struct(
                (_LOW_31_BITS - anchor_position(merged[i - 1])).alias("left_at"),
                anchor_position(merged[i]).alias("right_at"),
            ),
        )

    return F.sort_array(
        bind(F.sort_array(F.concat(inverted_left, flagged_right)), extract_pairs)
    )
