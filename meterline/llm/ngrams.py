"""Binary n-gram features for whole texts, using feature hashing.

A token is a run of alphanumeric characters or a run of punctuation; all non-ASCII characters count
as letters. The features are token unigrams, token bigrams and token-shape trigrams. A shape encodes
only how a token starts and ends, or that it repeats the previous token. This lets patterns such as
all-caps text, tables and repeated words generalize to out-of-vocabulary words.
"""

import string

import numpy as np
import pyarrow as pa

from meterline.llm.batches import count_keys, concat_utf8

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

_BLANK, _WORD, _SIGN = range(3)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def _build_byte_tables() -> tuple[np.ndarray, np.ndarray]:
    char_classes = np.full(256, _SIGN, np.uint8)
    shapes = np.arange(256, dtype=np.uint64)
    char_classes[: ord(" ") + 1] = _BLANK
    lowercase = string.ascii_lowercase.encode() + bytes(range(128, 256))
    for group in (lowercase, string.ascii_uppercase.encode(), string.digits.encode()):
        char_classes[list(group)], shapes[list(group)] = _WORD, group[0]
    return char_classes, shapes


_KINDS, _SHAPES = _build_byte_tables()


def ngram_indicators(texts: pa.Array) -> pa.ListArray:
    """Return the sorted n-gram feature indices of each text in a batch."""
    data, text_offsets = concat_utf8(texts, b" ")
    char_classes = _KINDS.take(data)
    boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.uint8(_BLANK)) != 0)
    is_token = char_classes[boundaries[:-1]] != _BLANK
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    tokens = _span_hashes(data, starts, ends)
    shapes = _SHAPES[data[starts]] << np.uint64(8) | _SHAPES[data[ends - 1]]
    shapes[1:][tokens[1:] == tokens[:-1]] = 1

    doc_start_keys = np.arange(len(texts) + 1, dtype=np.int32) << FEATURE_BITS
    doc_prefixes = np.repeat(
        doc_start_keys[:-1], np.diff(np.searchsorted(starts, text_offsets))
    )
    keys = [
        _ngram_keys(doc_prefixes, *spec)
        for spec in ((tokens, 1), (tokens, 2), (shapes, 3))
    ]
    unique_keys, _ = count_keys(np.concatenate(keys))
    offsets = np.searchsorted(unique_keys, doc_start_keys).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, unique_keys & (NUM_FEATURES - 1))


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes of byte ranges modulo 2**64 from a single prefix sum."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(data), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers)])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def _ngram_keys(doc_prefixes: np.ndarray, symbols: np.ndarray, n: int) -> np.ndarray:
    count = max(len(symbols) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for pos in range(n):
        hashes = (
            (hashes ^ hashes >> np.uint64(31)) + symbols[pos : pos + count]
        ) * _HASH_MIXER
    keys = doc_prefixes[:count] | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(
        np.int32
    )
    return keys[doc_prefixes[:count] == doc_prefixes[n - 1 :]]
