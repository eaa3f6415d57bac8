"""Byte-level BPE as a tree reduction.

Encodings form a monoid: joining the encodings of two byte strings gives the encoding of their
concatenation. Each pre-token is therefore encoded by encoding its halves and joining them.

The join relies on one invariant: a token sequence is the encoding of its bytes if and only if every
adjacent pair re-encodes to itself, because the first merge across any boundary would also occur
within that pair. Pairs inside each half already satisfy this. A window around the split point is
re-encoded and expanded until the pairs at both edges satisfy it too, which guarantees that tokens
outside the window are unchanged.
"""

import base64
import heapq
import math
import os
import struct
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterline.llm.batches import Kernel, apply_text_kernel

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokens are encoded independently: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_IDS = pa.list_(pa.int32())

_LEAF_BYTES = 4
_LEAF_TOKENS = 512
_SHORT_BYTES = 40
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_MEMO_ENTRIES = 200_000
_MEMO_KEY_LENGTH = 64

Tokens = tuple[bytes, ...]


class _BoundedCache(dict):
    """Memoizes a function's results for short keys, evicting all entries when full."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= _MEMO_KEY_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


class TreeEncoder:
    """Encodes byte strings within one task."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._windows = _BoundedCache(self.merge)
        self._halves = _BoundedCache(self.reduce)

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode both halves of ``data`` and join the results."""
        if len(data) <= _LEAF_BYTES:
            return self._windows[data]
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two adjacent strings. The empty tuple is the identity."""
        if not left or not right:
            return left + right
        cache, n_left, n_right = self._windows, 1, 1
        window = cache[left[-1] + right[0]]
        if window == (left[-1], right[0]):
            return left + right
        while True:
            prefix, suffix = left[:-n_left], right[n_right:]
            if prefix and cache[prefix[-1] + window[0]] != (prefix[-1], window[0]):
                n_left *= 2
            elif suffix and cache[window[-1] + suffix[0]] != (window[-1], suffix[0]):
                n_right *= 2
            else:
                return prefix + window + suffix
            window = cache[b"".join(left[-n_left:] + right[:n_right])]

    def merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: merge the lowest-rank pair, leftmost on ties."""
        if len(data) > _SHORT_BYTES:
            return self._merge_by_heap(data)
        get_rank = self._ranks.get
        parts = [_SINGLE_BYTES[byte] for byte in data]
        ranks = [get_rank(a + b, math.inf) for a, b in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            pos = ranks.index(min_rank)
            merged = parts[pos] = parts[pos] + parts.pop(pos + 1)
            del ranks[pos]
            if pos < len(ranks):
                ranks[pos] = get_rank(merged + parts[pos + 1], math.inf)
            if pos:
                ranks[pos - 1] = get_rank(parts[pos - 1] + merged, math.inf)
        return tuple(parts)

    def _merge_by_heap(self, data: bytes) -> Tokens:
        """Run ``merge`` with a heap, to avoid scanning every pair at each step on long windows."""
        size = len(data)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        heap = []

        def push_pair(start: int, middle: int) -> None:
            rank = (
                self._ranks.get(data[start : end_by_start[middle]])
                if middle < size
                else None
            )
            if rank is not None:
                heapq.heappush(heap, (rank, start, middle, end_by_start[middle]))

        for start in range(size):
            push_pair(start, start + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                end_by_start[start], start_by_end[end] = end_by_start.pop(middle), start
                push_pair(start, end)
                if start:
                    push_pair(start_by_end[start], start)
        return tuple(data[start:end] for start, end in end_by_start.items())


class BytePairCodec:
    """Encodes and decodes columns using BPE ranks, with no special tokens and no shuffle."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(byte not in ranks for byte in _SINGLE_BYTES):
            raise ValueError("A byte-level vocabulary must rank every single byte.")
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._pattern = pattern

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a base64 token and rank per line. Defaults to ``RANK_FILE`` in ``TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids. Null or empty text yields an empty array."""
        return apply_text_kernel(text, self.encoder, TOKEN_IDS)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or null if the array is null or has a null or unknown id."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.decoder(), batches)

        return F.arrow_udf(decode_batches, "binary")(ids)

    def encoder(self) -> Kernel:
        """Build the Arrow kernel for ``encode``. Call this inside a task."""
        return _make_text_encoder(self._ranks.value, self._pattern)

    def decoder(self) -> Kernel:
        """Build the Arrow kernel for ``decode``. Call this inside a task."""
        ranks = self._ranks.value
        # The last entry stays None as a sentinel for out-of-vocabulary ids.
        vocab = np.full(max(ranks.values()) + 2, None)
        vocab[list(ranks.values())] = np.array(list(ranks), object)
        return lambda batch: pa.array(
            (_decode(vocab, row.values) for row in batch), pa.binary()
        )


def _make_text_encoder(ranks: Mapping[bytes, int], pattern: str) -> Kernel:
    encoder = TreeEncoder(ranks)
    split = regex.compile(pattern).findall

    def encode_piece(piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in ranks else encoder.reduce(data)
        return struct.pack(f"<{len(tokens)}i", *map(ranks.__getitem__, tokens))

    get_ids = _BoundedCache(encode_piece).__getitem__

    def encode(texts: pa.Array) -> pa.Array:
        rows = [
            b"".join(map(get_ids, split(text, concurrent=False)))
            for text in texts.to_pylist()
        ]
        offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))

    return encode


def _decode(vocab: np.ndarray, ids: pa.Array | None) -> bytes | None:
    if ids is None or ids.null_count:
        return None
    tokens = vocab[np.clip(ids.to_numpy(), -1, len(vocab) - 1)].tolist()
    return _concatenate(tokens) if all(tokens) else None


def _concatenate(tokens: list[bytes]) -> bytes:
    if len(tokens) <= _LEAF_TOKENS:
        return b"".join(tokens)
    middle = len(tokens) // 2
    return _concatenate(tokens[:middle]) + _concatenate(tokens[middle:])
