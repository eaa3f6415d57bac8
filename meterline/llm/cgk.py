"""Edit-distance search index for benchmark items, using CGK embedding and bit-sampling LSH.

The embedding is a random walk over a text window: each step emits the current byte, then advances
or stays based on a random hash of the step and the byte. Walks over similar windows resynchronize
after an edit, so a small edit distance maps to a small Hamming distance. Each hash table samples a
few coordinates of the embedding. Using multiple walks, each with multiple tables, increases recall.

Window width depends on item length. Items within a factor of two in length share a width, half the
shortest length, so they can share one set of walks. The width is capped because the embedding's
distortion is quadratic in the number of edits. In both documents and items, windows start at
minimizers (local minima of a three-byte hash). An exact copy therefore always shares a window with
its item, and an edited copy can match on any of the item's windows. Each candidate is then verified
against the full item.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterline.llm.batches import slice_by_size
from meterline.llm.edit_distance import substring_edit_distance

TABLES_PER_WALK = 8
SAMPLES_PER_TABLE = 7
MAX_WINDOW_EDITS = 12

_NGRAM_SIZE = 3
_RECALL_TRIALS = 2000
# Beyond this many walks, it is cheaper to improve recall by adding window starts.
_WALKS = 8
_MAX_DENSITY_WALKS = 256
# Batch windows to amortize the overhead of the NumPy calls made at each step of a walk.
_WINDOW_BATCH_SIZE = 1 << 15


class Walk(NamedTuple):
    """A CGK embedding: per-step hash parameters, plus each table's coordinates and multipliers."""

    coins: np.ndarray
    samples: np.ndarray
    mixers: np.ndarray

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> "Walk":
        # A walk advances every other step on average, so this many steps cover the window.
        steps = 2 * width
        # Skip the minimizer bytes, which carry little information, then sample once per band.
        bands = np.linspace(
            min(2 * _NGRAM_SIZE, steps // 8), steps, SAMPLES_PER_TABLE + 1
        )
        shape = (TABLES_PER_WALK, SAMPLES_PER_TABLE)
        return cls(
            rng.integers(0, 128, (steps, 2), np.uint8) * 2 + 1,
            rng.uniform(bands[:-1], bands[1:], shape).astype(int),
            rng.integers(0, 2**31, shape, np.uint32) * 2 + 1,
        )

    def embed(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed each window as one column, clamping the walk to the window's last byte."""
        width = len(self.coins) // 2
        embedded = np.empty((len(self.coins), len(starts)), np.uint8)
        pos = starts.copy()
        last_pos = starts + (width - 1)
        for step, (factor, offset) in enumerate(self.coins):
            current = data.take(pos, out=embedded[step], mode="clip")
            pos += current * factor + offset > 127
            if step >= width - 1:
                np.minimum(pos, last_pos, out=pos)
        return embedded

    def keys(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return bucket keys with one row per table and one column per window."""
        embedded = self.embed(data, starts)
        keys = np.zeros((TABLES_PER_WALK, len(starts)), np.uint32)
        for coordinates, multipliers in zip(self.samples.T, self.mixers.T, strict=True):
            keys += embedded[coordinates] * multipliers[:, None]
        return keys


class Tables(NamedTuple):
    """One walk's hash tables: sorted (bucket, item) entries and a bitmap to prefilter lookups."""

    walk: Walk
    buckets: np.ndarray
    items: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def build(
        cls, walk: Walk, data: np.ndarray, starts: np.ndarray, items: np.ndarray
    ) -> "Tables":
        entries = np.unique(
            walk.keys(data, starts).astype(np.uint64) << 32 | items.astype(np.uint64)
        )
        buckets = (entries >> 32).astype(np.uint32)
        bitmap = np.zeros(8 << len(entries).bit_length(), np.uint8)
        np.bitwise_or.at(bitmap, *_bitmap_positions(buckets, len(bitmap)))
        return cls(walk, buckets, entries.astype(np.uint32), bitmap)

    def collisions(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of window starts in ``data`` and the items that share their buckets."""
        keys = self.walk.keys(data, starts).ravel()
        byte_indices, bit_masks = _bitmap_positions(keys, len(self.bitmap))
        hits = np.flatnonzero(
            self.bitmap.take(byte_indices, mode="clip") & bit_masks != 0
        )
        ends = np.searchsorted(self.buckets, keys[hits], "right")
        bucket_sizes = ends - np.searchsorted(self.buckets, keys[hits])
        for batch in slice_by_size(pa.array(bucket_sizes)):
            sizes = bucket_sizes[batch]
            entries = np.repeat(ends[batch] - np.cumsum(sizes), sizes) + np.arange(
                sizes.sum()
            )
            yield np.repeat(starts[hits[batch] % len(starts)], sizes), self.items[
                entries
            ]


def _bitmap_positions(keys: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    return keys >> (33 - n_bytes.bit_length()), np.uint8(1) << (
        keys.astype(np.uint8) & 7
    )


def window_starts(
    data: np.ndarray, offsets: np.ndarray, span: int, width: int
) -> np.ndarray:
    """Return the minimizer positions for each run of ``span`` n-gram hashes, including ties.

    Runs and windows never cross text boundaries, so adjacent texts do not affect each other.
    """
    count = len(data) - width + 1
    if count < span:
        return np.zeros(0, np.intp)
    hashes = np.zeros(count, np.uint16)
    for pos in range(min(_NGRAM_SIZE, width)):
        hashes = (hashes + data[pos : pos + count]) * np.uint16(40503)
    sizes = np.diff(offsets)
    runs = np.maximum(sizes - (span + width - 2), 0)
    valid = np.tile([True, False], len(sizes)).repeat(
        np.column_stack([runs, sizes - runs]).ravel()
    )
    # Make hashes odd so they never equal 0, the sentinel for runs that cross a text boundary.
    hashes |= 1
    minima = _sliding_extremum(np.minimum, hashes, span) * valid[: count - span + 1]
    return np.flatnonzero(
        hashes == _sliding_extremum(np.maximum, np.pad(minima, span - 1), span)
    )


def _sliding_extremum(ufunc: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    covered = 1
    while step := min(covered, span - covered):
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def _concat_with_offsets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


class SizeClass(NamedTuple):
    """Window parameters, hash tables and measured recall for items of similar length."""

    span: int
    width: int
    tables: list[Tables]
    recall: float = 0.0

    def candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, window offset within the text) for each collision."""
        starts = window_starts(data, offsets, self.span, self.width)
        for first, tables in product(
            range(0, len(starts), _WINDOW_BATCH_SIZE), self.tables
        ):
            for pos, items in tables.collisions(
                data, starts[first : first + _WINDOW_BATCH_SIZE]
            ):
                texts = np.searchsorted(offsets, pos, "right") - 1
                yield from zip(
                    texts.tolist(), items.tolist(), (pos - offsets[texts]).tolist()
                )


class ItemIndex(NamedTuple):
    """Index of distinct, non-empty items, allowing up to ``edit_share`` edits per item byte."""

    items: Sequence[bytes]
    edit_share: float
    classes: list[SizeClass]

    @classmethod
    def build(
        cls, items: Sequence[bytes], edit_share: float, recall: float
    ) -> "ItemIndex":
        """Build the index, adding walks until each size class meets ``recall`` at maximum edits."""
        if not (0 <= edit_share < 1 and 0 < recall < 1):
            raise ValueError("The edit share and the recall must be fractions below 1.")
        index = cls(items, edit_share, [])
        rng = np.random.default_rng(0)
        lengths = np.array([len(item) for item in items])
        max_width = MAX_WINDOW_EDITS / max(edit_share, 0.01)
        remaining = np.arange(len(items))
        while len(remaining):
            min_length = lengths[remaining].min()
            width = int(min((min_length + 1) // 2, max_width))
            in_class = (lengths[remaining] < 2 * min_length) | (2 * width > max_width)
            index.classes.append(
                index._size_class(remaining[in_class], width, recall, rng)
            )
            remaining = remaining[~in_class]
        return index

    def search(self, texts: Sequence[bytes]) -> list[dict[int, int]]:
        """Return one dict per text, mapping each matched item index to its exact edit distance."""
        data, offsets = _concat_with_offsets(texts)
        candidates = {
            hit for group in self.classes for hit in group.candidates(data, offsets)
        }
        regions = []
        for text, item, start in sorted(candidates):
            radius = len(self.items[item]) + self._limit(item)
            low, high = max(start - radius, 0), start + radius
            if regions and regions[-1][:2] == (text, item) and low <= regions[-1][3]:
                low = regions.pop()[2]
            regions.append((text, item, low, high))
        matches = [{} for _ in texts]
        for text, item, low, high in regions:
            limit = matches[text].get(item, self._limit(item))
            if (
                distance := substring_edit_distance(
                    self.items[item], texts[text][low:high], limit
                )
            ) is not None:
                matches[text][item] = distance
        return matches

    def _limit(self, item: int) -> int:
        return int(self.edit_share * len(self.items[item]))

    def _size_class(
        self, members: np.ndarray, width: int, recall: float, rng: np.random.Generator
    ) -> SizeClass:
        data, offsets = _concat_with_offsets([self.items[member] for member in members])
        trials = [
            (i, self._hardest_copy(i, data, rng))
            for i in rng.choice(members, _RECALL_TRIALS)
        ]
        # Recall is an estimate, so leave a margin of two standard errors.
        max_misses = max(
            _RECALL_TRIALS * (1 - recall)
            - 2 * np.sqrt(_RECALL_TRIALS * recall * (1 - recall)),
            0,
        )

        def try_build(span: int, max_walks: int) -> SizeClass | None:
            starts = window_starts(data, offsets, span, width)
            item_ids = members[np.searchsorted(offsets, starts, "right") - 1]
            tables, missed = [], trials
            for _ in range(max_walks):
                tables.append(
                    Tables.build(Walk.draw(width, rng), data, starts, item_ids)
                )
                missed = _find_missed_pairs(SizeClass(span, width, tables[-1:]), missed)
                if len(missed) <= max_misses:
                    return SizeClass(
                        span, width, tables, 1 - len(missed) / _RECALL_TRIALS
                    )
            return None

        span = int(np.diff(offsets).min()) - width + 1
        while span:
            if size_class := try_build(
                span, _WALKS if span > 1 else _MAX_DENSITY_WALKS
            ):
                # Doubling the window count is cheaper if it needs fewer than half the walks.
                return (
                    try_build(max(span // 2, 1), (len(size_class.tables) - 1) // 2)
                    or size_class
                )
            span //= 2
        raise ValueError(
            f"Recall {recall} is out of reach at {self.edit_share} edits a byte."
        )

    def _hardest_copy(
        self, item: int, alphabet: np.ndarray, rng: np.random.Generator
    ) -> bytes:
        """Return a copy of the item with the maximum allowed edits applied at random positions."""
        mutated = bytearray(self.items[item])
        n_edits = self._limit(item)
        positions = np.sort(rng.choice(len(mutated), n_edits, replace=False))[::-1]
        edit_types = rng.integers(0, 3, n_edits)
        new_bytes = rng.choice(alphabet, n_edits)
        for pos, edit_type, new_byte in zip(
            positions.tolist(), edit_types.tolist(), new_bytes.tolist(), strict=True
        ):
            mutated[pos : pos + 1] = ([], [new_byte], [new_byte, mutated[pos]])[
                edit_type
            ]
        return bytes(mutated)


def _find_missed_pairs(
    size_class: SizeClass, trials: list[tuple[int, bytes]]
) -> list[tuple[int, bytes]]:
    """Return the (item, mutated copy) pairs that never collide, so would never be verified."""
    candidates = size_class.candidates(
        *_concat_with_offsets([mutated for _, mutated in trials])
    )
    matched = {trial for trial, item, _ in candidates if item == trials[trial][0]}
    return [pair for trial, pair in enumerate(trials) if trial not in matched]
