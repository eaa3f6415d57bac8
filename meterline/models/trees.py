"""Histogram-based regression trees: the executor-side code for the forest and boosting models.

A row's weight and weighted target are stored as the real and imaginary parts of one complex number
(its *stats*), so one addition accumulates both. A histogram sums them per node, feature and bin.

This module is pickled by value, so executors need only NumPy and Arrow, not this package.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "targets binary, bins binary"
# Sentinel bin threshold for an unsplit node, which routes every row to the left child.
NO_SPLIT = np.iinfo(np.uint16).max

# Up to this many nodes, comparing whole columns is faster than looking up each row's split.
_SMALL_NODE_COUNT = 8


class Block(NamedTuple):
    """A block of training rows: their targets and their bin indices for each feature."""

    targets: np.ndarray
    bins: np.ndarray

    def packed(self) -> pa.RecordBatch:
        """Serialize to one row; Spark's per-value transfer to Python costs more than a data pass."""
        return pa.record_batch(
            [[array.tobytes()] for array in self], names=self._fields
        )

    @classmethod
    def unpacked(cls, packed_targets: bytes, packed_bins: bytes) -> "Block":
        targets = np.frombuffer(packed_targets)
        return cls(
            targets, np.frombuffer(packed_bins, np.uint16).reshape(-1, len(targets))
        )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the blocks produced by ``Block.packed``."""
    for batch in batches:
        for packed_targets, packed_bins in zip(*batch.columns):
            yield Block.unpacked(packed_targets.as_py(), packed_bins.as_py())


def concat_blocks(blocks: Iterable[Block]) -> Block:
    """Concatenate the rows of several blocks into one block."""
    return Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks)))


def bin_features(
    cuts: Sequence[np.ndarray], features: Sequence[pa.Array]
) -> np.ndarray:
    """Return the bin index (count of cuts <= value) per feature and row. Missing values sort last."""
    values = (column.to_numpy(zero_copy_only=False) for column in features)
    return np.array(
        [np.searchsorted(*pair, "right") for pair in zip(cuts, values)], np.uint16
    )


def pack_blocks(
    cuts: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize each batch as a block. Expects the target column, then the features."""
    for batch in batches:
        yield Block(batch[0].to_numpy(), bin_features(cuts, batch.columns[1:])).packed()


class Splits(NamedTuple):
    """Per split: node, feature, threshold (last left bin), child stats and error reduction."""

    nodes: np.ndarray
    features: np.ndarray
    lasts: np.ndarray
    left: np.ndarray
    right: np.ndarray
    gains: np.ndarray


def find_best_splits(histograms: np.ndarray, min_rows: int = 2) -> Splits:
    """Find the split that most reduces squared error, if any, per node with >= ``min_rows`` rows."""
    _, n_features, n_bins = histograms.shape
    nonempty_idx = np.flatnonzero(histograms.real > 0)
    stats = histograms.ravel()[nonempty_idx]
    feature_starts = np.flatnonzero(np.diff(nonempty_idx // n_bins, prepend=-1))
    bins_per_feature = np.diff(feature_starts, append=len(nonempty_idx))
    totals = np.add.reduceat(stats, feature_starts)
    # Centred on the node mean, each feature's cumulative sum ends at 0, so it needs no reset.
    means = np.repeat(totals.imag / totals.real, bins_per_feature)
    left_residuals = np.cumsum(stats.imag - means * stats.real)
    node_rows = np.repeat(totals.real, bins_per_feature)
    left_rows = (
        np.cumsum(stats.real)
        - np.repeat(np.cumsum(totals.real), bins_per_feature)
        + node_rows
    )
    size_products = left_rows * (node_rows - left_rows)
    # Reject splits whose child means differ only by floating-point error.
    is_valid = (
        (size_products > 0)
        & (node_rows >= min_rows)
        & (np.abs(left_residuals) > 1e-12 * np.abs(means) * left_rows)
    )
    gains = np.divide(
        left_residuals**2 * node_rows,
        size_products,
        out=np.zeros(len(nonempty_idx)),
        where=is_valid,
    )

    # Treat gains within floating-point error as tied, and break ties by lowest feature and bin.
    node_starts = feature_starts[::n_features]
    best_gains = np.repeat(
        np.maximum.reduceat(gains, node_starts),
        np.diff(node_starts, append=len(nonempty_idx)),
    )
    tied_idx = np.flatnonzero(is_valid & (gains >= best_gains * (1 - 1e-10)))
    best_idx = tied_idx[
        np.unique(nonempty_idx[tied_idx] // (n_features * n_bins), return_index=True)[1]
    ]
    left = left_rows[best_idx] + 1j * (
        left_residuals[best_idx] + means[best_idx] * left_rows[best_idx]
    )
    right = node_rows[best_idx] * (1 + 1j * means[best_idx]) - left
    return Splits(
        *np.unravel_index(nonempty_idx[best_idx], histograms.shape),
        left,
        right,
        gains[best_idx]
    )


class Tree(NamedTuple):
    """A complete binary tree, stored as its splits in level order and its leaf values."""

    features: np.ndarray = np.zeros(0, np.int16)
    lasts: np.ndarray = np.zeros(0, np.uint16)
    values: np.ndarray = np.zeros(1)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index within the last level."""
        n_rows = bins.shape[1]
        nodes, level_size = np.zeros(n_rows, np.uint8), 1
        while level_size < len(self.values):
            features, thresholds = (
                array[level_size - 1 : 2 * level_size - 1] for array in self[:2]
            )
            if level_size <= _SMALL_NODE_COUNT:
                goes_right = np.zeros(n_rows, bool)
                for node in range(level_size):
                    goes_right |= (nodes == node) & (
                        bins[features[node]] > thresholds[node]
                    )
            else:
                nodes = nodes.astype(np.intp, copy=False)
                flat_idx = (features.astype(np.intp) * n_rows).take(nodes) + np.arange(
                    n_rows
                )
                goes_right = bins.take(flat_idx) > thresholds.take(nodes)
            nodes, level_size = nodes + nodes + goes_right, 2 * level_size
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(bins))

    def deepened(self, splits: Splits) -> "Tree":
        """Return a tree one level deeper. Both children of an unsplit node inherit its value."""
        n_leaves = len(self.values)
        features = np.zeros(n_leaves, np.int16)
        thresholds = np.full(n_leaves, NO_SPLIT, np.uint16)
        features[splits.nodes], thresholds[splits.nodes] = splits.features, splits.lasts
        values = self.values.repeat(2)
        for side, stats in enumerate((splits.left, splits.right)):
            values[2 * splits.nodes + side] = stats.imag / stats.real
        return Tree(
            np.append(self.features, features),
            np.append(self.lasts, thresholds),
            values,
        )


def running_sums(
    cuts: Sequence[np.ndarray],
    trees: Sequence[Tree],
    ends: Sequence[int],
    *features: pa.Array
) -> pa.Array:
    """Return each row's cumulative sum of tree predictions at each tree count in ``ends``."""
    bins = bin_features(cuts, features)
    sums = np.zeros((len(ends), bins.shape[1]))
    for tree_idx, tree in enumerate(trees[: ends[-1]]):
        sums[np.searchsorted(ends, tree_idx, "right")] += tree.predict(bins)
    offsets = np.arange(0, sums.size + 1, len(ends), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, sums.cumsum(axis=0).T.ravel())
