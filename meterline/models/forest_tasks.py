"""Executor-side forest training: aggregate and split large nodes, and grow small branches.

A node's *path* is a 1 followed by one bit per left/right step from the root. It uniquely identifies
a node across all levels.
"""

import pickle
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from math import exp, factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from meterline.models.trees import (
    Block,
    Splits,
    Tree,
    find_best_splits,
    concat_blocks,
    unpack_blocks,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree's nodes are aggregated, shuffled and split in groups of this size.
NODES_PER_GROUP = 64
HISTOGRAM_SCHEMA = (
    "tree long, first long, source long, nodes binary, bins binary, mass binary"
)
SPLITS_SCHEMA = "tree long, splits binary"
BRANCH_SCHEMA = "crew long, path long, source long, part long, rows long, packed binary"

_BLOCKS_PER_SHUFFLE_BATCH = 8

# Maps a 16-bit random integer to a row's bootstrap weight, distributed as Poisson(1).
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([exp(-1) / factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def bootstrap_weights(seeds: list[int], num_rows: int) -> np.ndarray:
    """Sample one tree's bootstrap weight for each row of a block. Deterministic given the seeds."""
    return _POISSON_LOOKUP.take(
        np.random.default_rng(seeds).integers(0, 2**16, num_rows, np.uint16)
    )


class Growing(NamedTuple):
    """A partial tree, the large nodes in its last level, and the paths of its small branches."""

    tree: Tree = Tree()
    open_nodes: np.ndarray = np.zeros(1, np.intp)
    branches: tuple[int, ...] = ()

    def deepened(self, splits: Splits, max_branch_rows: float) -> "Growing":
        """Return a copy one level deeper. Children within ``max_branch_rows`` start branches."""
        tree = self.tree.deepened(splits)
        children = _children(splits.nodes)
        is_small = (
            np.column_stack([splits.left, splits.right]).real.ravel() <= max_branch_rows
        )
        paths = children[is_small] + len(tree.values)
        return Growing(
            tree, np.sort(children[~is_small]), (*self.branches, *paths.tolist())
        )

    def branch_of(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's branch path, or 0 if the row is not in a branch."""
        num_leaves = len(self.tree.values)
        leaf_to_path = np.zeros(num_leaves, np.uint32)
        for path in self.branches:
            leaf_to_path[
                (path << (num_leaves.bit_length() - path.bit_length())) - num_leaves
            ] = path
        return leaf_to_path.take(self.tree.leaves(bins))


# Trees keyed by ID. Rows for their branches with the same path are shuffled together.
TreeBatch = Mapping[int, Growing]


def _children(nodes: np.ndarray) -> np.ndarray:
    return np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()


def _field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


class _HistogramAccumulator:
    """Accumulates a node group's histograms, buffering raw rows while they use less memory."""

    def __init__(self, shape: tuple[int, int, int]):
        self._shape = shape
        self._sums = None
        self._waiting = []
        self._bytes = 0

    def add_rows(self, nodes: np.ndarray, bins: np.ndarray, stats: np.ndarray) -> None:
        self._waiting.append((nodes, bins, stats))
        self._bytes += nodes.nbytes + bins.nbytes + stats.nbytes
        if self._bytes > np.prod(self._shape) * stats.itemsize:
            self.histograms()

    def add_packed(self, nodes: pa.Buffer, bins: pa.Buffer, stats: pa.Buffer) -> None:
        stats = np.frombuffer(stats, complex)
        if len(nodes):
            bins = np.frombuffer(bins, np.uint16).reshape(-1, len(stats))
            self.add_rows(np.frombuffer(nodes, np.uint8), bins, stats)
        else:
            self._sums = self.histograms() + stats.reshape(self._shape)

    def _take_waiting(self) -> list[np.ndarray]:
        buffered = [np.concatenate(parts, axis=-1) for parts in zip(*self._waiting)]
        self._waiting, self._bytes = [], 0
        return buffered

    def histograms(self) -> np.ndarray:
        if self._sums is None:
            self._sums = np.zeros(self._shape, complex)
        if self._waiting:
            nodes, bins, stats = self._take_waiting()
            _, num_features, num_bins = self._shape
            offsets = nodes.astype(np.intp) * (num_features * num_bins)
            for feature in range(num_features):
                np.add.at(
                    self._sums.ravel()[feature * num_bins :],
                    offsets + bins[feature],
                    stats,
                )
        return self._sums

    def packed(self) -> list[bytes]:
        if self._sums is None:
            return [part.tobytes() for part in self._take_waiting()]
        return [b"", b"", self.histograms().tobytes()]


def _create_accumulator(
    tree_state: Growing, group_start: int, shape: tuple[int, int]
) -> _HistogramAccumulator:
    return _HistogramAccumulator(
        (min(len(tree_state.open_nodes) - group_start, NODES_PER_GROUP), *shape)
    )


def tally_level(
    forest: Mapping[int, Growing],
    shape: tuple[int, int],
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's bootstrap-weighted rows by tree and group of open nodes."""
    partition_id = TaskContext.get().partitionId()
    accumulators = defaultdict(dict)
    for block_id, (targets, all_bins) in enumerate(unpack_blocks(batches)):
        for tree_id, tree_state in forest.items():
            weights = bootstrap_weights(
                [seed, tree_id, partition_id, block_id], len(targets)
            )
            sampled_rows = np.flatnonzero(weights > 0)
            num_open = len(tree_state.open_nodes)
            node_to_index = np.full(
                len(tree_state.tree.values), num_open, np.min_scalar_type(num_open)
            )
            node_to_index[tree_state.open_nodes] = np.arange(num_open)
            node_indices = node_to_index.take(
                tree_state.tree.leaves(all_bins.take(sampled_rows, axis=1))
            )
            order = np.argsort(node_indices, kind="stable")
            sampled_rows = sampled_rows[order]
            node_indices = node_indices[order]
            group_starts = range(0, num_open, NODES_PER_GROUP)
            bounds = np.searchsorted(node_indices, [*group_starts, num_open])
            for group_start, start, end in zip(group_starts, bounds, bounds[1:]):
                if len(rows := sampled_rows[start:end]):
                    accumulators[tree_id].setdefault(
                        group_start, _create_accumulator(tree_state, group_start, shape)
                    ).add_rows(
                        (node_indices[start:end] - group_start).astype(np.uint8),
                        all_bins.take(rows, axis=1),
                        weights[rows] * (1 + 1j * targets[rows]),
                    )
    for tree_id in list(accumulators):
        rows = [
            (tree_id, group_start, partition_id, *acc.packed())
            for group_start, acc in accumulators.pop(tree_id).items()
        ]
        yield pa.record_batch(list(zip(*rows)), names=_field_names(HISTOGRAM_SCHEMA))


def split_level(
    forest: Mapping[int, Growing],
    shape: tuple[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each node group's histograms and choose its splits. Input must be sorted by group."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for (tree_id, group_start), parts in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        acc = _create_accumulator(forest[tree_id], group_start, shape)
        for part in parts:
            acc.add_packed(*(value.as_buffer() for value in part[3:]))
        node_indices, *rest = find_best_splits(acc.histograms())
        splits = pickle.dumps(
            [forest[tree_id].open_nodes[group_start + node_indices], *rest]
        )
        yield pa.record_batch({"tree": [tree_id], "splits": [splits]})


def deal_branches(
    crews: Sequence[TreeBatch], seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group a partition's rows by tree batch and branch path, with their weight in each tree."""
    partition_id = TaskContext.get().partitionId()
    for chunk_id, blocks in enumerate(
        batched(enumerate(unpack_blocks(batches)), _BLOCKS_PER_SHUFFLE_BATCH)
    ):
        targets, bins = concat_blocks(block for _, block in blocks)
        for tree_batch_id, tree_batch in enumerate(crews):
            weights = np.array(
                [
                    _block_weights([seed, tree_id, partition_id], blocks)
                    for tree_id in tree_batch
                ]
            )
            paths = np.array(
                [tree_state.branch_of(bins) for tree_state in tree_batch.values()]
            ) * (weights > 0)
            records = []
            for path, rows in _rows_by_path(paths):
                branch_weights = weights.take(rows, axis=1) * (
                    paths.take(rows, axis=1) == path
                )
                packed = _pack_rows(
                    targets[rows], bins.take(rows, axis=1), branch_weights
                )
                records.append(
                    (tree_batch_id, path, partition_id, chunk_id, len(rows), packed)
                )
            if records:
                yield pa.record_batch(
                    list(zip(*records)), names=_field_names(BRANCH_SCHEMA)
                )


def _block_weights(seeds: list[int], blocks: Sequence[tuple[int, Block]]) -> np.ndarray:
    weights = [
        bootstrap_weights([*seeds, block_id], len(block.targets))
        for block_id, block in blocks
    ]
    return np.concatenate(weights)


def _rows_by_path(paths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each nonzero path in a (trees, rows) array with the rows that follow it in any tree."""
    num_rows = paths.shape[1]
    keys = np.sort((paths.astype(np.int64) * num_rows + np.arange(num_rows))[paths > 0])
    sorted_paths, rows = np.divmod(keys[np.diff(keys, prepend=0) > 0], num_rows)
    starts = np.flatnonzero(np.diff(sorted_paths, prepend=0))
    return zip(sorted_paths[starts].tolist(), np.split(rows, starts[1:]))


def _pack_rows(*arrays: np.ndarray) -> bytes:
    return b"".join(
        pa.compress(array.tobytes(), "zstd", asbytes=True) for array in arrays
    )


def _unpack_rows(
    packed: pa.Buffer, num_rows: int, features: int, trees: int
) -> list[np.ndarray]:
    """Deserialize the targets, bins and weights written by ``_pack_rows``."""
    layout = np.dtype(
        f"({num_rows},)f8, ({features},{num_rows})u2, ({trees},{num_rows})u1"
    )
    [arrays] = np.frombuffer(pa.decompress(packed, layout.itemsize, "zstd"), layout)
    return list(arrays)


def grow_branches(
    crews: Sequence[TreeBatch],
    shape: tuple[int, int],
    max_depth: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Grow branches from the rows of each (tree batch, path). Input must be sorted by that key."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for (tree_batch_id, path), parts in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        tree_batch = crews[tree_batch_id]
        unpacked = (
            _unpack_rows(
                packed.as_buffer(), num_rows.as_py(), shape[0], len(tree_batch)
            )
            for *_, num_rows, packed in parts
        )
        targets, bins, all_weights = [
            np.concatenate(arrays, axis=-1) for arrays in zip(*unpacked)
        ]
        for tree_id, weights in zip(tree_batch, all_weights):
            if len(sampled_rows := np.flatnonzero(weights > 0)):
                stats = weights[sampled_rows] * (1 + 1j * targets[sampled_rows])
                root = (
                    np.array([path]),
                    np.zeros(len(sampled_rows), np.intp),
                    bins.take(sampled_rows, axis=1),
                )
                levels = _find_subtree_splits(*root, stats, shape, max_depth)
                splits = pickle.dumps(
                    [np.concatenate(arrays) for arrays in zip(*levels)]
                )
                yield pa.record_batch({"tree": [tree_id], "splits": [splits]})


def _find_subtree_splits(
    paths: np.ndarray,
    node_indices: np.ndarray,
    bins: np.ndarray,
    stats: np.ndarray,
    shape: tuple[int, int],
    max_depth: int,
) -> Iterator[Splits]:
    """Yield splits, identified by path, for the given same-level nodes and their descendants.

    ``node_indices`` holds each row's index into ``paths``.
    """
    acc = _HistogramAccumulator((len(paths), *shape))
    acc.add_rows(node_indices, bins, stats)
    splits = find_best_splits(acc.histograms())
    yield splits._replace(nodes=paths[splits.nodes])
    children = _children(paths[splits.nodes])
    if not len(children) or children[0] >= 2**max_depth:
        return
    # Rows in unsplit nodes get a negative index, so they are filtered out below.
    node_to_split = np.full(len(paths), -1)
    node_to_split[splits.nodes] = np.arange(len(splits.nodes))
    split_indices = node_to_split.take(node_indices)
    num_rows = len(node_indices)
    split_feature_bins = bins.take(
        (splits.features * num_rows).take(split_indices) + np.arange(num_rows)
    )
    node_indices = 2 * split_indices + (
        split_feature_bins > splits.lasts.take(split_indices)
    )
    for group_start in range(0, len(children), NODES_PER_GROUP):
        rows = np.flatnonzero(
            (node_indices >= group_start)
            & (node_indices < group_start + NODES_PER_GROUP)
        )
        group = (
            children[group_start : group_start + NODES_PER_GROUP],
            node_indices[rows] - group_start,
        )
        yield from _find_subtree_splits(
            *group, bins.take(rows, axis=1), stats[rows], shape, max_depth
        )
