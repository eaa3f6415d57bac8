"""Boosting steps that process rows or histograms. Pickled by value and shipped to executors."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from operator import itemgetter
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from meterline.models.trees import (
    NO_SPLIT,
    Block,
    Tree,
    find_best_splits,
    concat_blocks,
    unpack_blocks,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T = TypeVar("T")

# Returns residual histograms over all rows for the given nodes in a tree's last level.
HistogramFn = Callable[[Tree, np.ndarray], np.ndarray]
# A block of residuals. A plain tuple, so it is serialized without a class definition.
Residuals = tuple[np.ndarray, np.ndarray]
# A cell aggregates rows that the top candidate splits do not separate. Holds the number of those
# candidates, each cell's packed target statistics, and the bins of one representative row per cell.
Cells = tuple[int, np.ndarray, np.ndarray]
# Split indices into a flattened histogram, and the votes for each split.
Votes = tuple[np.ndarray, np.ndarray]

_BLOCKS_PER_BATCH = 32
_EXTRA_CANDIDATES = 32


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 1000
    max_depth: int = 3
    learning_rate: float = 0.01
    min_split_rows: int = 5


class DraftLimits(NamedTuple):
    """Maximum trees, cells and groups per draft. Rows in a group share a leaf in every tree."""

    trees: int = 20
    cells: int = 2**16
    groups: int = 512


class Drafts(NamedTuple):
    """Speculative next trees, an upper bound on their groups, and the next candidate budget."""

    trees: list[Tree]
    groups: int
    room: int


def grow_tree(histogram_fn: HistogramFn, settings: BoostingParams) -> Tree:
    """Greedily fit a tree to the residuals and scale it by the learning rate.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the other's histogram
    is derived from the parent's.
    """
    histograms = histogram_fn(Tree(), np.zeros(1, int))
    root_stats = histograms[0, 0].sum()
    tree = Tree(values=np.array([root_stats.imag / root_stats.real]))
    for depth in range(1, settings.max_depth + 1):
        splits = find_best_splits(histograms, settings.min_split_rows)
        if not len(splits.nodes):
            break
        tree = tree.deepened(splits)
        if depth < settings.max_depth:
            smaller = 2 * splits.nodes + (splits.right.real < splits.left.real)
            parents = histograms[splits.nodes]
            histograms = np.zeros((len(tree.values), *parents.shape[1:]), complex)
            histograms[smaller] = histogram_fn(tree, smaller)
            histograms[smaller ^ 1] = parents - histograms[smaller]
    return tree._replace(values=tree.values * settings.learning_rate)


def _build_histograms(
    mass: np.ndarray,
    all_bins: np.ndarray,
    shape: tuple[int, int],
    tree: Tree,
    nodes: np.ndarray,
) -> np.ndarray:
    histograms = np.zeros((len(nodes), *shape), complex)
    leaves = tree.leaves(all_bins)
    for node_hist, node in zip(histograms, nodes.tolist()):
        rows = np.flatnonzero(leaves == node) if len(tree.lasts) else slice(None)
        row_stats = mass[rows]
        for feature_hist, bins in zip(node_hist, all_bins):
            np.add.at(feature_hist, bins[rows].astype(np.intp), row_stats)
    return histograms


def _pack_target_stats(targets: np.ndarray) -> np.ndarray:
    stats = np.ones(len(targets), complex)
    stats.imag = targets
    return stats


def first_residuals(rows: Iterable[Sequence[bytes]]) -> Iterator[Residuals]:
    """Deserialize rows written by ``Block.packed`` and concatenate the blocks in batches."""
    for batch in batched(rows, _BLOCKS_PER_BATCH):
        yield tuple(concat_blocks(Block.unpacked(*row) for row in batch))


def residuals_after(trees: Sequence[Tree], block: Residuals) -> Residuals:
    """Return the block with the trees' predictions subtracted from its targets."""
    targets, bins = block
    return targets - sum(tree.predict(bins) for tree in trees), bins


def sum_partition(
    add_up: Callable[[Iterable[Residuals]], T], number: int, blocks: Iterable[Residuals]
) -> Iterator[tuple[int, T]]:
    """Aggregate a partition and key the result by partition index."""
    yield number, add_up(blocks)


def merge_tallies(
    merge: Callable[[Sequence[T]], T], number: int, tallies: Iterable[tuple[int, T]]
) -> Iterator[tuple[int, T]]:
    """Merge partial aggregates in partition order, so arrival order cannot affect the result."""
    yield number, merge([sums for _, sums in sorted(tallies, key=itemgetter(0))])


def best_candidates(top: Tree, votes: np.ndarray, count: int) -> np.ndarray:
    """Return up to ``count`` candidate splits for a draft: those of ``top``, then by score."""
    # The more candidates a feature already has, the fewer cells an additional one creates.
    scores = votes * np.sqrt(1 + np.argsort(np.argsort(-votes)))
    scores.flat[_split_indices([top], votes.shape)] = np.inf
    return np.argsort(-scores, axis=None, kind="stable")[
        : min(count, np.count_nonzero(scores))
    ]


def _split_indices(trees: Sequence[Tree], shape: tuple[int, int]) -> np.ndarray:
    """Return the index of each split's last left bin in a flattened histogram."""
    features, thresholds, _ = map(np.concatenate, zip(*trees))
    return np.ravel_multi_index(
        (features[thresholds != NO_SPLIT], thresholds[thresholds != NO_SPLIT]), shape
    )


def _factorize_keys(
    keys: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return key codes in order of first appearance, and a representative row's bins per key."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    representatives = np.empty(len(encoded.dictionary), np.intp)
    representatives[codes] = np.arange(len(codes))
    return codes, bins.take(representatives, axis=1)


def _assign_cells(
    splits: np.ndarray, shape: tuple[int, int], all_bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``_factorize_keys`` so that rows on the same side of every split share a cell ID."""
    is_boundary = np.zeros(shape, bool)
    is_boundary.flat[splits] = True
    keys = np.zeros(all_bins.shape[1], np.int64)
    key_space = 1
    for bin_to_interval, bins in zip(
        is_boundary.cumsum(axis=1) - is_boundary, all_bins
    ):
        if (num_intervals := int(bin_to_interval[-1]) + 1) > 1:
            if key_space * num_intervals >= 2**63:
                keys, key_space = _factorize_keys(keys, all_bins)[0], len(keys)
            keys += (bin_to_interval * key_space).take(bins)
            key_space *= num_intervals
    return _factorize_keys(keys, all_bins)


def merge_cells(
    candidates: np.ndarray, shape: tuple[int, int], most: int, parts: Sequence[Cells]
) -> Cells:
    """Merge the parts into ``most`` cells or fewer, dropping trailing candidates as needed."""
    candidate_counts, part_stats, part_bins = zip(*parts)
    num_candidates = min(candidate_counts)
    stats = np.concatenate(part_stats, dtype=complex)
    bins = np.hstack(part_bins)
    while True:
        cell_ids, bins = _assign_cells(candidates[:num_candidates], shape, bins)
        stats = np.bincount(cell_ids, stats.real) + 1j * np.bincount(
            cell_ids, stats.imag
        )
        if len(stats) <= most:
            return num_candidates, stats, bins
        num_candidates = num_candidates * 4 // 5


def sum_cells(
    candidates: np.ndarray,
    shape: tuple[int, int],
    most: int,
    blocks: Iterable[Residuals],
) -> Cells:
    """Aggregate one partition's rows into cells."""
    cells = len(candidates), np.zeros(0, complex), np.zeros((shape[0], 0), np.uint16)
    for targets, bins in blocks:
        row_cells = len(candidates), _pack_target_stats(targets), bins
        cells = merge_cells(candidates, shape, most, [cells, row_cells])
    return cells


def draft_trees(
    candidates: np.ndarray,
    shape: tuple[int, int],
    top: Tree,
    settings: BoostingParams,
    limits: DraftLimits,
    cells: Cells,
) -> Drafts:
    """Draft the next trees using only the cells' candidate splits. The first extends ``top``."""
    num_candidates, stats, bins = cells
    candidate_budget = (
        num_candidates
        if 2 * len(stats) > limits.cells
        else num_candidates * 3 // 2 + _EXTRA_CANDIDATES
    )
    upper_bins = np.full(shape, shape[1] - 1, np.uint16)
    upper_bins.flat[candidates[:num_candidates]] = (
        candidates[:num_candidates] % shape[1]
    )
    # Move each cell to the highest bins it spans, so splits land on the candidates that bound it.
    upper_bins = np.minimum.accumulate(upper_bins[:, ::-1], axis=1)[:, ::-1]
    bins = np.take_along_axis(upper_bins, bins, axis=1)
    drafts = []
    group_ids = np.zeros(len(stats), np.intp)
    while len(drafts) < limits.trees:
        tree = grow_tree(partial(_build_histograms, stats, bins, shape), settings)
        leaves = tree.leaves(bins)
        refined_ids, _ = _factorize_keys(group_ids * len(tree.values) + leaves, bins)
        if (
            drafts
            and max(refined_ids.max(), len(drafts) * len(tree.values)) >= limits.groups
        ):
            break
        drafts.append(tree)
        group_ids = refined_ids
        stats = stats - 1j * (stats.real * tree.values.take(leaves))
    if not all(
        np.array_equal(prefix, drafted[: len(prefix)])
        for prefix, drafted in zip(top[:2], drafts[0])
    ):
        return Drafts([top], len(top.values), candidate_budget)
    return Drafts(drafts, int(group_ids.max()) + 1, candidate_budget)


def _truncate_to_splittable_levels(tree: Tree, settings: BoostingParams) -> Tree:
    """Truncate the tree to the deepest level that may still be split."""
    size = min(len(tree.values), 2 ** max(settings.max_depth - 1, 0))
    return Tree(tree.features[: size - 1], tree.lasts[: size - 1], np.zeros(size))


def tally_drafts(
    drafts: Drafts,
    shape: tuple[int, int],
    settings: BoostingParams,
    blocks: Iterable[Residuals],
) -> np.ndarray:
    """Build one partition's histograms for the deepest splittable level of each draft.

    Each draft uses the residuals left by the preceding drafts. A draft predicts the same value for
    all rows in a group, so a single aggregation by group covers every draft.
    """
    num_features, num_bins = shape
    group_hists = np.zeros((num_features, drafts.groups, num_bins), complex)
    group_bins = np.zeros((num_features, 0), np.uint16)
    splits = _split_indices(drafts.trees, shape)
    for targets, all_bins in blocks:
        cell_ids, representatives = _assign_cells(splits, shape, all_bins)
        # Put the representatives of known groups first to keep their IDs stable.
        num_known = group_bins.shape[1]
        representatives = np.hstack([group_bins, representatives])
        group_ids = np.zeros(representatives.shape[1], np.intp)
        for tree in drafts.trees:
            group_ids, group_bins = _factorize_keys(
                group_ids * len(tree.values) + tree.leaves(representatives),
                representatives,
            )
        offsets = (group_ids[num_known:] * num_bins).take(cell_ids)
        stats = _pack_target_stats(targets)
        for feature_hist, bins in zip(group_hists, all_bins):
            np.add.at(feature_hist.ravel(), offsets + bins, stats)

    node_masks = []
    prior_predictions = []
    running_prediction = np.zeros(group_bins.shape[1])
    for tree in drafts.trees:
        truncated = _truncate_to_splittable_levels(tree, settings)
        node_masks.append(
            np.arange(len(truncated.values))[:, None] == truncated.leaves(group_bins)
        )
        prior_predictions.append(node_masks[-1] * running_prediction)
        running_prediction += tree.predict(group_bins)
    group_hists = group_hists[:, : group_bins.shape[1]]
    histograms = (np.vstack(node_masks, dtype=float) @ group_hists.view(float)).view(
        complex
    )
    histograms.imag -= np.vstack(prior_predictions) @ group_hists.real.copy()
    return histograms.swapaxes(0, 1)


def check_drafts(
    top: Tree, drafts: Drafts, settings: BoostingParams, histograms: np.ndarray
) -> tuple[list[Tree], Tree, Votes]:
    """Grow greedy trees from the global histograms, stopping once one diverges from its draft.

    ``top`` holds the verified levels of the first tree. Returns the completed trees scaled by the
    learning rate, the verified levels of the next tree, and split votes for the next draft.
    """
    sizes = [
        len(_truncate_to_splittable_levels(draft, settings).values)
        for draft in drafts.trees
    ]
    hists_by_draft = np.split(histograms, np.cumsum(sizes)[:-1])
    trees = []
    votes = _top_votes(sum(map(_compute_split_votes, hists_by_draft)), drafts.room)
    for draft, draft_hists in zip(drafts.trees, hists_by_draft):
        tree, is_complete, matches_draft = _grow_along_draft(
            top, draft, draft_hists, settings
        )
        if not is_complete:
            return trees, tree, votes
        trees.append(tree._replace(values=tree.values * settings.learning_rate))
        top = Tree()
        if not matches_draft:
            break
    return trees, top, votes


def _grow_along_draft(
    top: Tree, draft: Tree, histograms: np.ndarray, settings: BoostingParams
) -> tuple[Tree, bool, bool]:
    """Greedily extend ``top`` through the first level that splits rows differently from ``draft``.

    Returns the tree, whether it is complete, and whether its leaves match the draft's.
    """
    root_stats = histograms[:, 0].sum()
    tree = (
        top
        if len(top.lasts)
        else Tree(values=np.array([root_stats.imag / root_stats.real]))
    )
    while len(tree.values) < 2**settings.max_depth:
        level_hists = _level_histograms(histograms, len(tree.values))
        splits = find_best_splits(level_hists, settings.min_split_rows)
        if not len(splits.nodes):
            break
        tree = tree.deepened(splits)
        if len(draft.values) < len(tree.values) or _level_split_signatures(
            draft, level_hists
        ) != _level_split_signatures(tree, level_hists):
            return tree, len(tree.values) == 2**settings.max_depth, False
    return tree, True, len(draft.values) == len(tree.values)


def _level_histograms(histograms: np.ndarray, num_nodes: int) -> np.ndarray:
    return histograms.reshape(num_nodes, -1, *histograms.shape[1:]).sum(axis=1)


def _level_split_signatures(
    tree: Tree, level_hists: np.ndarray
) -> list[tuple[int, float]]:
    """Return the split feature and left-child row count for each node in a level."""
    splits = zip(
        level_hists.real,
        tree.features[len(level_hists) - 1 :],
        tree.lasts[len(level_hists) - 1 :].tolist(),
    )
    return [
        (feature, counts[feature, : threshold + 1].sum())
        for counts, feature, threshold in splits
    ]


def _compute_split_votes(histograms: np.ndarray) -> np.ndarray:
    """Score each feature and bin by how close its gain is to the best, summed over all nodes."""
    depths = range(len(histograms).bit_length())
    node_hists = np.concatenate(
        [_level_histograms(histograms, 2**depth) for depth in depths]
    )
    counts = node_hists.real.cumsum(axis=2)
    sums = node_hists.imag.cumsum(axis=2)
    count_products = counts * (counts[..., -1:] - counts)
    scaled_mean_diffs = sums * counts[..., -1:] - sums[..., -1:] * counts
    gains = (
        scaled_mean_diffs**2
        / count_products.clip(1)
        * ((count_products > 0) & (node_hists.real > 0))
    )
    relative_gains = gains / gains.max(
        axis=(1, 2), keepdims=True, initial=np.finfo(float).tiny
    )
    rank_weights = np.empty(gains.shape)
    np.put_along_axis(
        rank_weights, np.argsort(-gains), np.arange(1.0, gains.shape[2] + 1) ** -2, 2
    )
    return (relative_gains**4 * rank_weights).sum(axis=0)


def _top_votes(votes: np.ndarray, count: int) -> Votes:
    splits = np.argsort(-votes, axis=None)[: min(count, np.count_nonzero(votes))]
    return splits.astype(np.min_scalar_type(votes.size)), votes.flat[splits].astype(
        np.float16
    )


def boost_partition(
    shape: tuple[int, int], settings: BoostingParams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit all trees on single-partition training data, which needs no histogram merging."""
    targets, bins = concat_blocks(unpack_blocks(batches))
    trees = []
    for _ in range(settings.trees):
        trees.append(
            grow_tree(
                partial(_build_histograms, _pack_target_stats(targets), bins, shape),
                settings,
            )
        )
        targets, _ = residuals_after(trees[-1:], (targets, bins))
    yield pa.record_batch({"tree": [pickle.dumps(tuple(tree)) for tree in trees]})
