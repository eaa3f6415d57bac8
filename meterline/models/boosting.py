"""Gradient-boosted regression trees with squared loss (Friedman, 2001).

Every split is the best in its node's per-feature residual histograms, computed over all rows. Trees
are grown speculatively, several per two passes. The draft pass aggregates rows into the cells
between candidate splits, and *drafts* the next trees from those sums. The verification pass builds
full histograms for the drafts' nodes, and grows greedy trees from them until one diverges from its
draft. A wrong draft still finalises at least one more level, so drafts affect only the number of
passes, never a split. The task that merges a pass's aggregates also chooses the splits, so only
trees and split votes are collected to the driver.

When the data fits in one small partition, job startup takes longer than building the histograms, so
a single task grows all trees without returning to the driver. The resulting trees are identical.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.models.boosting_tasks import (
    BoostingParams,
    DraftLimits,
    Drafts,
    Residuals,
    Votes,
    best_candidates,
    boost_partition,
    check_drafts,
    draft_trees,
    first_residuals,
    merge_cells,
    merge_tallies,
    residuals_after,
    sum_cells,
    sum_partition,
    tally_drafts,
)
from meterline.models.ensemble import (
    NUM_BINS,
    Ensemble,
    to_binned_blocks,
    find_split_thresholds,
    histogram_shape,
)
from meterline.models.scaling import standardizer_from_moments
from meterline.models.trees import Tree
from meterline.operators.cleaning import drop_non_finite
from meterline.operators.moments import compute_moments
from meterline.session import get_checkpoint_dir

S = TypeVar("S")
T = TypeVar("T")

PARTITION_ROWS = 2**18

_DRAFTING = DraftLimits()
# Decay factor applied to each split's votes between drafts.
_VOTE_DECAY = 0.8
# Re-cache the residuals after this many trees. Each pass applies the trees grown since the cache.
_TREES_PER_CACHE = 5
# A checkpoint writes every row and serves only to truncate the lineage of those caches, so each
# cache counts as ``_TREES_PER_CACHE`` trees towards this interval, even if its drafts yielded more.
_TREES_PER_CHECKPOINT = 25 * _TREES_PER_CACHE
# Maximum partial aggregates sent to the task that chooses splits. More are pre-merged to this many.
_COLLECTED_TALLIES = 32


def fit_boosted(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    settings: BoostingParams = BoostingParams(),
    bins: int = NUM_BINS,
    partition_rows: int = PARTITION_ROWS,
) -> Ensemble:
    """Standardise the features and fit ``settings.trees`` trees, starting from the mean label.

    Rows with a missing or infinite value are dropped and reported. ``train`` is read three times,
    so cache it if it is expensive to compute; the boosting passes read a compact copy.
    """
    moments = compute_moments(train, [label, *features])
    scaler = standardizer_from_moments(moments.select(*features))
    if not moments.rows:
        return Ensemble(scaler)
    mean = float(moments.means[0])
    valid_rows = drop_non_finite(train.select(label, *features))
    scaled_rows = scaler.transform(valid_rows.withColumn(label, F.col(label) - mean))
    thresholds = find_split_thresholds(scaled_rows, features, bins)

    parallelism = max(train.sparkSession.sparkContext.defaultParallelism, 2)
    num_partitions = min(math.ceil(moments.rows / partition_rows), parallelism)
    blocks = to_binned_blocks(scaled_rows, thresholds).repartition(num_partitions)
    shape = histogram_shape(thresholds)
    if num_partitions > 1:
        return Ensemble(
            scaler, thresholds, _boost_in_passes(blocks, shape, settings), mean
        )
    pickled_trees = blocks.mapInArrow(
        partial(boost_partition, shape, settings), "tree binary"
    ).collect()
    return Ensemble(
        scaler,
        thresholds,
        [Tree(*pickle.loads(tree)) for (tree,) in pickled_trees],
        mean,
    )


def _boost_in_passes(
    blocks: DataFrame, shape: tuple[int, int], settings: BoostingParams
) -> list[Tree]:
    get_checkpoint_dir(blocks.sparkSession)
    # Feed the blocks to NumPy through an RDD to avoid query planning on each of the many passes.
    residuals = blocks.rdd.mapPartitions(first_residuals)
    trees, caches, trees_until_checkpoint = [], [], 0
    partial_tree = Tree()
    votes = np.zeros(shape)
    candidate_budget = 0
    try:
        while (num_cached_trees := len(trees)) < settings.trees:
            if trees_until_checkpoint <= 0:
                residuals.checkpoint()
                residuals.count()
                trees_until_checkpoint = _TREES_PER_CHECKPOINT
            trees_until_checkpoint -= _TREES_PER_CACHE
            caches.append(residuals.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            while len(trees) < min(num_cached_trees + _TREES_PER_CACHE, settings.trees):
                candidates, remaining_trees = best_candidates(
                    partial_tree, votes, candidate_budget
                ), settings.trees - len(trees)
                drafts = _run_draft_pass(
                    residuals,
                    shape,
                    partial_tree,
                    candidates,
                    remaining_trees,
                    settings,
                )
                new_trees, partial_tree, new_votes = _run_verification_pass(
                    residuals, shape, partial_tree, drafts, settings
                )
                trees, votes, candidate_budget = (
                    trees + new_trees,
                    _VOTE_DECAY * votes,
                    drafts.room,
                )
                np.add.at(votes.ravel(), *new_votes)
                residuals = caches[-1].map(
                    partial(residuals_after, trees[num_cached_trees:])
                )
                # The passes have materialised the newest cache, so its parent can be unpersisted.
                if len(caches) > 1:
                    caches.pop(0).unpersist()
    finally:
        for cache in caches:
            cache.unpersist()
    return trees


def _run_draft_pass(
    residuals: RDD,
    shape: tuple[int, int],
    partial_tree: Tree,
    candidates: np.ndarray,
    remaining_trees: int,
    settings: BoostingParams,
) -> Drafts:
    limits = _DRAFTING._replace(trees=min(_DRAFTING.trees, remaining_trees))
    return _one_pass(
        residuals,
        partial(sum_cells, candidates, shape, limits.cells),
        partial(merge_cells, candidates, shape, limits.cells),
        partial(draft_trees, candidates, shape, partial_tree, settings, limits),
    )


def _run_verification_pass(
    residuals: RDD,
    shape: tuple[int, int],
    partial_tree: Tree,
    drafts: Drafts,
    settings: BoostingParams,
) -> tuple[list[Tree], Tree, Votes]:
    build_histograms = partial(tally_drafts, drafts, shape, settings)
    return _one_pass(
        residuals,
        build_histograms,
        sum,
        partial(check_drafts, partial_tree, drafts, settings),
    )


def _one_pass(
    residuals: RDD,
    add_up: Callable[[Iterable[Residuals]], S],
    merge: Callable[[Sequence[S]], S],
    conclude: Callable[[S], T],
) -> T:
    """Aggregate each partition, merge the aggregates, and collect only ``conclude``'s result."""
    aggregates = residuals.mapPartitionsWithIndex(partial(sum_partition, add_up))
    for num_partitions in (_COLLECTED_TALLIES, 1):
        if residuals.getNumPartitions() > num_partitions:
            repartitioned = aggregates.partitionBy(num_partitions, int)
            aggregates = repartitioned.mapPartitionsWithIndex(
                partial(merge_tallies, merge)
            )
    result_rdd = aggregates.values().map(conclude)
    [result] = result_rdd.collect()
    result_rdd.cleanShuffleDependencies()
    return result
