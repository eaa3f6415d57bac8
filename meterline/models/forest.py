"""Random forest regression on the full training set.

Large nodes are split level by level: every task aggregates its rows by tree, node, feature and bin,
and the task that merges the histograms for a group of nodes also chooses their splits. At deeper
levels there are so many nodes that the histograms are larger than the rows. A small enough node
therefore starts a *branch*: its rows are shuffled once, and one task grows its whole subtree.
Branches at the same path in different trees hold mostly the same rows and share one copy of them.
Only splits are collected to the driver.

MLlib always shuffles full histograms: tens of gigabytes per task for 100 trees of depth 12 with
512 bins, regardless of how few rows the task has.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.execution import checkpoint_to_shared_dir
from meterline.models.ensemble import (
    NUM_BINS,
    Ensemble,
    to_binned_blocks,
    find_split_thresholds,
    histogram_shape,
)
from meterline.models.forest_tasks import (
    BRANCH_SCHEMA,
    SPLITS_SCHEMA,
    HISTOGRAM_SCHEMA,
    Growing,
    deal_branches,
    grow_branches,
    split_level,
    tally_level,
)
from meterline.models.scaling import Scaler
from meterline.models.trees import Splits, Tree
from meterline.operators.cleaning import drop_non_finite
from meterline.operators.moments import compute_moments
from meterline.operators.sampling import SEED

MAX_DEPTH = 16

# Trees share a scan of the data as long as one task's histograms for them fit in this many bytes.
_TALLY_BYTES = 256 << 20
_BYTES_PER_BIN = 16
_MIN_ROWS_PER_TASK = 5000
# Up to this many training rows, even the deepest aggregates are small, so no branch is started.
_UNBRANCHED_ROWS = 2**15
# Maximum branch size, as a row count and as a fraction of all rows.
_BRANCH_ROWS = 2**19
_BRANCH_FRACTION = 1 / 8
# Number of trees that share the rows shuffled to their branches.
_TREES_PER_BATCH = 25


def fit_forest(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    trees: int = 100,
    max_depth: int = 12,
    bins: int = NUM_BINS,
    seed: int = SEED,
) -> Ensemble:
    """Fit a forest in which each tree has its own bootstrap sample and may split on any feature.

    Rows with a missing or infinite value are dropped and reported. ``train`` is scanned three
    times, so cache it if it is expensive to compute; the per-level scans read a compact copy.
    """
    if not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between 0 and {MAX_DEPTH}.")
    identity_scaler = Scaler(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0))
    moments = compute_moments(train, [label, *features])
    if not moments.rows:
        return Ensemble(identity_scaler)
    mean, low, high = (
        float(stat[0]) for stat in (moments.means, moments.lows, moments.highs)
    )
    centred_df = drop_non_finite(train.select(label, *features)).withColumn(
        label, F.col(label) - mean
    )
    cuts = find_split_thresholds(centred_df, features, bins)

    # Use at most one partition per core, since each extra partition shuffles its own histograms.
    # The checkpoint pins every row's position, which keeps its bootstrap weights deterministic.
    num_cores = train.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, math.ceil(moments.rows / _MIN_ROWS_PER_TASK))
    blocks = checkpoint_to_shared_dir(
        to_binned_blocks(centred_df, cuts).repartition(num_tasks)
    )

    shape = histogram_shape(cuts)
    max_branch_rows = min(_BRANCH_ROWS, _BRANCH_FRACTION * moments.rows)
    if moments.rows <= _UNBRANCHED_ROWS:
        max_branch_rows = 0
    forest = dict.fromkeys(range(trees), Growing())
    splits_by_tree = [[] for _ in range(trees)]
    active_trees = forest
    for depth in range(max_depth):
        level_splits = _split_level(
            blocks, active_trees, shape, seed, moments.rows / num_tasks
        )
        for tree_id, splits in level_splits.items():
            splits_by_tree[tree_id].append(
                splits._replace(nodes=splits.nodes + 2**depth)
            )
            if depth + 1 < max_depth:
                forest[tree_id] = forest[tree_id].deepened(splits, max_branch_rows)
        if not (
            active_trees := {
                i: forest[i] for i in level_splits if len(forest[i].open_nodes)
            }
        ):
            break
    tasks_per_batch = max(num_tasks, math.ceil(moments.rows / _BRANCH_ROWS))
    for i, splits in _split_branches(
        blocks, forest, shape, seed, max_depth, tasks_per_batch
    ).items():
        splits_by_tree[i].append(splits)

    gains = np.zeros(len(features))
    for splits in chain.from_iterable(splits_by_tree):
        gains += np.bincount(splits.features, splits.gains, len(features))
    scaled_trees = [
        tree._replace(values=tree.values / trees)
        for tree in map(_assemble_tree, splits_by_tree)
    ]
    return Ensemble(
        identity_scaler, cuts, scaled_trees, mean, low, high, gains.tolist()
    )


def _assemble_tree(by_path: Sequence[Splits]) -> Tree:
    """Build a tree from splits whose nodes are identified by path."""
    tree = Tree()
    if by_path:
        paths, *rest = map(np.concatenate, zip(*by_path))
        while (level_mask := paths // len(tree.values) == 1).any():
            nodes = paths[level_mask] - len(tree.values)
            tree = tree.deepened(Splits(nodes, *(field[level_mask] for field in rest)))
    return tree


def _split_level(
    blocks: DataFrame,
    forest: dict[int, Growing],
    shape: tuple[int, int],
    seed: int,
    task_rows: float,
) -> dict[int, Splits]:
    """Find the best splits for each tree's open nodes, omitting trees with no splits."""
    max_open_nodes = max(len(tree_state.open_nodes) for tree_state in forest.values())
    histogram_bytes = max_open_nodes * math.prod(shape) * _BYTES_PER_BIN
    bytes_per_tree = min(
        2 * histogram_bytes, task_rows * (1 + 2 * shape[0] + _BYTES_PER_BIN)
    )
    splits_by_tree = {}
    # A union of the scans would renumber their partitions and change the bootstrap samples.
    for tree_batch in map(
        dict, batched(forest.items(), max(int(_TALLY_BYTES / bytes_per_tree), 1))
    ):
        splits_by_tree |= _collect_splits(
            blocks.mapInArrow(
                partial(tally_level, tree_batch, shape, seed), HISTOGRAM_SCHEMA
            )
            .repartition("tree", "first")
            .sortWithinPartitions("tree", "first", "source")
            .mapInArrow(partial(split_level, tree_batch, shape), SPLITS_SCHEMA)
        )
    return splits_by_tree


def _split_branches(
    blocks: DataFrame,
    forest: dict[int, Growing],
    shape: tuple[int, int],
    seed: int,
    max_depth: int,
    tasks_per_batch: int,
) -> dict[int, Splits]:
    """Find all splits in each tree's branches, identified by path, omitting trees with none."""
    branched_trees = [
        (tree_id, tree_state)
        for tree_id, tree_state in forest.items()
        if tree_state.branches
    ]
    if not (
        tree_batches := [
            dict(batch) for batch in batched(branched_trees, _TREES_PER_BATCH)
        ]
    ):
        return {}
    return _collect_splits(
        blocks.mapInArrow(partial(deal_branches, tree_batches, seed), BRANCH_SCHEMA)
        .repartition(len(tree_batches) * tasks_per_batch, "crew", "path")
        .sortWithinPartitions("crew", "path", "source", "part")
        .mapInArrow(
            partial(grow_branches, tree_batches, shape, max_depth), SPLITS_SCHEMA
        )
    )


def _collect_splits(splits_df: DataFrame) -> dict[int, Splits]:
    parts_by_tree = defaultdict(list)
    for tree_id, splits in sorted(splits_df.collect()):
        parts_by_tree[tree_id].append(pickle.loads(splits))
    splits_by_tree = {
        tree_id: Splits(*map(np.concatenate, zip(*parts)))
        for tree_id, parts in parts_by_tree.items()
    }
    return {
        tree_id: splits
        for tree_id, splits in splits_by_tree.items()
        if len(splits.nodes)
    }
