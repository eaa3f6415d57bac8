"""Test that the forest shuffles histograms only for large nodes, with the same subtrees below."""

from unittest.mock import Mock

import numpy as np
import pytest

from meterline.models import forest
from meterline.models.forest import fit_forest
from meterline.models.forest_tasks import bootstrap_weights
from tests.test_tree_models import (
    make_medium_cardinality_data,
    reference_tree_predictions,
    table,
)


@pytest.fixture(autouse=True)
def branches_at_any_size(monkeypatch):
    monkeypatch.setattr(forest, "_UNBRANCHED_ROWS", 0)


def get_per_tree_predictions(model, x, seed):
    """Yield each tree's bootstrap row indices and their predictions. Assumes a single-block fit."""
    bins = np.array(
        [np.searchsorted(*pair, "right") for pair in zip(model.cuts, x.T)], np.uint16
    )
    for tree_index, tree in enumerate(model.trees):
        sample_indices = np.arange(len(x)).repeat(
            bootstrap_weights([seed, tree_index, 0, 0], len(x))
        )
        yield sample_indices, model.mean + len(model.trees) * tree.predict(bins)[
            sample_indices
        ]


def test_deep_levels_require_no_extra_passes(spark, monkeypatch):
    monkeypatch.setattr(
        forest, "_split_level", split_level_spy := Mock(wraps=forest._split_level)
    )
    x = np.random.default_rng(1).random((12_000, 3))
    model = fit_forest(table(spark, x, x.sum(1)), "y", "abc", trees=2)
    assert [len(tree.values) for tree in model.trees] == [2**12] * 2
    assert split_level_spy.call_count <= 5


def test_bootstrap_samples_are_preserved_when_trees_use_separate_scans(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "_TALLY_BYTES", 1)
    x, y = make_medium_cardinality_data(300)
    model = fit_forest(
        table(spark, x, y).coalesce(1), "y", "abcdefg", trees=2, max_depth=5, seed=3
    )
    for sample_indices, predictions in get_per_tree_predictions(model, x, 3):
        np.testing.assert_allclose(
            predictions,
            reference_tree_predictions(x[sample_indices], y[sample_indices], 5, 2),
            atol=1e-9,
        )


def test_upper_level_and_subtree_gains_sum_to_squared_error_reduction(
    spark, monkeypatch
):
    monkeypatch.setattr(
        forest, "_split_level", split_level_spy := Mock(wraps=forest._split_level)
    )
    x, y = make_medium_cardinality_data(900)
    model = fit_forest(table(spark, x, y).coalesce(1), "y", "abcdefg", trees=30, seed=3)
    error_reductions = (
        len(sample_indices) * y[sample_indices].var()
        - ((y[sample_indices] - predictions) ** 2).sum()
        for sample_indices, predictions in get_per_tree_predictions(model, x, 3)
    )
    np.testing.assert_allclose(sum(model.gains), sum(error_reductions))
    assert split_level_spy.call_count < 12
