"""Test that speculative drafting fits several trees per data pass without changing the trees."""

from unittest.mock import Mock

import numpy as np
import pytest

from meterline.models import boosting
from meterline.models.boosting import fit_boosted
from meterline.models.boosting_tasks import (
    BoostingParams,
    DraftLimits,
    merge_cells,
    sum_cells,
)
from tests.test_tree_models import (
    make_medium_cardinality_data,
    reference_boosting_predictions,
    collect_predictions,
    table,
)


def test_drafting_reduces_passes_and_matches_single_task_fit(spark, monkeypatch):
    monkeypatch.setattr(
        boosting, "_one_pass", pass_spy := Mock(wraps=boosting._one_pass)
    )
    params = BoostingParams(trees=80)
    df = table(spark, *make_medium_cardinality_data(300))
    model = fit_boosted(df, "y", "abcdefg", params, partition_rows=100)
    assert 0 < pass_spy.call_count < params.trees / 2
    single_task_model = fit_boosted(df, "y", "abcdefg", params)
    for actual, expected in zip(model.trees, single_task_model.trees, strict=True):
        np.testing.assert_array_equal(actual[:2], expected[:2])
        np.testing.assert_allclose(actual.values, expected.values, atol=1e-12)


@pytest.mark.parametrize(
    "limits", [DraftLimits(cells=1), DraftLimits(cells=60, groups=20)]
)
def test_fit_matches_greedy_reference_with_low_draft_limits(spark, monkeypatch, limits):
    monkeypatch.setattr(boosting, "_DRAFTING", limits)
    x, y = make_medium_cardinality_data(300)
    params = BoostingParams(trees=3, learning_rate=0.5)
    df = table(spark, x, y)
    model = fit_boosted(df, "y", "abcdefg", params, partition_rows=100)
    np.testing.assert_allclose(
        collect_predictions(model, df),
        reference_boosting_predictions(x, y, params),
        atol=1e-9,
    )


@pytest.mark.parametrize("most", [1, 50, 600])
def test_merged_cells_respect_limit_and_preserve_totals(most):
    rng, shape = np.random.default_rng(3), (30, 64)
    targets = rng.normal(size=600)
    bins = rng.integers(0, 64, (30, 600), np.uint16)
    # These rows differ only in features that do not fit in a 64-bit key.
    bins[:20] = 0
    candidates = rng.permutation(30 * 64)
    blocks = [(targets[start::4], bins[:, start::4]) for start in range(4)]
    partial_sums = [
        sum_cells(candidates, shape, most, partition)
        for partition in (blocks[:3], [], blocks[3:])
    ]
    _, cell_totals, _ = merge_cells(candidates, shape, most, partial_sums)
    assert len(cell_totals) == 600 if most == 600 else len(cell_totals) <= most
    assert cell_totals.sum() == pytest.approx(600 + 1j * targets.sum())
