"""Tests for the quality classifier: features, solver convergence, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from meterline.execution import create_local_df
from meterline.llm import quality
from meterline.llm.ngrams import ngram_indicators
from meterline.llm.quality import (
    dual_coordinate_descent,
    fit_quality,
    join_labels,
    log_count_ratios,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_quality_sample(seed):
    """Return a (text, label) pair. Every third seed yields deliberately corrupted text."""
    words = generate_text(seed, 20 + seed % 90).split()
    corrupted_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * 30),
    ]
    return (
        (corrupted_texts[seed // 3 % 3], 0)
        if seed % 3 == 0
        else (" ".join(words) + ".", 1)
    )


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_ngram_indicators_cover_full_text_regardless_of_batching():
    texts = [
        "a b a b",
        "",
        "x",
        generate_text(1, 5000),
        generate_text(1, 5000) + " end",
        "a b a b a b",
    ]
    batched = ngram_indicators(pa.array(texts)).to_pylist()
    assert batched == [ngram_indicators(pa.array([text]))[0].as_py() for text in texts]
    assert [len(indicators) for indicators in batched[:3]] == [2 + 2 + 1, 0, 1]
    assert set(batched[3]) < set(batched[4]) and batched[0] == batched[5]


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(np.array([[3, 0, 0], [1, 4, 0]]), smoothing=1)
    assert ratios == pytest.approx(np.log([(2 / 7) / (4 / 5), (5 / 7) / (1 / 5), 1]))


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(1)
    indicators = rng.random((80, 12)) < 0.4
    ratios = rng.normal(size=12)
    labels = np.where(indicators @ ratios + rng.normal(size=80) > 0, 1, -1)
    weights, bias = dual_coordinate_descent(
        list(map(np.flatnonzero, indicators)), labels, ratios, 2.0, 1e-9, 5000
    )
    features = (
        indicators
        * ratios
        / np.maximum(np.linalg.norm(indicators * ratios, axis=1, keepdims=True), 1e-12)
    )

    def objective(params):
        return (
            params @ params / 2
            + 2.0
            * np.maximum(1 - labels * (features @ params[1:] + params[0]), 0).sum()
        )

    solution = np.append(bias, weights)
    assert all(
        objective(solution) < objective(solution + perturbation)
        for perturbation in rng.normal(0, 1e-3, (500, 13))
    )


def test_held_out_accuracy_and_edge_case_rows(spark):
    rows = [(seed, *make_quality_sample(seed)) for seed in range(600)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows] + make_edge_case_rows())
    )
    labels_df = make_labels_df(
        spark, [(seed, label) for seed, _, label in rows[:400]] + [(800, 0), (900, 1)]
    )
    scores = [
        dict(
            docs_df.select(
                "text", fit_quality(train_df, max_rows=300).score("text")
            ).collect()
        )
        for train_df in (
            join_labels(docs_df.repartition(n), labels_df, "quality") for n in (1, 5)
        )
    ]
    assert scores[0] == scores[1]
    assert (
        np.mean([(scores[0][text] >= 0.3) == label for _, text, label in rows[400:]])
        >= 0.98
    )
    assert (
        all(0 <= score <= 1 for score in scores[0].values())
        and scores[0][None] == scores[0][""]
    )


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_join_handles_null_duplicate_and_conflicting_labels(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(quality, "BROADCAST_IDS", broadcast_ids)
    docs_df = make_documents_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (None, 1), (9, 1)]
    )
    assert sorted(join_labels(docs_df, labels_df, "quality").collect()) == [
        (1, "a", 1),
        (2, "b", 0),
    ]


def test_empty_and_single_class_training_sets(spark):
    docs_df = make_documents_df(
        spark, [(seed, generate_text(seed, 9)) for seed in range(20)]
    )

    def fit_and_score(labels):
        model = fit_quality(
            join_labels(docs_df, make_labels_df(spark, labels), "quality")
        )
        assert make_documents_df(spark, []).select(model.score("text")).collect() == []
        return {row[0] for row in docs_df.select(model.score("text")).collect()}

    assert fit_and_score([]) == {0.5}
    assert min(fit_and_score([(seed, 1) for seed in range(10)])) > 0.5
