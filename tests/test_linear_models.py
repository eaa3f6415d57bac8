import numpy as np
import pytest
from pyspark.ml import PipelineModel

from meterline.execution import create_local_df
from meterline.models.baseline import fit_mean
from meterline.models.linear import fit_linear
from meterline.models.pipeline import fit_ridge_pipeline
from meterline.models.scaling import fit_standardizer, fit_unit_scaler
from meterline.operators.correlation import fit_trend_lines
from meterline.operators.evaluation import regression_metrics, round_predictions
from meterline.operators.moments import (
    Moments,
    compute_moments,
    compute_grouped_moments,
)
from tests.support import assert_rows_equal


def table(spark, **columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_local_df(spark, zip(*columns.values()), schema)


def collect_predictions(model, df) -> list:
    return [
        row.prediction for row in model.transform(df).select("prediction").collect()
    ]


@pytest.fixture
def noisy():
    """Generate nearly collinear, coordinate-like features with large offsets and a noisy label."""
    rng = np.random.default_rng(0)
    a = 40.75 + rng.normal(0, 1e-4, 300)
    b = -2 * a + rng.normal(0, 1e-6, 300)
    c = rng.exponential(3, 300)
    return {
        "a": a,
        "b": b,
        "c": c,
        "y": 1e4 * a + 2.5 * c + rng.normal(size=300) - 407_500,
    }


def test_least_squares_matches_numpy(spark, noisy):
    x = np.column_stack([noisy[name] for name in "abc"])
    weights, *_ = np.linalg.lstsq(x - x.mean(0), noisy["y"] - noisy["y"].mean())
    model = fit_linear(table(spark, **noisy), "y", "abc")
    np.testing.assert_allclose(list(model.weights.values()), weights, rtol=1e-7)


def test_ridge_matches_reloaded_mllib_pipeline(spark, noisy, tmp_path):
    df = table(
        spark, c=noisy["c"], root=np.sqrt(noisy["c"]), flat=[0.3] * 300, y=noisy["y"]
    )
    features = ["c", "root", "flat"]
    fit_ridge_pipeline(df, "y", features, 0.5).save(f"{tmp_path}/model")
    np.testing.assert_allclose(
        collect_predictions(fit_linear(df, "y", features, 0.5), df),
        collect_predictions(PipelineModel.load(f"{tmp_path}/model"), df),
        rtol=1e-9,
    )


def test_constant_feature_has_zero_weight_and_duplicate_features_share_weight(spark):
    df = table(spark, x=[1, 2, 4], copy=[1, 2, 4], flat=[0.1] * 3, y=[3, 5, 9])
    model = fit_linear(df, "y", ["x", "copy", "flat"])
    assert model.weights == {"x": pytest.approx(1), "copy": pytest.approx(1), "flat": 0}
    assert model.intercept == pytest.approx(1)


def test_constant_label_is_predicted_by_the_intercept(spark):
    model = fit_linear(table(spark, x=[1, 2, 4], y=[0.1] * 3), "y", ["x"], penalty=0.01)
    assert (model.intercept, model.weights) == (0.1, {"x": 0})


def test_incomplete_rows_are_excluded_from_training(spark):
    model = fit_linear(table(spark, x=[None, 1, 2, 3], y=[9, 1, 2, np.nan]), "y", ["x"])
    assert (model.train_rows, model.weights) == (2, {"x": pytest.approx(1)})


@pytest.mark.parametrize("fit", [fit_linear, fit_ridge_pipeline])
def test_empty_training_set_gives_null_predictions(spark, fit):
    df = table(spark, x=[1], y=[2])
    assert collect_predictions(fit(df.filter("x > 1"), "y", ["x"]), df) == [None]


def test_grouped_moments_merge_and_round_trip_through_table(spark, noisy):
    df = table(spark, **noisy, group=np.arange(300) % 7)
    merged = Moments.total(
        "abc", compute_grouped_moments(df, "abc", ["group"]).values()
    )
    restored = Moments.from_table(merged.to_table(spark))
    assert (restored.columns, restored.rows) == (("a", "b", "c"), 300)
    np.testing.assert_allclose(
        restored.comoments / 299, np.cov([noisy[name] for name in "abc"])
    )
    np.testing.assert_allclose(restored.means, compute_moments(df, "abc").means)


def test_unit_scaler_and_standardizer_use_training_statistics(spark):
    train_df = table(spark, x=[2, 4, 6], flat=[0.1] * 3)
    test_df = table(spark, x=[8], flat=[1.1])
    assert_rows_equal(
        fit_unit_scaler(train_df, train_df.columns).transform(test_df), [(4, 0)]
    )
    assert_rows_equal(
        fit_standardizer(train_df, train_df.columns).transform(test_df), [(6**0.5, 1)]
    )


def test_scalers_handle_empty_training_set(spark):
    empty_df = table(spark, x=[])
    test_df = table(spark, x=[5])
    assert test_df.select(fit_unit_scaler(empty_df, ["x"]).features()).first() == (
        [0.0],
    )
    assert test_df.select(fit_standardizer(empty_df, ["x"]).features()).first() == (
        None,
    )


def test_trend_lines_of_degenerate_groups(spark):
    df = table(
        spark, g=[1, 1, 2, 2, 3, 3], x=[1, 2, 0.1, 0.1, 1, 2], y=[3, 5, 1, 2, 0.3, 0.3]
    )
    assert_rows_equal(
        fit_trend_lines(df, "x", "y", ["g"]),
        [(1, 2, 2, 1, 1), (2, 2, None, None, None), (3, 2, 0, 0.3, None)],
    )


def test_regression_metrics_match_known_values(spark):
    predictions_df = table(spark, y=[3, 5, 7, 9], prediction=[2.5, 5, 8, 10])
    assert_rows_equal(
        regression_metrics(predictions_df, "y"),
        [(4, 0.5625, 0.75, 0.625, 0.375, 0.8875)],
    )


def test_r2_is_zero_for_mean_model_and_null_for_constant_label(spark):
    df = table(spark, y=[3, 5, 7, 9])
    assert regression_metrics(fit_mean(df, "y").transform(df), "y").first().r2 == 0
    constant_label_df = table(spark, y=[0.1] * 9, prediction=range(9)).repartition(4)
    assert regression_metrics(constant_label_df, "y").first().r2 is None


def test_rounding_to_cents(spark):
    rounded_df = round_predictions(
        table(spark, prediction=[1.015, 0.125, 8.345, 0.575, None])
    )
    assert [row.rounded for row in rounded_df.collect()] == [
        1.01,
        0.12,
        8.35,
        0.57,
        None,
    ]
