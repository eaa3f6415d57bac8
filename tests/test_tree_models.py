from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.models import boosting, forest
from meterline.models.boosting import fit_boosted
from meterline.models.boosting_tasks import BoostingParams
from meterline.models.forest import fit_forest
from meterline.models.forest_tasks import bootstrap_weights
from meterline.models.linear import fit_linear
from meterline.plans import fare_models, fare_models_sql, samples_sql
from meterline.plans.inputs import load_fare_trips
from meterline.schema import FARE, FARE_FEATURES
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows_equal, sql_to_pandas, write_tables

FEATURES = ["a", "b", "c"]
FAST_FIT_FUNCTIONS = [
    partial(fit_forest, trees=5),
    partial(fit_boosted, settings=BoostingParams(trees=8, learning_rate=0.5)),
]


def table(spark, x, y):
    schema = ", ".join(f"{name} double" for name in [*"abcdefg"[: len(x[0])], "y"])
    return create_local_df(spark, np.column_stack([x, y]), schema)


def collect_predictions(model, df) -> np.ndarray:
    return model.transform(df).toPandas().prediction.to_numpy()


def reference_tree_predictions(
    x, residuals, depth: int, min_split_rows: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    predictions = np.full(len(x), residuals.mean())
    splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    if depth and len(x) >= min_split_rows and splits:
        left_mask = min(
            splits,
            key=lambda split: sum(
                residuals[m].var() * m.sum() for m in (split, ~split)
            ),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = reference_tree_predictions(
                x[mask], residuals[mask], depth - 1, min_split_rows
            )
    return predictions


def reference_boosting_predictions(x, y, settings: BoostingParams) -> np.ndarray:
    predictions = np.full(len(y), y.mean())
    for _ in range(settings.trees):
        tree_predictions = reference_tree_predictions(
            x, y - predictions, settings.max_depth, settings.min_split_rows
        )
        predictions += settings.learning_rate * tree_predictions
    return predictions


def make_medium_cardinality_data(num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(8)
    x = rng.integers(0, 40, (num_rows, 7)) * [1.0, -0.3, 1e-3, 1, 1, 5, 1] + [
        0,
        0,
        40.75,
        0,
        0,
        0,
        0,
    ]
    return x, x[:, 0] * x[:, 1] / 50 + np.sin(x[:, 3:]).sum(axis=1) + rng.normal(
        size=num_rows
    )


@pytest.mark.parametrize(
    ("rows", "partition_rows"), [(12, 1000), (500, 1000), (500, 250)]
)
def test_boosting_matches_reference_across_partition_counts(
    spark, rows, partition_rows
):
    x, y = make_medium_cardinality_data(rows)
    settings = BoostingParams(trees=22, learning_rate=0.1)
    df = table(spark, x, y)
    model = fit_boosted(df, "y", "abcdefg", settings, partition_rows=partition_rows)
    np.testing.assert_allclose(
        collect_predictions(model, df),
        reference_boosting_predictions(x, y, settings),
        atol=1e-9,
    )


def test_boosting_matches_reference_when_histograms_merge_before_collect(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "_COLLECTED_TALLIES", 2)
    x, y = make_medium_cardinality_data(400)
    settings = BoostingParams(trees=2, learning_rate=0.5)
    df = table(spark, x, y)
    model = fit_boosted(df, "y", "abcdefg", settings, partition_rows=100)
    np.testing.assert_allclose(
        collect_predictions(model, df),
        reference_boosting_predictions(x, y, settings),
        atol=1e-9,
    )


def test_forest_tree_matches_reference_on_bootstrap_sample(spark):
    x, y = make_medium_cardinality_data(900)
    df = table(spark, x, y).coalesce(1)
    model = fit_forest(df, "y", "abcdefg", trees=1, max_depth=9, seed=3)
    sample_indices = np.arange(900).repeat(bootstrap_weights([3, 0, 0, 0], 900))
    expected = reference_tree_predictions(x[sample_indices], y[sample_indices], 9, 2)
    np.testing.assert_allclose(
        collect_predictions(model, df)[sample_indices], expected, atol=1e-9
    )


def test_forest_trees_differ_on_large_low_cardinality_data(spark, monkeypatch):
    monkeypatch.setattr(forest, "_TALLY_BYTES", 1)
    df = spark.range(30_000).selectExpr("id % 10 AS a", "id % 10 + hash(id) / 1e9 AS y")
    model = fit_forest(df, "y", ["a"], trees=3, max_depth=5)
    assert len({tree.values.tobytes() for tree in model.trees}) == 3
    np.testing.assert_allclose(
        collect_predictions(model, df.limit(10)), range(10), atol=0.15
    )


def test_forest_outperforms_linear_model_on_distance_based_fares(spark, sample_tables):
    synthetic_fare = (
        F.round(2 * (2.5 + 2.5 * F.col("trip_distance") + 0.25 * F.randn(1))) / 2
    )
    trips = load_fare_trips(spark, sample_tables).withColumn(FARE, synthetic_fare)
    fit_functions = partial(fit_forest, trees=20), fit_linear
    scored = (
        fit(trips, FARE, FARE_FEATURES).transform(trips).toPandas()
        for fit in fit_functions
    )
    forest_mse, linear_mse = (
        ((pdf.prediction - pdf[FARE]) ** 2).mean() for pdf in scored
    )
    assert forest_mse < linear_mse


@pytest.mark.parametrize(
    "fit", [*FAST_FIT_FUNCTIONS, fit_linear], ids=["forest", "boosting", "linear"]
)
def test_non_finite_rows_are_excluded_and_logged(spark, caplog, fit):
    x = np.random.default_rng(12).random((50, 3))
    y = x.sum(1)
    x[:3, 1] = [1e39, -1e39, np.nan]
    df = table(spark, x, y).withColumn("b", F.col("b").cast("float"))
    assert np.abs(collect_predictions(fit(df, "y", FEATURES), df) - y)[3:].max() < 0.5
    assert "Left out 3 rows" in caplog.text


@pytest.mark.parametrize("fit", FAST_FIT_FUNCTIONS, ids=["forest", "boosting"])
def test_predicts_constant_with_one_training_row_and_null_with_none(spark, fit):
    df = table(spark, [[1, 2, 3], [4, 5, 6]], [7.5, np.nan])
    assert list(collect_predictions(fit(df, "y", FEATURES), df)) == [7.5, 7.5]
    assert np.isnan(
        collect_predictions(fit(df.where("a > 1"), "y", FEATURES), df)
    ).all()


@pytest.mark.parametrize("fit", FAST_FIT_FUNCTIONS, ids=["forest", "boosting"])
def test_fit_is_deterministic(spark, fit):
    x = np.random.default_rng(10).random((200, 3))
    df = table(spark, x, x.sum(1))
    first, second = (collect_predictions(fit(df, "y", FEATURES), df) for _ in range(2))
    np.testing.assert_array_equal(first, second)


def test_forest_generalizes_to_unseen_feature_values(spark):
    x = np.random.default_rng(11).random((400, 3))
    y = 100 * x[:, 0] * (x[:, 1] > 0.5)
    model = fit_forest(table(spark, x[:200], y[:200]), "y", FEATURES, trees=20)
    assert (
        np.abs(
            collect_predictions(model, table(spark, x[200:], y[200:])) - y[200:]
        ).mean()
        < 4
    )


def get_scored_train_test(query, spark, data_dir, split_column):
    scored = query(spark, data_dir).toPandas().sort_values("trip_id")
    expected = sql_to_pandas(f"{samples_sql.HOLDOUT_SPLITS} ORDER BY trip_id", data_dir)
    assert list(scored.split) == list(expected[split_column])
    scored["error"] = scored.prediction - scored.fare_amount
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    baseline_mae = (test.fare_amount - train.fare_amount.mean()).abs().mean()
    assert test.error.abs().mean() < 0.3 * baseline_mae
    return train, test


def test_forest_outperforms_mean_and_linear_baselines(spark, sample_tables):
    train, test = get_scored_train_test(
        fare_models.fare_forest_predictions, spark, sample_tables, "split"
    )
    linear_mse = (
        sql_to_pandas(fare_models_sql.LEAST_SQUARES_SCORES, sample_tables)
        .set_index("split")
        .mse
    )
    assert (train.error**2).mean() < linear_mse["train"] and (
        test.error**2
    ).mean() < linear_mse["test"]
    assert test.prediction.between(
        train.fare_amount.min(), train.fare_amount.max()
    ).all()


def test_boosting_outperforms_mean_baseline_and_curve_ends_at_final_rmse(
    spark, sample_tables
):
    query = fare_models.fare_boosted_predictions
    train, test = get_scored_train_test(query, spark, sample_tables, "boosting_split")
    curve = (
        fare_models.fare_boosting_curve(spark, sample_tables)
        .orderBy("trees")
        .toPandas()
    )
    assert list(curve.trees) == list(range(100, 1001, 100))
    assert (np.diff(curve.train_rmse) < 0).all()
    rmse_values = [np.sqrt((split.error**2).mean()) for split in (train, test)]
    np.testing.assert_allclose(
        curve.iloc[-1], [1000, len(train), len(test), *rmse_values]
    )


@pytest.mark.parametrize(
    "query", [fare_models.fare_forest_predictions, fare_models.fare_boosted_predictions]
)
def test_holdout_labels_do_not_leak_into_predictions(spark, odd_data, tmp_path, query):
    scored = query(spark, odd_data).drop("fare_amount").collect()
    holdout_ids = {row.trip_id for row in scored if row.split == "test"}
    modified_trips = [
        trip | {"fare_amount": 999.0} if trip["trip_id"] in holdout_ids else trip
        for trip in generate_edge_case_tables()["yellow_trips"]
    ]
    rescored = query(spark, write_tables(tmp_path, yellow_trips=modified_trips))
    assert_rows_equal(rescored.drop("fare_amount"), scored, tolerance=0)


def test_boosting_curve_has_null_rmse_without_training_rows(spark, one_trip):
    expected = [(num_trees, 0, 1, None, None) for num_trees in range(100, 1001, 100)]
    assert_rows_equal(fare_models.fare_boosting_curve(spark, one_trip), expected)


def test_models_are_compared_on_the_same_trips(spark, sample_tables):
    scores = (
        fare_models.fare_model_comparison(spark, sample_tables).orderBy("mae").collect()
    )
    linear_scores = sql_to_pandas(
        fare_models_sql.LEAST_SQUARES_SCORES, sample_tables
    ).set_index("split")
    assert [row.model for row in scores[2:]] == ["least_squares", "mean"]
    assert [row.trips for row in scores] == [linear_scores.trips["test"]] * 4
    assert scores[2].mse == pytest.approx(linear_scores.mse["test"])
