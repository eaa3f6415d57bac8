"""Model comparison, tuning and backtesting. Linear models are all solved from a single pass."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.execution import (
    run_concurrently,
    with_optimizer_barrier,
    create_local_df,
)
from meterline.functions.numeric import normal_quantile, quoted
from meterline.models.baseline import Regressor
from meterline.models.forest import fit_forest
from meterline.models.linear import RIDGE_PENALTY, LinearModel, solve_linear
from meterline.operators.evaluation import (
    PREDICTION,
    compare_predictions,
    regression_metrics,
)
from meterline.operators.moments import (
    Moments,
    compute_moments,
    compute_grouped_moments,
)
from meterline.operators.sampling import holdout_rows, training_rows, with_fold

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)


def compare_models(
    split_df: DataFrame,
    label: str,
    fit_fns: Mapping[str, Callable[[DataFrame], Regressor]],
) -> DataFrame:
    """Fit models concurrently on the same training rows and return test metrics per ``model``."""
    train = training_rows(split_df)
    scored_df = holdout_rows(split_df)
    models = run_concurrently(
        split_df.sparkSession, {name: partial(fit_fns[name], train) for name in fit_fns}
    )
    for name, model in models.items():
        scored_df = model.transform(scored_df).withColumnRenamed(PREDICTION, name)
    return compare_predictions(scored_df, label, {name: F.col(name) for name in models})


def feature_importance(
    split_df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Return two importance measures per ``feature``, or no rows if the training set is empty.

    ``forest_share`` is the feature's share of the squared error reduction from a forest's splits.
    ``linear_rmse_without`` is the test RMSE of least squares refitted without it, for comparison
    with ``linear_rmse``; it stays low if other features make this one redundant.
    """
    shares = fit_forest(training_rows(split_df), label, features).feature_shares()
    ablation_sets = {
        f"without_{name}": [other for other in features if other != name]
        for name in features
    }
    metrics_df = compare_feature_sets(
        split_df, label, ablation_sets | {"all": features}, penalty=0.0
    )
    rmse = dict(metrics_df.select("feature_set", "rmse").collect())
    return create_local_df(
        split_df.sparkSession,
        [
            (name, share, rmse["all"], rmse[f"without_{name}"])
            for name, share in shares.items()
        ],
        "feature string, forest_share double, linear_rmse double, linear_rmse_without double",
    )


def compare_feature_sets(
    split_df: DataFrame,
    label: str,
    feature_sets: Mapping[str, Sequence[str]],
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit a linear model for each named ``feature_set`` and return its test metrics."""
    features = dict.fromkeys(name for names in feature_sets.values() for name in names)
    moments = compute_moments(training_rows(split_df), [*features, label])
    predictions = {
        name: solve_linear(moments, label, names, penalty).prediction()
        for name, names in feature_sets.items()
    }
    return compare_predictions(
        holdout_rows(split_df), label, predictions, "feature_set"
    )


def tune_ridge_penalty(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    penalties: Sequence[float] = PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate the ridge penalties in two passes and flag the ``best`` one.

    Each row is scored by the model trained on the other folds, and the errors are pooled.
    """
    folds_df = with_fold(df, n_folds)
    columns = [*features, label]
    fold_moments = compute_grouped_moments(folds_df, columns, ["fold"])
    models = []
    for (fold,), penalty in product(fold_moments, penalties):
        train_moments = Moments.total(
            columns,
            (fold_moments[key] for key in sorted(fold_moments) if key != (fold,)),
        )
        if train_moments.rows:
            models.append(
                (fold, penalty, solve_linear(train_moments, label, features, penalty))
            )

    validation_df = with_optimizer_barrier(folds_df.select("fold", *columns))
    scored_df = _score_by_key(
        validation_df, features, models, "fold int, penalty double"
    )
    metrics_df = regression_metrics(scored_df, label, ["penalty"]).drop("bias", "r2")
    metrics = {row.penalty: row for row in metrics_df.collect()}
    best_penalty = min(
        metrics, key=lambda penalty: (metrics[penalty].rmse, penalty), default=None
    )
    rows = [
        (
            (penalty, row.trips, row.rmse, row.mae, penalty == best_penalty)
            if (row := metrics.get(penalty))
            else (penalty, 0, None, None, False)
        )
        for penalty in penalties
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "penalty double, scored_rows bigint, rmse double, mae double, best boolean",
    )


def backtest_daily(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    date_col: str,
    min_train_rows: int = 100,
) -> DataFrame:
    """Return ``train_rows`` and metrics per date for least squares fitted on all earlier dates."""
    columns = [*features, label]
    daily_moments = compute_grouped_moments(
        df.filter(F.col(date_col).isNotNull()), columns, [date_col]
    )
    train_moments = Moments.total(columns)
    models = []
    for key in sorted(daily_moments):
        if train_moments.rows >= max(min_train_rows, 1):
            models.append(
                (*key, train_moments.rows, solve_linear(train_moments, label, features))
            )
        train_moments += daily_moments[key]
    scored_df = _score_by_key(
        df, features, models, f"{quoted(date_col)} date, train_rows bigint"
    )
    return regression_metrics(scored_df, label, [date_col, "train_rows"])


def _score_by_key(
    df: DataFrame,
    features: Sequence[str],
    models: Iterable[tuple[object, object, LinearModel]],
    key_tag_schema: str,
) -> DataFrame:
    """Score each row with every model that matches its join key, adding the model's tag.

    The models come from ``compute_grouped_moments``, whose group limit also bounds the size of
    the broadcast table.
    """
    weight_cols = {f"weight_{i}": name for i, name in enumerate(features)}
    coefficients_df = create_local_df(
        df.sparkSession,
        [
            (key, tag, model.intercept, *model.weights.values())
            for key, tag, model in models
        ],
        ", ".join(
            [
                key_tag_schema,
                *(f"{term} double" for term in ("intercept", *weight_cols)),
            ]
        ),
    )
    terms = (
        f"{weight_col} * {quoted(name)}" for weight_col, name in weight_cols.items()
    )
    joined_df = df.join(F.broadcast(coefficients_df), coefficients_df.columns[0])
    return joined_df.withColumn(PREDICTION, F.expr(" + ".join(["intercept", *terms])))


def compute_group_premiums(
    df: DataFrame, x: str, y: str, by: str, confidence: float = 0.95
) -> DataFrame:
    """Compute how far each group's ``y`` lies above the pooled regression of ``y`` on ``x``.

    ``premium`` is the group's mean residual, reported with a normal confidence interval.
    """
    group_moments = compute_grouped_moments(df, [x, y], [by])
    pooled_model = solve_linear(Moments.total([x, y], group_moments.values()), y, [x])
    residual_weights = np.array([-pooled_model.weights[x], 1.0])
    rows = []
    for (key,), moments in group_moments.items():
        premium = residual_weights @ moments.means - pooled_model.intercept
        interval = (None, None)
        if moments.rows > 1:
            variance = max(
                residual_weights @ moments.comoments @ residual_weights, 0.0
            ) / (moments.rows - 1)
            margin = normal_quantile(confidence) * math.sqrt(variance / moments.rows)
            interval = (premium - margin, premium + margin)
        rows.append((key, moments.rows, *moments.means, premium, *interval))
    return create_local_df(
        df.sparkSession,
        rows,
        f"{quoted(by)} {df.schema[by].dataType.simpleString()}, trips bigint, "
        "mean_x double, mean_y double, premium double, ci_low double, ci_high double",
    )
