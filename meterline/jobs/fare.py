"""Fare pipeline: train and evaluate four fare models from raw CSV files."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.execution import (
    cached,
    materialize_summary,
    run_concurrently,
    create_local_df,
)
from meterline.functions.clock import format_time
from meterline.jobs.output import JobOutput, ingest
from meterline.models.baseline import Regressor, fit_mean
from meterline.models.boosting import fit_boosted
from meterline.models.forest import fit_forest
from meterline.models.linear import LinearModel, fit_linear
from meterline.operators.cleaning import FARE_CLEANING
from meterline.operators.evaluation import (
    PREDICTION,
    round_predictions,
    metrics_by_split,
)
from meterline.operators.features import build_fare_frame
from meterline.operators.sampling import (
    SAMPLE_HASH,
    SPLIT,
    holdout_rows,
    holdout_split,
    training_rows,
    with_sample_hash,
)
from meterline.schema import FARE, FARE_FEATURES, PICKUP_TIME
from meterline.sources.trip_files import (
    LINE_KEY,
    MAIN_MONTH_FILES,
    CsvOptions,
    Uploads,
    get_session,
)

# Training function for each fare model.
FARE_MODELS: Mapping[str, Callable[[DataFrame], Regressor]] = {
    "least_squares": partial(fit_linear, label=FARE, features=FARE_FEATURES),
    "forest": partial(fit_forest, label=FARE, features=FARE_FEATURES),
    "boosting": partial(fit_boosted, label=FARE, features=FARE_FEATURES),
    "mean": partial(fit_mean, label=FARE),
}

# Holdout fraction for each model. Unlisted models are trained and evaluated on all trips.
TEST_FRACTIONS = {"least_squares": 0.2, "forest": 0.2, "boosting": 0.1}


def run_fare_job(
    uploads: Uploads,
    folder: str,
    pattern: str = MAIN_MONTH_FILES,
    options: CsvOptions = CsvOptions(),
    models: Mapping[str, Callable[[DataFrame], Regressor]] = FARE_MODELS,
    test_shares: Mapping[str, float] = TEST_FRACTIONS,
) -> JobOutput:
    """Clean the files matching ``pattern``, then train, save and evaluate the fare models.

    Along with the ``models`` and the tables from ``ingest``, writes the following to ``folder``:
    ``<model>_predictions`` for each test set (unrounded and rounded to cents),
    ``<model>_coefficients`` for linear models, a ``scorecard`` of train and test metrics, and a
    ``summary`` with one row per model.
    """
    spark = get_session(uploads)
    output = JobOutput(spark, folder)
    clean_df, _ = ingest(uploads, pattern, options, FARE_CLEANING, output)
    hashed_df = with_sample_hash(
        clean_df, format_time(F.col(PICKUP_TIME)), tie_break=LINE_KEY
    )
    features_df = build_fare_frame(hashed_df, *LINE_KEY, SAMPLE_HASH)
    no_holdout_df = features_df.withColumn(SPLIT, F.explode(F.lit(["train", "test"])))

    def train_and_evaluate(name: str) -> DataFrame:
        split_df = splits.get(test_shares.get(name), no_holdout_df)
        model = models[name](training_rows(split_df))
        output.save_model(name, model)
        if is_linear := isinstance(model, LinearModel):
            output.save(f"{name}_coefficients", model.coefficients(spark))
        predictions_df = round_predictions(model.transform(split_df), "rounded_fare")
        test_df = holdout_rows(predictions_df).select(
            *LINE_KEY, FARE, PREDICTION, "rounded_fare"
        )
        output.save(f"{name}_predictions", test_df)
        metrics = metrics_by_split(
            predictions_df, FARE, "rounded_fare" if is_linear else None
        )
        return materialize_summary(metrics.select(F.lit(name).alias("model"), "*"))

    with cached(features_df):
        split_steps = {
            fraction: partial(holdout_split, features_df, fraction)
            for fraction in test_shares.values()
        }
        splits = run_concurrently(spark, split_steps)
        metrics = run_concurrently(
            spark, {name: partial(train_and_evaluate, name) for name in models}
        )
    scorecard = output.save(
        "scorecard", reduce(DataFrame.union, metrics.values()).coalesce(1)
    )
    output.save("summary", _build_summary(scorecard, list(models)))
    return output


def _build_summary(scorecard: DataFrame, model_names: list[str]) -> DataFrame:
    """Return row counts and test metrics for every model, including those with no rows."""
    metrics_by_key = {
        (row.model, row.split): row.asDict() for row in scorecard.collect()
    }
    rows = []
    for name in model_names:
        train, test = (
            metrics_by_key.get((name, split), {"trips": 0})
            for split in ("train", "test")
        )
        rows.append(
            (
                name,
                train["trips"],
                *map(test.get, ("trips", "mse", "rmse", "mae", "r2")),
            )
        )
    counts_ddl = "model string, train_rows bigint, test_rows bigint"
    schema = f"{counts_ddl}, mse double, rmse double, mae double, r2 double"
    return create_local_df(scorecard.sparkSession, rows, schema)
