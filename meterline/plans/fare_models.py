"""Queries that fit, apply and evaluate the fare models."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import cached, materialize_summary
from meterline.jobs.fare import FARE_MODELS
from meterline.jobs.quoting import quote_rides, train_quote_models
from meterline.models.baseline import fit_mean
from meterline.models.boosting import fit_boosted
from meterline.models.boosting_tasks import BoostingParams
from meterline.models.forest import fit_forest
from meterline.models.linear import LinearModel, fit_linear
from meterline.models.quotes import to_ride_requests, fit_quotes
from meterline.models.scaling import fit_standardizer
from meterline.models.studies import backtest_daily, compare_models, feature_importance
from meterline.operators.cleaning import FARE_CLEANING
from meterline.operators.evaluation import (
    PREDICTION,
    largest_residuals,
    learning_curve,
    metrics_by_segment,
    regression_metrics,
    round_predictions,
    metrics_by_split,
)
from meterline.operators.features import build_fare_frame, packed, with_pickup_date
from meterline.operators.sampling import (
    SPLIT,
    holdout_rows,
    holdout_split,
    training_rows,
    with_sample_hash,
)
from meterline.plans.inputs import (
    load_anchor_zones,
    load_duration_trips,
    load_fare_trips,
    raw_trips,
)
from meterline.schema import COORDINATES, FARE, FARE_FEATURES, MINUTES, PICKUP_TIME
from meterline.session import new_scratch_path
from meterline.sources.tables import normalize_green_trips, read_table

TEST_FRACTION = 0.2
BOOSTING_TEST_FRACTION = 0.1


@contextmanager
def _cached_holdout_split(
    trips: DataFrame, test_share: float = TEST_FRACTION
) -> Iterator[DataFrame]:
    """Yield an exact train/test split, keeping the trips cached for model fitting."""
    with cached(with_sample_hash(trips)) as hashed_df:
        yield holdout_split(hashed_df, test_share)


def _load_fare_frame(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return build_fare_frame(load_fare_trips(spark, data_dir), "trip_id", *keep)


def _fit_least_squares(train_df: DataFrame) -> LinearModel:
    return fit_linear(train_df, FARE, FARE_FEATURES)


def fare_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trip's fare as ``label`` and its seven features as one array."""
    return load_fare_trips(spark, data_dir).select(
        "trip_id", F.col(FARE).alias("label"), packed(FARE_FEATURES).alias("features")
    )


def standardize_fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every trip's features to z-scores using statistics from the 90% training split."""
    with _cached_holdout_split(
        _load_fare_frame(spark, data_dir), BOOSTING_TEST_FRACTION
    ) as split_df:
        scaler = fit_standardizer(training_rows(split_df), FARE_FEATURES)
    return split_df.select("trip_id", SPLIT, scaler.features().alias("features"))


def fare_least_squares_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear fare model's intercept and coefficients."""
    with _cached_holdout_split(_load_fare_frame(spark, data_dir)) as split_df:
        return _fit_least_squares(training_rows(split_df)).coefficients(spark)


def fare_least_squares_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's test set predictions, both raw and rounded to cents."""
    with _cached_holdout_split(_load_fare_frame(spark, data_dir)) as split_df:
        model = _fit_least_squares(training_rows(split_df))
    scored = model.transform(holdout_rows(split_df)).select("trip_id", FARE, PREDICTION)
    return round_predictions(scored, "rounded_fare")


def fare_least_squares_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's training and test metrics to check for overfitting."""
    with _cached_holdout_split(_load_fare_frame(spark, data_dir)) as split_df:
        scored = round_predictions(
            _fit_least_squares(training_rows(split_df)).transform(split_df)
        )
        return materialize_summary(metrics_by_split(scored, FARE, "rounded"))


def fare_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every trip's fare with a random forest of 100 trees."""
    with _cached_holdout_split(_load_fare_frame(spark, data_dir)) as split_df:
        model = fit_forest(training_rows(split_df), FARE, FARE_FEATURES)
    return model.transform(split_df).select("trip_id", SPLIT, FARE, PREDICTION)


def fare_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's random forest importance and the linear model's error without it."""
    with _cached_holdout_split(_load_fare_frame(spark, data_dir)) as split_df:
        return feature_importance(split_df, FARE, FARE_FEATURES)


def fare_boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every trip's fare with 1,000 boosted trees."""
    with _cached_holdout_split(
        _load_fare_frame(spark, data_dir), BOOSTING_TEST_FRACTION
    ) as split_df:
        model = fit_boosted(training_rows(split_df), FARE, FARE_FEATURES)
    return model.transform(split_df).select("trip_id", SPLIT, FARE, PREDICTION)


def fare_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error after every 100 boosted trees to help tune the tree count."""
    params = BoostingParams()
    with _cached_holdout_split(
        _load_fare_frame(spark, data_dir), BOOSTING_TEST_FRACTION
    ) as split_df:
        model = fit_boosted(training_rows(split_df), FARE, FARE_FEATURES, params)
        tree_counts = range(100, params.trees + 1, 100)
        return materialize_summary(
            learning_curve(
                split_df,
                FARE,
                dict(zip(tree_counts, model.predictions_after(tree_counts))),
            )
        )


def fare_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the baseline model, which always predicts the mean training fare."""
    with _cached_holdout_split(
        load_fare_trips(spark, data_dir).select("trip_id", FARE)
    ) as split_df:
        model = fit_mean(training_rows(split_df), FARE)
        metrics = materialize_summary(
            regression_metrics(model.transform(holdout_rows(split_df)), FARE)
        )
    return model.transform(metrics).select(
        F.lit(model.train_rows).cast("long").alias("train_rows"),
        F.col("trips").alias("test_rows"),
        *(PREDICTION, "mse", "rmse", "mae", "bias", "r2"),
    )


def fare_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate all four fare models on the same split so their metrics are comparable."""
    with _cached_holdout_split(_load_fare_frame(spark, data_dir)) as split_df:
        return materialize_summary(compare_models(split_df, FARE, FARE_MODELS))


def fare_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's test errors by pickup zone, hour and rate code."""
    zones = load_anchor_zones(spark, data_dir)
    with _cached_holdout_split(
        _load_fare_frame(spark, data_dir, PICKUP_TIME, "ratecodeid")
    ) as split_df:
        scored = _fit_least_squares(training_rows(split_df)).transform(
            holdout_rows(split_df)
        )
        segmented = zones.tag(scored, "pickup", "pickup_zone")
        segmented = segmented.withColumn("pickup_hr", F.hour(PICKUP_TIME))
        metrics = metrics_by_segment(
            segmented, FARE, ["pickup_zone", "pickup_hr", "ratecodeid"]
        )
        return materialize_summary(metrics.drop("mse"))


def largest_fare_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 trips with the largest absolute residuals under the linear model.

    These point to overcharges and to bad records that passed cleaning.
    """
    trips = _load_fare_frame(spark, data_dir)
    return largest_residuals(
        _fit_least_squares(trips).transform(trips), FARE, "trip_id", 100
    )


def fare_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining: evaluate each day with a model trained on all earlier days."""
    trips = with_pickup_date(load_fare_trips(spark, data_dir))
    return backtest_daily(trips, FARE, FARE_FEATURES, "pickup_date").drop("mse", "r2")


def green_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model trained on yellow cabs against green cab trips, by trip type."""
    green_trips = normalize_green_trips(
        read_table(spark, data_dir, "green_trips"), "trip_type"
    )
    scored = _fit_least_squares(load_fare_trips(spark, data_dir)).transform(
        FARE_CLEANING.clean(green_trips)
    )
    return regression_metrics(scored, FARE, ["trip_type"]).drop("mse")


def quote_ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fare and duration for ride requests, and for holdout trips to validate the quotes."""
    trips = load_duration_trips(spark, data_dir).select(
        "trip_id", PICKUP_TIME, "passenger_count", *COORDINATES, FARE, MINUTES
    )
    with _cached_holdout_split(trips) as split_df:
        model = fit_quotes(training_rows(split_df))
    requests = read_table(spark, data_dir, "ride_requests").distinct()
    rides = to_ride_requests(
        requests, F.lit("request").alias("source"), F.col("request_id").alias("ride_id")
    ).union(to_ride_requests(holdout_rows(split_df), F.lit("test"), "trip_id"))
    return model.transform(rides).select(
        "source", "ride_id", "quotable", "fare", "minutes"
    )


def stored_quote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the quote models, then quote ride requests and later metered trips."""
    output_dir = new_scratch_path(spark, "quotes")
    train_quote_models(raw_trips(spark, data_dir), f"{output_dir}/models")
    requests, messages = (
        read_table(spark, data_dir, t) for t in ("ride_requests", "meter_feed")
    )
    rides = to_ride_requests(
        requests, F.lit("request").alias("source"), F.col("request_id").alias("ride_id")
    ).union(to_ride_requests(messages, F.lit("meter"), "message_id"))
    quotes = quote_rides(rides, f"{output_dir}/models", f"{output_dir}/quotes")
    return quotes.select("source", "ride_id", "quotable", "fare", "minutes")
