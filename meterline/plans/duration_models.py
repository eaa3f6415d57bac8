"""Queries that build, fit and evaluate the ridge regression model of trip duration."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from meterline.models.linear import RIDGE_PENALTY, fit_linear
from meterline.models.pipeline import fit_ridge_pipeline
from meterline.models.scaling import fit_unit_scaler
from meterline.models.studies import compare_feature_sets, tune_ridge_penalty
from meterline.operators.evaluation import PREDICTION
from meterline.operators.features import build_duration_frame
from meterline.operators.sampling import (
    SPLIT,
    holdout_rows,
    training_rows,
    weighted_split,
    with_sample_hash,
)
from meterline.plans.inputs import load_anchor_zones, load_duration_trips
from meterline.schema import DURATION_FEATURES
from meterline.session import new_scratch_path

# Target leakage: speed is derived from the label; distance and charges are only known post-trip.
FEATURE_SETS = {
    "all": DURATION_FEATURES,
    "no_speed": tuple(name for name in DURATION_FEATURES if name != "speed_mph"),
    "before_trip": (
        "passenger_count",
        "pickup_cluster",
        "dropoff_cluster",
        "pickup_hr",
    ),
}


def duration_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trip's duration as ``label`` and its 14 features, using anchor zones."""
    zoned = load_anchor_zones(spark, data_dir).transform(
        load_duration_trips(spark, data_dir)
    )
    return build_duration_frame(zoned, "trip_id")


def _load_split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_split(with_sample_hash(duration_training_frame(spark, data_dir)))


def scale_duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide every trip's features by their standard deviations in the training set."""
    split_df = _load_split_frame(spark, data_dir)
    scaler = fit_unit_scaler(training_rows(split_df), DURATION_FEATURES)
    return split_df.select("trip_id", SPLIT, scaler.features().alias("features"))


def duration_ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's intercept and coefficients, in minutes per unit of each feature."""
    train_df = training_rows(_load_split_frame(spark, data_dir))
    return fit_linear(train_df, "label", DURATION_FEATURES, RIDGE_PENALTY).coefficients(
        spark
    )


def duration_ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the ridge pipeline, then score the test set."""
    split_df = _load_split_frame(spark, data_dir)
    model_dir = new_scratch_path(spark, "duration-model")
    fit_ridge_pipeline(training_rows(split_df), "label", DURATION_FEATURES).save(
        model_dir
    )
    scored = PipelineModel.load(model_dir).transform(holdout_rows(split_df))
    return scored.select("trip_id", "label", PREDICTION)


def duration_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by comparing test metrics with and without post-trip features."""
    metrics = compare_feature_sets(
        _load_split_frame(spark, data_dir), "label", FEATURE_SETS
    )
    return metrics.withColumnRenamed("trips", "test_rows")


def duration_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate several ridge penalties with five-fold cross-validation and flag the best."""
    hashed_df = with_sample_hash(duration_training_frame(spark, data_dir))
    return tune_ridge_penalty(hashed_df, "label", DURATION_FEATURES)
