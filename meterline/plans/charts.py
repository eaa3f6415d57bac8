"""Queries that compute the data for histograms, density curves and scatter plots."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.distributions import density_curves, histograms, scatter_grid
from meterline.plans.inputs import load_duration_trips, load_fare_trips
from meterline.schema import FARE, MINUTES, PROFILED_FEATURES


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of trip duration in minutes, with a bin count chosen from the data."""
    return histograms(load_duration_trips(spark, data_dir), [MINUTES]).drop(
        "column_name"
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the fare and the six profiled features, each binned independently."""
    return histograms(load_fare_trips(spark, data_dir), [FARE, *PROFILED_FEATURES])


def fare_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density curve of the fare."""
    return density_curves(load_fare_trips(spark, data_dir), [FARE], exact=True).drop(
        "column_name"
    )


def duration_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density curve of trip duration in minutes, including the long tail."""
    return density_curves(load_duration_trips(spark, data_dir), [MINUTES]).drop(
        "column_name"
    )


def feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density curves of the six profiled features."""
    return density_curves(load_fare_trips(spark, data_dir), PROFILED_FEATURES)


def distance_duration_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per grid cell for a scatter plot of distance against duration."""
    return scatter_grid(load_duration_trips(spark, data_dir), MINUTES, "trip_distance")


def fare_distance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per grid cell for a scatter plot of fare against distance."""
    return scatter_grid(load_fare_trips(spark, data_dir), "trip_distance", FARE)
