"""Trip profiling queries: column statistics, group summaries and correlations."""

from pyspark.sql import DataFrame, SparkSession

from meterline.models.studies import compute_group_premiums
from meterline.operators import profiling
from meterline.operators.bootstrap import bootstrap_mean_interval
from meterline.operators.correlation import correlation_matrix, fit_trend_lines
from meterline.operators.features import cast_columns, with_time_features
from meterline.operators.quantiles import column_quantiles, estimate_column_quantiles
from meterline.plans.inputs import load_duration_trips, load_fare_trips, raw_trips
from meterline.schema import FARE, FARE_FEATURES, MINUTES, NUMERIC_FIELDS, TRIP_FIELDS


def _load_with_int_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_columns(load_fare_trips(spark, data_dir), ["passenger_count"], "int")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw trips."""
    return profiling.null_counts(raw_trips(spark, data_dir), TRIP_FIELDS)


def describe_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for each column of the clean trips."""
    return profiling.describe_columns(load_fare_trips(spark, data_dir), TRIP_FIELDS)


def column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles for each numeric column of the clean trips."""
    return column_quantiles(load_fare_trips(spark, data_dir), NUMERIC_FIELDS)


def column_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of raw numeric columns to guide cleaning thresholds."""
    return estimate_column_quantiles(raw_trips(spark, data_dir), NUMERIC_FIELDS)


def passenger_count_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and percentage of clean trips by passenger count."""
    counts = profiling.group_summary(
        _load_with_int_passenger_count(spark, data_dir), ["passenger_count"]
    )
    return profiling.with_shares(counts, digits=1)


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips by pickup hour."""
    return profiling.group_summary(load_duration_trips(spark, data_dir), ["pickup_hr"])


def fare_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare by passenger count."""
    trips = _load_with_int_passenger_count(spark, data_dir)
    return profiling.group_summary(
        trips, ["passenger_count"], means={"mean_fare": FARE}
    )


def duration_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean duration by day of week, with a normal-approximation 95% confidence interval."""
    trips = load_duration_trips(spark, data_dir)
    return profiling.group_mean_confidence_interval(
        trips, ["pickup_day"], MINUTES, "mean_minutes"
    )


def weekday_duration_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean duration by day of week, with a bootstrap 95% confidence interval."""
    trips = load_duration_trips(spark, data_dir)
    return bootstrap_mean_interval(trips, ["pickup_day"], MINUTES, "mean_minutes")


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean duration and median speed by day of week and hour."""
    return profiling.group_summary_with_median(
        load_duration_trips(spark, data_dir),
        ["pickup_day", "pickup_hr"],
        means={"mean_minutes": MINUTES},
        median=("median_speed_mph", "speed_mph"),
    )


def fare_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the fare and its seven features."""
    return correlation_matrix(
        load_fare_trips(spark, data_dir), [FARE, *FARE_FEATURES]
    ).drop("n")


def raw_charge_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of charges, distance and duration in the raw trips."""
    columns = [FARE, "tip_amount", "total_amount", "trip_distance", MINUTES]
    return correlation_matrix(with_time_features(raw_trips(spark, data_dir)), columns)


def fare_distance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of fare on distance to estimate the base fare and price per mile."""
    return fit_trend_lines(load_fare_trips(spark, data_dir), "trip_distance", FARE)


def passenger_fare_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean residual of the fare-on-distance regression by passenger count."""
    trips = _load_with_int_passenger_count(spark, data_dir)
    premiums = compute_group_premiums(
        trips, "trip_distance", FARE, by="passenger_count"
    )
    return premiums.withColumnsRenamed(
        {"mean_x": "mean_distance", "mean_y": "mean_fare"}
    )
