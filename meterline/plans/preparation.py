"""Queries that turn raw trips into clean, typed and featured ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.jobs.fleets import combine_fleets
from meterline.jobs.quality import quarantine_trips
from meterline.operators.cleaning import (
    DURATION_CLEANING,
    FARE_CLEANING,
    compute_cleaning_funnel,
)
from meterline.operators.features import (
    normalize_time,
    cast_to_model_types,
    with_duration_seconds,
    with_time_features,
)
from meterline.operators.profiling import group_summary
from meterline.operators.sampling import top_n_rows
from meterline.plans.inputs import load_duration_trips, raw_trips
from meterline.schema import FARE, MINUTES, PICKUP_TIME, TRIP_FIELDS
from meterline.session import new_scratch_path
from meterline.sources.tables import query_trips, read_table

PAYMENTS_BY_VENDOR = """
SELECT vendorid, payment_type, count(*) AS trips,
       sum(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS total_sum,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM yellow_taxi
GROUP BY vendorid, payment_type
"""


def trip_view_sql(
    spark: SparkSession, data_dir: str, statement: str = PAYMENTS_BY_VENDOR
) -> DataFrame:
    """Answer a statement over ``yellow_taxi``; by default, takings by vendor and payment type."""
    return query_trips(raw_trips(spark, data_dir), statement)


def cast_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips in the numeric types of the models. Text that is no number becomes null."""
    return cast_to_model_types(raw_trips(spark, data_dir))


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, speed and calendar features of every raw trip, faulty ones included."""
    featured = with_duration_seconds(with_time_features(raw_trips(spark, data_dir)))
    return normalize_time(featured, PICKUP_TIME).select(
        "trip_id",
        F.col(PICKUP_TIME).alias("pickup_text"),
        *(
            "pickup_hr",
            "pickup_month",
            "pickup_day",
            "trip_duration",
            MINUTES,
            "speed_mph",
        ),
    )


def clean_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of the duration flow, with the pickup time as text. Logs what was lost."""
    raw = raw_trips(spark, data_dir)
    DURATION_CLEANING.counts(raw).report(DURATION_CLEANING.name)
    return normalize_time(DURATION_CLEANING.clean(raw), PICKUP_TIME)


def clean_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of the fare flow. Logs what was lost."""
    raw = raw_trips(spark, data_dir)
    FARE_CLEANING.counts(raw).report(FARE_CLEANING.name)
    return FARE_CLEANING.clean(raw)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips before and after each rule of both flows, to show what cleaning costs."""
    return compute_cleaning_funnel(
        raw_trips(spark, data_dir), DURATION_CLEANING, FARE_CLEANING
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips that duration cleaning set aside, each with every rule that it fails."""
    output = quarantine_trips(
        raw_trips(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return output["rejected_trips"].select("trip_id", "failed_rules")


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three earliest clean trips."""
    trips = load_duration_trips(spark, data_dir).select("trip_id", *TRIP_FIELDS)
    return top_n_rows(trips, 3, PICKUP_TIME, "trip_id")


def combine_yellow_and_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green cabs compared by pickup hour, from one stored table of both."""
    combined = combine_fleets(
        raw_trips(spark, data_dir),
        read_table(spark, data_dir, "green_trips"),
        new_scratch_path(spark, "fleets"),
    )
    means = {
        "mean_fare": FARE,
        "mean_distance": "trip_distance",
        "mean_minutes": MINUTES,
    }
    return group_summary(combined, ["fleet", "pickup_hr"], means)
