"""Queries for deterministic sampling and train/test splitting of the clean trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import cached
from meterline.operators import sampling
from meterline.operators.quantiles import exact_quantiles
from meterline.plans.inputs import load_duration_trips, load_fare_trips
from meterline.schema import MINUTES, TRIP_FIELDS


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly 10% of the clean trips."""
    trips = load_duration_trips(spark, data_dir).select("trip_id", *TRIP_FIELDS)
    return sampling.sample_rows(trips, 0.1)


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the duration dataset into approximately 20% train and 80% test."""
    hashed_trips = sampling.with_sample_hash(load_duration_trips(spark, data_dir))
    return sampling.weighted_split(hashed_trips, 0.2).select("trip_id", sampling.SPLIT)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign two splits to the fare dataset: an exact 20% holdout, and a 10% one for boosting."""
    hashed_trips = sampling.with_sample_hash(
        load_fare_trips(spark, data_dir).select("trip_id")
    )
    with cached(hashed_trips):
        split_df = sampling.holdout_split(hashed_trips, 0.2)
        split_df = sampling.holdout_split(split_df, 0.1, "boosting_split")
    return split_df.drop(sampling.SAMPLE_HASH)


def sampled_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip count and median duration by pickup hour from a 10% sample."""
    sample = sampling.sample_rows(
        load_duration_trips(spark, data_dir), 0.1, exact=False
    )
    medians = exact_quantiles(sample, MINUTES, {"median_minutes": 0.5}, ["pickup_hr"])
    hours = spark.range(0, 24, numPartitions=1).select(
        F.col("id").cast("int").alias("pickup_hr")
    )
    sample_count = F.coalesce("n", F.lit(0))
    return hours.join(medians, "pickup_hr", "left").select(
        "pickup_hr",
        sample_count.alias("sampled"),
        (sample_count * 10).alias("estimated_trips"),
        "median_minutes",
    )
