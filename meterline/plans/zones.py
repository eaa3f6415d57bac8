"""Queries that cluster trip locations into zones and aggregate trips by zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.models import kmeans
from meterline.operators.correlation import fit_trend_lines
from meterline.operators.features import cast_columns
from meterline.operators.profiling import group_summary_with_median
from meterline.operators.zones import ZONE_PAIR, summarize_pickups_by_zone, pickup_map
from meterline.plans.inputs import (
    load_anchor_zones,
    load_duration_trips,
    load_fare_trips,
    raw_trips,
)
from meterline.schema import COORDINATES, FARE, MINUTES
from meterline.sources.tables import read_table

SWEPT_ZONE_COUNTS = (5, 10, 15, 20, 25)


def _load_with_float_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_columns(raw_trips(spark, data_dir), COORDINATES, "float")


def fit_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dropoff locations of the clean trips into 15 zones."""
    return kmeans.fit_zones(load_duration_trips(spark, data_dir)).to_table(spark)


def refine_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on clean dropoff locations, initialized from the manually defined anchors."""
    initial_zones = load_anchor_zones(spark, data_dir)
    refined, iterations = kmeans.refine_zones(
        load_duration_trips(spark, data_dir), initial_zones
    )
    return refined.to_table(spark).drop("cost").withColumn("rounds", F.lit(iterations))


def zone_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroids and cost for several values of k, to help choose the number of zones."""
    fits = kmeans.fit_zone_counts(
        load_duration_trips(spark, data_dir), SWEPT_ZONE_COUNTS
    )
    return create_local_df(
        spark,
        [
            (k, fit.trips.sum(), fit.zones.centres, fit.costs.sum())
            for k, fit in fits.items()
        ],
        "k int, trips bigint, centres array<array<double>>, cost double",
    )


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw trip's pickup and dropoff to the nearest anchor zone."""
    zoned_trips = load_anchor_zones(spark, data_dir).transform(
        _load_with_float_coordinates(spark, data_dir)
    )
    return zoned_trips.select("trip_id", *ZONE_PAIR)


def zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip's pickup and dropoff zones and centroids, from one k-means fit."""
    trips = load_duration_trips(spark, data_dir)
    zones = kmeans.fit_zones(trips).zones
    return zones.transform(trips).select(
        "trip_id",
        *ZONE_PAIR,
        zones.centre_of(F.col("pickup_cluster")).alias("pickup_centre"),
        zones.centre_of(F.col("dropoff_cluster")).alias("dropoff_centre"),
    )


def zone_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, centroid and bounding box of each zone's pickups."""
    pickup_summary = summarize_pickups_by_zone(
        load_duration_trips(spark, data_dir), load_anchor_zones(spark, data_dir)
    )
    zone_names = read_table(spark, data_dir, "zone_anchors").select(
        "zone_id", "zone_name"
    )
    return zone_names.join(pickup_summary, "zone_id", "right")


def zone_pickup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pickups that have coordinates, by grid cell and zone."""
    return pickup_map(
        _load_with_float_coordinates(spark, data_dir),
        load_anchor_zones(spark, data_dir),
    )


def zone_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip count, distance, fare and duration for each origin-destination zone pair."""
    return group_summary_with_median(
        load_anchor_zones(spark, data_dir).transform(
            load_duration_trips(spark, data_dir)
        ),
        ZONE_PAIR,
        means={
            "mean_distance": "trip_distance",
            "mean_fare": FARE,
            "mean_minutes": MINUTES,
        },
        median=("median_minutes", MINUTES),
    )


def zone_fare_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of fare on distance per pickup zone, to compare pricing."""
    trips = load_anchor_zones(spark, data_dir).tag(
        load_fare_trips(spark, data_dir), "pickup"
    )
    return fit_trend_lines(trips, "trip_distance", FARE, ["zone_id"])
