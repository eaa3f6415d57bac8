"""Input loaders shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.cleaning import DURATION_CLEANING, FARE_CLEANING
from meterline.operators.zones import Zones
from meterline.sources.tables import read_table


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all yellow cab records without cleaning."""
    return read_table(spark, data_dir, "yellow_trips")


def load_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips that pass the duration cleaning rules, with their time features."""
    return DURATION_CLEANING.clean(raw_trips(spark, data_dir))


def load_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips that pass the fare cleaning rules."""
    return FARE_CLEANING.clean(raw_trips(spark, data_dir))


def load_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines of all uploaded CSV files."""
    return read_table(spark, data_dir, "trip_file_lines")


def load_anchor_zones(spark: SparkSession, data_dir: str) -> Zones:
    """Load the manually defined anchor zones."""
    return Zones.from_table(read_table(spark, data_dir, "zone_anchors"))
