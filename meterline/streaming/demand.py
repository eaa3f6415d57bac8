"""Streaming aggregation of pickups and fares per zone and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.clock import truncate_to_hour
from meterline.operators.cleaning import DURATION_CLEANING
from meterline.operators.zones import Zones
from meterline.schema import FARE, PICKUP_TIME
from meterline.sources.stored import BatchTable, UpdateLog
from meterline.streaming.common import write_updates


def _demand_log(spark: SparkSession, folder: str) -> UpdateLog:
    schema = "hour_start timestamp_ntz, zone_id bigint, trips bigint, fare_sum double"
    return UpdateLog(
        BatchTable(spark, f"{folder}/zone_demand", schema), ["hour_start", "zone_id"]
    )


def start_zone_demand(
    trips: DataFrame, folder: str, zones: Zones, interval: str | None = None
) -> StreamingQuery:
    """Aggregate clean trips by pickup zone and hour, including arbitrarily late data.

    The state store holds one row per zone and hour, regardless of trip volume.
    """
    pickups = zones.tag(DURATION_CLEANING.clean(trips), "pickup")
    demand = pickups.groupBy(
        truncate_to_hour(F.col(PICKUP_TIME)).alias("hour_start"), "zone_id"
    ).agg(F.count("*").alias("trips"), F.sum(FARE).alias("fare_sum"))
    return write_updates(
        demand, _demand_log(trips.sparkSession, folder), folder, interval
    )


def read_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand per hour and zone as of the latest batch."""
    return _demand_log(spark, folder).read()
