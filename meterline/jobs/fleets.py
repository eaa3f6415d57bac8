"""Combine yellow and green cab trips into a single clean table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.cleaning import DURATION_CLEANING
from meterline.schema import TRIP_FIELDS
from meterline.sources.stored import save_table
from meterline.sources.tables import normalize_green_trips


def combine_fleets(yellow_df: DataFrame, green_df: DataFrame, path: str) -> DataFrame:
    """Write the clean trips of both fleets with a common schema, partitioned by ``fleet``."""
    yellow_df = yellow_df.select(*TRIP_FIELDS).withColumn("fleet", F.lit("yellow"))
    green_df = normalize_green_trips(green_df).withColumn("fleet", F.lit("green"))
    return save_table(
        DURATION_CLEANING.clean(yellow_df.unionByName(green_df)), path, "fleet"
    )
