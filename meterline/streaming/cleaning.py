"""Streaming job that routes incoming trips to clean and rejected tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.cleaning import DURATION_CLEANING
from meterline.operators.features import with_pickup_date
from meterline.schema import MINUTES, PICKUP_TIME
from meterline.streaming.common import append_to_parquet


def start_cleaning(
    trips: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each trip to ``clean_trips`` with its features, or ``rejected_trips`` with a reason."""
    return [
        append_to_parquet(
            DURATION_CLEANING.clean(trips), folder, "clean_trips", interval
        ),
        append_to_parquet(
            DURATION_CLEANING.rejected(trips), folder, "rejected_trips", interval
        ),
    ]


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean and rejected row counts and total clean trip minutes per pickup date."""

    def read_output(table: str) -> DataFrame:
        reader = spark.read.schema(f"{PICKUP_TIME} timestamp_ntz, {MINUTES} double")
        return reader.parquet(f"{folder}/{table}").withColumn("table", F.lit(table))

    trips = with_pickup_date(
        read_output("clean_trips").union(read_output("rejected_trips"))
    )
    return trips.groupBy("pickup_date").agg(
        F.count_if(F.col("table") == "clean_trips").alias("clean_rows"),
        F.count_if(F.col("table") == "rejected_trips").alias("rejected_rows"),
        F.coalesce(F.sum(MINUTES), F.lit(0.0)).alias("clean_minutes"),
    )
