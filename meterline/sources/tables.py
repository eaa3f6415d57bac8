"""Batch and streaming readers for the Parquet tables, and a SQL view over the raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schema

TRIP_VIEW = "yellow_taxi"

TABLE_SCHEMAS = {
    "yellow_trips": schema.YELLOW_SCHEMA,
    "green_trips": schema.GREEN_SCHEMA,
    "meter_feed": schema.FEED_SCHEMA,
    "ride_requests": schema.REQUEST_SCHEMA,
    "trip_file_lines": schema.FILE_LINE_SCHEMA,
    "zone_anchors": schema.ANCHOR_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with an explicit schema to skip schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of ``table``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(input_dir)


def normalize_green_trips(green_trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Map green cab records to the 19 standard trip fields, followed by ``extra_cols``."""
    fields = (
        F.col(schema.GREEN_COLUMN_MAPPING.get(name, name)).alias(name)
        for name in schema.TRIP_FIELDS
    )
    return green_trips.select(*fields, *extra_cols)


def register_trips(trips: DataFrame, view: str = TRIP_VIEW) -> DataFrame:
    """Register ``trips`` as a temporary view, replacing any existing view of that name."""
    trips.createOrReplaceTempView(view)
    return trips


def query_trips(trips: DataFrame, statement: str, view: str = TRIP_VIEW) -> DataFrame:
    """Register ``trips`` as ``view`` and run a SQL statement against it."""
    return register_trips(trips, view).sparkSession.sql(statement)
