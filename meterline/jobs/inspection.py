"""Inspect raw CSV files with ad hoc SQL and measure data drift from the training month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.cleaning import DURATION_CLEANING
from meterline.operators.drift import compute_drift
from meterline.schema import FARE, FARE_FEATURES, MINUTES
from meterline.sources.tables import query_trips
from meterline.sources.trip_files import (
    MONTH_FILES,
    CsvOptions,
    TripFiles,
    Uploads,
    cast_to_trip_schema,
)

TRAINING_MONTH = "2016_02"
DRIFT_COLUMNS = (FARE, MINUTES, *FARE_FEATURES, "pickup_hr")


def query_files(
    uploads: Uploads,
    statement: str,
    pattern: str = MONTH_FILES,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Run SQL against ``yellow_taxi``, a view of all raw trips in files matching ``pattern``."""
    files = TripFiles.open(uploads, pattern, options)
    files.report_refused()
    return query_trips(files.trips(), statement)


def month_drift(
    uploads: Uploads,
    base_month: str = TRAINING_MONTH,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Measure monthly drift in clean trips against the base month to decide when to retrain.

    A trip's month comes from the ``YYYY_MM`` in its file name, not from its timestamps.
    """
    files = TripFiles.open(uploads, "yellow_tripdata_????_??*.csv", options)
    files.report_refused()
    file_month = F.regexp_extract(
        "file_path", r"(?:^|/)yellow_tripdata_(\d{4}_\d\d)[^/]*\z", 1
    )
    trips = DURATION_CLEANING.clean(cast_to_trip_schema(files.trips("file_path")))
    trips_with_month = trips.withColumn("file_month", file_month).filter(
        "file_month <> ''"
    )
    return compute_drift(trips_with_month, DRIFT_COLUMNS, "file_month", base_month)
