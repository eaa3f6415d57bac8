"""Schemas for trip records and related tables, and feature lists for the models."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The 19 fields of a trip record, in CSV column order.
_TRIP_COLUMNS = {
    "vendorid": IntegerType(),
    "tpep_pickup_datetime": TimestampNTZType(),
    "tpep_dropoff_datetime": TimestampNTZType(),
    "passenger_count": IntegerType(),
    "trip_distance": DoubleType(),
    "pickup_longitude": DoubleType(),
    "pickup_latitude": DoubleType(),
    "ratecodeid": IntegerType(),
    "store_and_fwd_flag": StringType(),
    "dropoff_longitude": DoubleType(),
    "dropoff_latitude": DoubleType(),
    "payment_type": IntegerType(),
    "fare_amount": DoubleType(),
    "extra": DoubleType(),
    "mta_tax": DoubleType(),
    "tip_amount": DoubleType(),
    "tolls_amount": DoubleType(),
    "improvement_surcharge": DoubleType(),
    "total_amount": DoubleType(),
}

TRIP_SCHEMA = _schema(**_TRIP_COLUMNS)
TRIP_FIELDS = tuple(_TRIP_COLUMNS)
NUMERIC_FIELDS = tuple(
    f.name for f in TRIP_SCHEMA if isinstance(f.dataType, NumericType)
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Maps yellow cab timestamp columns to their green cab equivalents.
GREEN_COLUMN_MAPPING = {
    PICKUP_TIME: "lpep_pickup_datetime",
    DROPOFF_TIME: "lpep_dropoff_datetime",
}

YELLOW_SCHEMA = _schema(trip_id=LongType(), **_TRIP_COLUMNS)
GREEN_SCHEMA = _schema(
    **{
        GREEN_COLUMN_MAPPING.get(name, name): dtype
        for name, dtype in _TRIP_COLUMNS.items()
    },
    ehail_fee=DoubleType(),
    trip_type=IntegerType(),
)
FEED_SCHEMA = _schema(
    message_id=LongType(),
    trip_id=LongType(),
    sent_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    **_TRIP_COLUMNS,
)
REQUEST_SCHEMA = _schema(
    request_id=LongType(),
    pickup_datetime=TimestampNTZType(),
    passenger_count=IntegerType(),
    **dict.fromkeys(COORDINATES, DoubleType()),
)
FILE_LINE_SCHEMA = _schema(
    file_path=StringType(), line_no=LongType(), line_text=StringType()
)
ANCHOR_SCHEMA = _schema(
    zone_id=LongType(),
    zone_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

# Label and feature columns for the fare and duration models.
FARE = "fare_amount"
MINUTES = "duration_in_mins"
PROFILED_FEATURES = ("passenger_count", "trip_distance", *COORDINATES)
FARE_FEATURES = (*PROFILED_FEATURES, "tip_amount")
RECORDED_DURATION_FEATURES = (
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
DURATION_FEATURES = (
    *RECORDED_DURATION_FEATURES,
    "pickup_cluster",
    "dropoff_cluster",
    "pickup_hr",
    "speed_mph",
)
